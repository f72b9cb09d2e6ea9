"""Tests for catalog and diary functions with parameters their jobs do not use. Expected values are hand-computed."""

from datetime import timedelta

import pytest

from larder.catalog.rankings import rank_foods_per_nutrient
from larder.catalog.screens import Bound, screen_foods
from larder.catalog.substitutes import (
    find_nearest_by_nutrient,
    find_lighter_alternatives,
)
from larder.diary.intake import daily_totals
from larder.diary.trends import compare_to_daily_values, compute_rolling_week_stats
from larder.sources.tables import literal_table
from larder.vocabulary import ENERGY, SODIUM
from tests.comparison import assert_same_rows
from tests.tables import START, make_release, table


@pytest.fixture(scope="module")
def release(spark):
    foods = [
        (1, 100.0, 900.0),
        (1, 110.0, 300.0),
        (1, 500.0, 0.0),
        (2, 101.0, 300.0),
        (2, 90.0, None),
    ]
    return make_release(
        spark,
        [
            {
                "code": f"K{food_id}",
                "category_id": category_id,
                "amounts": {ENERGY: energy, SODIUM: sodium},
            }
            for food_id, (category_id, energy, sodium) in enumerate(foods, 1)
        ],
    )


@pytest.fixture(scope="module")
def daily(spark, release):
    """Return daily totals for one user: 900 mg of sodium on nine consecutive days, a one-day gap, then 1800 mg."""
    grams_by_day = {**dict.fromkeys(range(9), 100.0), 10: 200.0}
    intake_rows = [
        {
            "entry_id": day,
            "user_id": 1,
            "eaten_at": START + timedelta(days=day),
            "food_code": "K1",
            "grams": grams,
        }
        for day, grams in grams_by_day.items()
    ]
    return daily_totals(release, table(spark, "intake_log", intake_rows * 2))


def test_bounds_are_exclusive_and_reject_null_amounts(release):
    matched_df = screen_foods(
        release, {"kcal": Bound(ENERGY, below=110), "mg": Bound(SODIUM, below=900)}
    )
    assert_same_rows(matched_df.select("food_id", "kcal", "mg"), [(4, 101.0, 300.0)])


def test_top_k_breaks_ties_by_lower_food_id(release):
    ranked_df = rank_foods_per_nutrient(release, k=2).select(
        "nutrient_name", "place", "food_id"
    )
    assert_same_rows(
        ranked_df, [(ENERGY, 1, 3), (ENERGY, 2, 2), (SODIUM, 1, 1), (SODIUM, 2, 2)]
    )


@pytest.mark.parametrize(
    ("same_category", "expected"),
    [(True, [(1, 2), (2, 1)]), (False, [(1, 4), (2, 4), (4, 1), (5, 1)])],
)
def test_finds_nearest_substitutes_by_given_nutrient(release, same_category, expected):
    nearest_df = find_nearest_by_nutrient(
        release, ENERGY, k=1, max_gap=10, same_category=same_category
    )
    assert_same_rows(nearest_df.select("food_id", "substitute_id"), expected)


def test_finds_lower_sodium_alternatives_with_similar_energy(release):
    assert_same_rows(
        find_lighter_alternatives(release, keep=ENERGY, reduce=SODIUM, max_gap=10),
        [(1, 1, 2, 110.0, 300.0, 600.0)],
    )


def test_compares_intake_to_custom_daily_values(spark, daily):
    daily_values_df = literal_table(
        spark, [("sodium", 900.0)], "nutrient string, daily_value double"
    )
    assert_same_rows(
        compare_to_daily_values(daily, daily_values_df),
        [(1, "sodium", 900.0, 10, 110.0, 200.0, 1)],
    )


def test_streak_extends_beyond_rolling_window_and_resets_after_gap(daily):
    weeks = (
        compute_rolling_week_stats(daily, sodium_limit=800)
        .orderBy("eaten_on")
        .collect()
    )
    assert [week.sodium_streak for week in weeks] == [*range(1, 10), 1]
    assert (weeks[-1].logged_days, weeks[-1].mean_sodium) == (6, 1050.0)
