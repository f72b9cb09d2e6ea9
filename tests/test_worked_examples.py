"""Test jobs on small synthetic inputs that cover edge cases, with hand-calculated expected results."""

import math
from datetime import timedelta

import pytest

from larder.jobs import get_all_jobs
from larder.vocabulary import ASH, CARBOHYDRATE, ENERGY, FAT, PROTEIN, SODIUM, WATER
from tests.comparison import assert_same_rows
from tests.tables import START, make_feed_record, make_release_rows, write_tables

DAY = timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, foods: list[dict] = (), **tables: list[dict]):
        return get_all_jobs()[job_name](
            spark, write_tables(tmp_path, **make_release_rows(foods), **tables)
        )

    return run_job


def add_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_value_change(
    code: str, day_offset: int, value: float | None, op: str = "upsert"
) -> dict:
    return {
        "code": code,
        "nutrient_name": ENERGY,
        "changed_at": START + day_offset * DAY,
        "op": op,
        "value_per_100g": value,
    }


def lines(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("recipe_id", "ingredient", "grams"), row, strict=True))
        for row in rows
    ]


def test_label_tolerance_is_20_percent_inclusive_and_stored_zero_requires_exact_match(
    run,
):
    amounts = [
        (FAT, 0.18),
        (FAT, 0.12),
        (FAT, 0.1801),
        (FAT, 0.1199),
        (SODIUM, 0.0),
        (SODIUM, 0.001),
        (ENERGY, 1.0),
    ]
    declared = [{"nutrient_name": name, "amount": amount} for name, amount in amounts]
    label = {
        "label_id": 1,
        "food_code": "K",
        "serving_grams": 50.0,
        "declared": declared,
    }
    result_df = run(
        "verify_package_labels",
        [{"code": "K", "amounts": {FAT: 0.3, SODIUM: 0.0}}],
        package_labels=[label],
    )
    expected_statuses = ["ok", "ok", "over", "under", "ok", "over", "unknown"]
    assert_same_rows(result_df.select("pos", "status"), enumerate(expected_statuses, 1))


def test_values_equal_to_iqr_bounds_are_not_outliers(run):
    values = [-20.01, -20.0, 10.0, 12.0, 15.0, 18.0, 20.0, 50.0, 50.01, math.inf]
    outliers_df = run("flag_outliers", [{"amounts": {FAT: value}} for value in values])
    assert_same_rows(
        outliers_df.drop("nutrient_id"),
        [(1, -20.01, -20.0, 50.0), (9, 50.01, -20.0, 50.0)],
    )


def test_food_is_implausible_only_when_tolerance_is_exceeded(run):
    def make_food(fat: float, water: float, energy: float) -> dict:
        return {
            "amounts": {
                PROTEIN: 1.0,
                FAT: fat,
                CARBOHYDRATE: 1.5,
                WATER: water,
                ASH: 0.5,
                ENERGY: energy,
            }
        }

    foods = [
        make_food(10.0, 92.0, 120.0),
        make_food(10.0, 92.1, 79.9),
        make_food(0.0, 92.0, 20.0),
        make_food(0.0, None, 20.1),
    ]
    expected = [
        (2, "mass", 105.1, 100.0),
        (2, "energy", 79.9, 100.0),
        (4, "energy", 20.1, 10.0),
    ]
    assert_same_rows(run("implausible_foods", foods), expected)


def test_cooking_impact_prefers_name_over_description_and_ratio_is_null_for_zero_baseline(
    run,
):
    foods = [
        {
            "name_zh": "生鮮魚",
            "description": "油炸",
            "amounts": {ENERGY: 100.0, FAT: 0.0},
        },
        {"name_zh": "生鮮油炸魚", "amounts": {ENERGY: 200.0, FAT: 9.0}},
        {"name_zh": "魚", "description": "油炸", "amounts": {ENERGY: 400.0}},
    ]
    assert_same_rows(
        run("cooking_impact", [food | {"category_id": 1} for food in foods]).drop(
            "category_id"
        ),
        [
            ("生鮮", ENERGY, 1, 100.0, 100.0, 100.0, 1.0),
            ("生鮮", FAT, 1, 0.0, 0.0, 0.0, None),
            ("油炸", ENERGY, 2, 200.0, 300.0, 400.0, 3.0),
            ("油炸", FAT, 1, 9.0, 9.0, 9.0, None),
        ],
    )


def test_macro_ratios_require_three_valid_amounts_not_all_zero(run):
    macros = {
        1: (5.0, 4.0, 11.0),
        2: (0.0, 0.0, 0.0),
        3: (5.0, None, 1.0),
        4: (10.0, -1.0, 0.0),
    }
    nutrient_names = (PROTEIN, FAT, CARBOHYDRATE)
    foods = [
        {"code": str(n), "amounts": dict(zip(nutrient_names, macros[n], strict=True))}
        for n in macros
    ]
    intake_log = [
        {
            "entry_id": n,
            "user_id": n,
            "eaten_at": START,
            "food_code": str(n),
            "grams": 200.0,
        }
        for n in macros
    ]
    null_ratios = (None, None, None)
    expected = [
        (1, 200.0, 20.0, 36.0, 44.0),
        (2, 0.0, *null_ratios),
        (3, None, *null_ratios),
        (4, 62.0, *null_ratios),
    ]
    assert_same_rows(
        run("daily_macro_ratio", foods, intake_log=intake_log).drop("eaten_on"),
        expected,
    )


def test_waste_rate_is_clamped_between_0_and_100_percent(run):
    waste_rates = [25.0, None, -5.0, 140.0, math.nan]
    foods = [
        {"name_zh": str(n), "waste_rate": rate, "amounts": {ENERGY: 80.0}}
        for n, rate in enumerate(waste_rates)
    ]
    totals_df = run(
        "edible_recipe_totals",
        foods,
        recipe_items=lines(*((n, str(n), 50.0) for n in range(5))),
    )
    assert_same_rows(
        totals_df.select("recipe_id", "total"), enumerate([30.0, 40.0, 40.0, 0.0, 40.0])
    )


def test_photo_totals_deduplicate_entries_and_sum_only_resolved_portions(run):
    items = [
        (1, "糙米飯", 100.0),
        (1, " 糙米飲 ", 50.0),
        (1, "糙米飯", 0.0),
        (1, "龍肉", 80.0),
        (2, "龍肉", 80.0),
    ]
    intake_log = add_sequential_ids(
        "entry_id",
        [
            {"photo_id": photo_id, "photo_label": label, "grams": grams}
            for photo_id, label, grams in items
        ],
    )
    totals_df = run(
        "photo_meal_totals",
        [{"name_zh": "糙米飯", "amounts": {ENERGY: 120.0}}],
        intake_log=intake_log * 2,
    )
    assert_same_rows(
        totals_df,
        [(1, 4, 3, 180.0, None, None, None), (2, 1, 0, None, None, None, None)],
    )


def test_comparison_preserves_null_unknown_and_duplicate_codes(run):
    foods = [
        {"code": "K", "name_zh": name, "amounts": {ENERGY: kcal}}
        for name, kcal in (("乙", 1.0), ("甲", 2.0))
    ]
    request = {"request_id": 1, "kind": "compare", "food_codes": ["K", None, "k", "K"]}
    comparison_df = run("compare_foods", foods, catalog_requests=[request]).select(
        "pos", "found", "name_zh", "energy"
    )
    not_found = (False, None, None)
    assert_same_rows(
        comparison_df,
        [(1, True, "乙", 2.0), (2, *not_found), (3, *not_found), (4, True, "乙", 2.0)],
    )


def test_value_history_closes_version_on_delete_and_keeps_last_change_per_timestamp(
    run,
):
    changes = [
        make_value_change("K", 1, 2.0),
        make_value_change("K", 1, 3.0),
        make_value_change("K", 2, None, "delete"),
        make_value_change("K", 3, 3.0),
    ]
    foods = [{"code": "K", "amounts": {ENERGY: 1.0, FAT: 9.0}}]
    timestamps = [START + day_offset * DAY for day_offset in range(4)]
    assert_same_rows(
        run(
            "value_history",
            foods,
            value_changes=add_sequential_ids("change_id", changes) * 2,
        ).drop("code", "nutrient_name"),
        [
            (1, 1.0, None, timestamps[1], None),
            (2, 3.0, timestamps[1], timestamps[2], 2),
            (3, 3.0, timestamps[3], None, 4),
        ],
    )


def test_recipe_is_affected_only_when_nutrient_amount_changes(run):
    foods = [
        {"code": code, "name_zh": code, "amounts": {ENERGY: 100.0}} for code in "abc"
    ]
    changes = add_sequential_ids(
        "change_id",
        [
            make_value_change("a", 1, 150.0),
            make_value_change("b", 1, 100.0),
            make_value_change("c", 1, None, "delete"),
        ],
    )
    items = lines(
        (1, "a", 200.0), (1, "b", 50.0), (2, "b", 50.0), (2, "a", 0.0), (3, "c", 10.0)
    )
    affected_df = run(
        "recipe_change_impact", foods, value_changes=changes, recipe_items=items
    )
    assert_same_rows(affected_df, [(1, 1, 250.0, 350.0), (3, 1, 10.0, None)])


def test_reconciliation_accounts_for_every_feed_row(run):
    ratio_records = [
        make_feed_record(code="R", nutrient_name="P/M/S", value_raw=raw_value)
        for raw_value in ("1/x/3", "1/2", None)
    ]
    feed = [
        make_feed_record(code=None),
        make_feed_record(nutrient_name=None),
        make_feed_record(),
        make_feed_record(name_zh="別名", value_raw="?"),
        *ratio_records,
    ]
    expected_dropped = [
        ("no_code", 1, 0, 0, 0),
        ("no_nutrient", 1, 0, 0, 0),
        ("bad_ratio", 2, 0, 0, 0),
    ]
    expected = [*expected_dropped, ("ratio", 1, 3, 1, 0), ("plain", 2, 4, 2, 2)]
    assert_same_rows(run("reconcile_feed_facts", feed_records=feed), expected)


def test_numerically_equal_values_do_not_conflict(run):
    values = [
        ("a", "1"),
        ("a", "1.0"),
        ("a", "?"),
        ("b", "1"),
        ("b", "1"),
        ("b", "2e0"),
    ]
    feed = [
        make_feed_record(code=code, value_raw=raw_value) for code, raw_value in values
    ]
    assert_same_rows(
        run("feed_value_conflicts", feed_records=feed), [("b", ENERGY, 3, 1.0, 2.0)]
    )


def test_spelling_suggestion_requires_edit_distance_below_half_name_length(run):
    items = lines(
        (1, "糙米飲", 1.0), (2, "糙米飲", 1.0), (1, "糙米", 1.0), (1, "糙米飯", 1.0)
    )
    suggestions_df = run(
        "suggest_ingredient_spellings", [{"name_zh": "糙米飯"}], recipe_items=items
    )
    assert_same_rows(suggestions_df, [("糙米飲", 1, "糙米飯", 1, 2)])


def test_release_update_matches_foods_by_code_in_id_order(run):
    existing_foods = [
        ("K2", "糙米", 350.0),
        ("K2", "舊名", 350.0),
        ("K9", "糙米", 1.0),
        (None, "糙米", 1.0),
    ]
    foods = [
        {"code": code, "name_zh": name, "amounts": {ENERGY: kcal}}
        for code, name, kcal in existing_foods
    ]
    incoming_foods = [("K1", "糙米"), ("K2", "糙米"), ("K2", "黑米"), (None, "糙米")]
    feed = [
        make_feed_record(
            code=code, name_zh=name, category=None, nutrient_category=None, unit="g"
        )
        for code, name in incoming_foods
    ]
    assert_same_rows(
        run("update_release_from_feed", foods, feed_records=feed),
        [
            ("categories", 0, 0, 0, 0, 0),
            ("nutrient_categories", 0, 0, 0, 0, 0),
            ("foods", 1, 1, 2, 2, 4),
            ("nutrients", 1, 0, 0, 0, 1),
            ("food_nutrients", 2, 0, 3, 2, 5),
        ],
    )
