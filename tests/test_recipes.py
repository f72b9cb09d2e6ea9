"""Tests for edge cases in recipe totals and nested recipes."""

from larder.recipes.nesting import compute_nested_energy
from larder.recipes.totals import rounded_totals
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.tables import make_release


def make_energy_release(spark, *foods: tuple[str, float]):
    return make_release(
        spark, [{"name_zh": name, "amounts": {"熱量": kcal}} for name, kcal in foods]
    )


def make_recipe_items(spark, items):
    return literal_table(spark, items, SCHEMAS["recipe_items"])


def test_totals_are_rounded_once_half_away_from_zero(spark):
    release = make_energy_release(
        spark, ("甲", 1.15), ("乙", -1.15), ("丙", 0.02), ("丙", 0.03), ("丁", 1e15)
    )
    items = [
        (1, "甲", 100.0),
        (2, "乙", 100.0),
        (3, "丙", 100.0),
        (3, "無", 50.0),
        (4, "丁", 100.0),
        (5, "甲", None),
    ]
    totals_df = rounded_totals(
        release, make_recipe_items(spark, [(*item, None) for item in items])
    )
    assert dict(totals_df.select("recipe_id", "total").collect()) == {
        1: 1.2,
        2: -1.2,
        3: 0.1,
        4: 1e15,
        5: None,
    }


def test_totals_preserve_precision_with_very_large_factors(spark):
    release = make_energy_release(
        spark, ("甲", 1.15), ("大", 1e12), ("巨", 1.5e300), ("微", 0.0000005)
    )
    extra_items = {
        1: [("大", 0.0)],
        2: [("巨", 1e200), ("巨", -1e200)],
        3: [("大", 1.5e288), ("巨", -1.0)],
        4: [("大", -100.0)],
        5: [("巨", 100.0)],
        6: [("微", 1e14)],
    }
    items = [
        (recipe_id, *item, None)
        for recipe_id, extras in extra_items.items()
        for item in [("甲", 100.0), *extras]
    ]
    totals = dict(
        rounded_totals(release, make_recipe_items(spark, items))
        .select("recipe_id", "total")
        .collect()
    )
    assert totals == {
        1: 1.2,
        2: 1.2,
        3: 1.2,
        4: -999_999_999_998.9,
        5: 1.5e300,
        6: 1_000_001.2,
    }


def test_cycle_status_overrides_missing_and_both_propagate_to_parents(spark):
    edges = [(1, 1), (2, 3), (3, 4), (4, 2), (5, 2), (5, 99)]
    edges += [(6, 99), (7, 6), (7, 8), (9, 10), (11, 8), (12, 11), (12, 8)]
    items = [
        (8, "米", 200.0, None),
        (10, "米", 0.0, None),
        *((parent, "米", 50.0, child) for parent, child in edges),
    ]
    result_df = compute_nested_energy(
        make_energy_release(spark, ("米", 300.0)), make_recipe_items(spark, items)
    )
    assert_same_rows(
        result_df.drop("total_grams"),
        [
            *((recipe_id, "cycle", None, None) for recipe_id in (1, 2, 3, 4, 5)),
            *((recipe_id, "missing", None, None) for recipe_id in (6, 7, 9)),
            (8, "ok", 0, 600.0),
            (11, "ok", 1, 150.0),
            (12, "ok", 2, 300.0),
        ],
    )


def test_nesting_has_no_depth_limit(spark, as_if_large):
    max_depth = 1000
    items = [
        (0, "米", 100.0, None),
        *(
            (recipe_id, None, 100.0, recipe_id - 1)
            for recipe_id in range(1, max_depth + 1)
        ),
    ]
    result_df = compute_nested_energy(
        make_energy_release(spark, ("米", 300.0)), make_recipe_items(spark, items)
    )
    assert_same_rows(
        result_df,
        [
            (recipe_id, "ok", recipe_id, 100.0, 300.0)
            for recipe_id in range(max_depth + 1)
        ],
    )
