"""Tests for normalizing feed records into the five release tables, against hand-computed results."""

from larder.feed.normalize import measurements, normalize
from larder.vocabulary import RATIO_COMPONENTS
from tests.comparison import assert_same_rows
from tests.tables import make_feed_record, make_valid_feed, table

POLY, MONO, SATURATED = RATIO_COMPONENTS

RATIO_CASES = {
    "2.1/1.4/1.0": (2.1, 1.4, 1.0),
    "2.1/1.4/1.0/9": (2.1, 1.4, 1.0),
    "2.1 / 1.4 / 1.0": (2.1, 1.4, 1.0),
    " 2.1 / 1.4 / 1.0 ": (2.1, 1.4, 1.0),
    "-2.1/1.4/1.0": (-2.1, 1.4, 1.0),
    "0/0/0": (0.0, 0.0, 0.0),
    "x/1/y": (None, 1.0, None),
    "///": (None, None, None),
    "2.1/1.4": (),
    "": (),
    None: (),
}


def test_valid_feed_normalizes_into_five_related_tables(spark, as_if_large):
    release = normalize(table(spark, "feed_records", make_valid_feed()[::-1]))

    assert_same_rows(release.categories, [(1, "穀物"), (2, "豆類")])
    assert_same_rows(
        release.nutrient_categories, [(1, "一般"), (2, "維生素"), (3, "脂肪酸")]
    )
    assert_same_rows(
        release.foods,
        [
            (1, "K1", "糙米", None, 1, None, None, None, None),
            (2, "K2", "嫩豆腐", "Silken Tofu", 2, None, None, 10.0, None),
            (3, "K3", "毛豆仁", None, 2, "青大豆", None, None, None),
        ],
    )
    assert_same_rows(
        release.nutrients,
        [
            (1, 1, "熱量", "kcal"),
            (2, 1, "粗蛋白", "g"),
            (3, 2, "維生素C", "mg"),
            (4, 3, MONO, None),
            (5, 3, POLY, None),
            (6, 3, SATURATED, None),
        ],
    )
    scalar_facts = [
        (1, 1, 350.0),
        (1, 2, 7.5),
        (2, 1, 50.0),
        (3, 1, 120.0),
        (3, 3, 22.0),
    ]
    ratio_facts = [(2, 4, 1.4), (2, 5, 3.5), (2, 6, 1.0)]
    assert_same_rows(
        release.food_nutrients,
        [
            (2, 2, 4.9, 3, 0.2),
            *((*fact, None, None) for fact in scalar_facts + ratio_facts),
        ],
    )


def test_ratios_split_into_three_measurements_or_none(spark):
    feed = [
        make_feed_record(
            code=f"[{text}]", nutrient_name="P/M/S", value_raw=text, sample_count="2"
        )
        for text in RATIO_CASES
    ]
    expected = [
        (f"[{text}]", name, value, 2, None)
        for text, values in RATIO_CASES.items()
        for name, value in zip(RATIO_COMPONENTS, values, strict=False)
    ]
    assert_same_rows(measurements(table(spark, "feed_records", feed)), expected)


def test_ambiguous_join_keys_fan_out_facts_and_duplicates_are_kept(spark):
    feed = [
        make_feed_record(),
        make_feed_record(),
        make_feed_record(description="other", unit="kJ"),
    ]
    release = normalize(table(spark, "feed_records", feed))
    pair_counts_df = release.food_nutrients.groupBy("food_id", "nutrient_id").count()
    assert_same_rows(pair_counts_df, [(1, 1, 3), (1, 2, 3), (2, 1, 3), (2, 2, 3)])


def test_records_without_facts_still_populate_foods_and_nutrients(spark):
    feed = [
        make_feed_record(code=None),
        make_feed_record(code="A", nutrient_name=None),
        make_feed_record(nutrient_name="P/M/S", value_raw="1/2"),
    ]
    release = normalize(table(spark, "feed_records", feed))
    assert_same_rows(
        release.foods.select("id", "code"), [(1, "A"), (2, "K1"), (3, None)]
    )
    assert {row.name for row in release.nutrients.collect()} == {
        "熱量",
        *RATIO_COMPONENTS,
    }
    assert release.food_nutrients.isEmpty()
