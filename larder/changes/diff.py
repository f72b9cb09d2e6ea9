"""Diffs a new feed or a newer release against an older release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from larder.catalog.amounts import with_category
from larder.changes.corrections import PAIR_KEY
from larder.feed.normalize import FOOD_ATTRIBUTES
from larder.functions.numbers import finite_or_null
from larder.functions.text import blank_to_null, concat_matching_names
from larder.operators.ranking import top_per_group
from larder.sources.release import Release


def diff_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the food-nutrient pairs that were added, removed or changed, given one value per pair on each side."""

    def prepare_side(values: DataFrame, side: str) -> DataFrame:
        return values.select(
            *PAIR_KEY,
            col("value_per_100g").alias(f"{side}_value"),
            lit(True).alias(side),
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~col("old_value").eqNullSafe(col("new_value")), "changed")
    )
    return (
        prepare_side(old, "old")
        .join(prepare_side(new, "new"), PAIR_KEY, "full")
        .select(*PAIR_KEY, change_type.alias("change_type"), "old_value", "new_value")
        .dropna(subset="change_type")
    )


def normalize_foods_for_diff(release: Release) -> DataFrame:
    """Return a release's foods with their category name, and non-finite numbers replaced with null."""
    numeric_columns = {
        column: finite_or_null(col(column)) for column in ("waste_rate", "serving_size")
    }
    return with_category(release.foods, release, "left").withColumns(numeric_columns)


def diff_foods(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old_id``, ``new_id``, ``status`` and ``changed_fields`` for each food code.

    Each side is deduplicated by code, keeping the lowest id. A different id alone does not count as a change.
    """

    def prepare_side(foods: DataFrame, side: str) -> DataFrame:
        deduplicated = top_per_group(foods.dropna(subset="code"), ["code"], ["id"], 1)
        return deduplicated.select(
            "code", col("id").alias(f"{side}_id"), struct(*FOOD_ATTRIBUTES).alias(side)
        )

    changed_fields = concat_matching_names(
        {
            name: ~col("old")[name].eqNullSafe(col("new")[name])
            for name in FOOD_ATTRIBUTES
        }
    )
    on_both_sides = col("old_id").isNotNull() & col("new_id").isNotNull()
    status = (
        when(isnull("old_id"), "added")
        .when(isnull("new_id"), "removed")
        .when(isnull("changed_fields"), "same")
        .otherwise("changed")
    )
    return (
        prepare_side(old, "old")
        .join(prepare_side(new, "new"), "code", "full")
        .withColumn(
            "changed_fields", when(on_both_sides, blank_to_null(changed_fields))
        )
        .select("code", "old_id", "new_id", status.alias("status"), "changed_fields")
    )
