"""Computes the impact of energy value corrections on diaries and recipes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from larder.changes.corrections import (
    get_latest_changes,
    deduplicate_simultaneous_changes,
    get_release_values,
    valid_changes,
)
from larder.diary.intake import (
    build_amount_lookup,
    group_by_user_day,
    build_portion_aggregates,
    get_valid_entries,
)
from larder.functions.numbers import finite_or_null, is_positive
from larder.operators.as_of import as_of_join
from larder.operators.joins import measured, skew_join
from larder.operators.ranking import top_per_group
from larder.sources.release import Release
from larder.vocabulary import ENERGY


def compute_point_in_time_energy(
    release: Release, log: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute daily energy from both the stored values and the values in effect when each food was eaten."""
    # NaN is a sentinel for a change that clears the amount, since null means that there was no change.
    revisions = deduplicate_simultaneous_changes(
        _filter_energy_changes(changes)
    ).select(
        col("code").alias("food_code"),
        col("changed_at").alias("eaten_at"),
        coalesce("value_per_100g", lit(math.nan)).alias("value"),
    )
    row_count = log.count()
    entries = as_of_join(
        get_valid_entries(log, row_count), revisions, "food_code", "eaten_at"
    )
    joined = skew_join(
        entries,
        build_amount_lookup(release, {"stored_energy": ENERGY}),
        ["food_code"],
        "left",
    )
    revised_value = col("value")
    energy_as_of = when(revised_value.isNull(), col("stored_energy")).otherwise(
        finite_or_null(revised_value)
    )
    return group_by_user_day(
        joined.withColumn("energy_as_of", energy_as_of), row_count
    ).agg(
        *build_portion_aggregates(["stored_energy", "energy_as_of"]),
        count(revised_value).alias("revised_entries")
    )


def find_affected_recipes(
    release: Release, recipe_lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the recipes with a line whose energy value was corrected, with their old and new energy totals.

    Ingredients are matched to foods by exact name, keeping the food with the lowest id.
    """
    old_values = get_release_values(release, [ENERGY]).select(
        "code", col("value_per_100g").alias("old_energy")
    )
    new_values = get_latest_changes(_filter_energy_changes(changes)).select(
        "code", "change_id", "value_per_100g"
    )
    new_energy = when(isnull("change_id"), col("old_energy")).otherwise(
        col("value_per_100g")
    )
    by_code = old_values.join(new_values, "code", "full").select(
        "code", "old_energy", new_energy.alias("new_energy")
    )
    food_names = release.foods.select(col("name_zh").alias("ingredient"), "id", "code")
    unique_foods = top_per_group(food_names, ["ingredient"], ["id"], 1)
    lookup = measured(
        skew_join(unique_foods, by_code, ["code"]).select(
            "ingredient", "old_energy", "new_energy"
        )
    )
    is_changed = ~col("old_energy").eqNullSafe(col("new_energy"))
    return (
        skew_join(recipe_lines.where(is_positive(col("grams"))), lookup, ["ingredient"])
        .groupBy("recipe_id")
        .agg(
            count_if(is_changed).alias("changed_lines"),
            *build_portion_aggregates(["old_energy", "new_energy"])
        )
        .where(col("changed_lines") > 0)
    )


def _filter_energy_changes(changes: DataFrame) -> DataFrame:
    return valid_changes(changes).where(col("nutrient_name") == ENERGY)
