"""Gram-weighted nutrient totals of recipes.

A recipe item matches every food whose Chinese name exactly equals its ingredient, and all measurements of those
foods are included. Unmatched ingredients are excluded from the totals; ``larder.recipes.ingredients`` reports them.
With ``match_on="code"``, ingredients are matched on food code instead.

Measurements are pre-aggregated by name before the join to recipe items. The totals are unchanged, and each item
joins to one row per nutrient regardless of how many foods share the name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, posexplode_outer

from larder.catalog.amounts import select_food_columns, get_measurements
from larder.functions import exact
from larder.functions.numbers import finite_or_null, scale_to_portion
from larder.operators.joins import measured, skew_join
from larder.sources.release import Release
from larder.vocabulary import ENERGY_AND_MACROS

RECIPE_NUTRIENTS = tuple(ENERGY_AND_MACROS.values())

_INGREDIENT_KEY = ("ingredient", "nutrient_name", "unit")
_TOTAL_KEY = ("recipe_id", "nutrient_name", "unit")


def rounded_totals(
    release: Release,
    items_df: DataFrame,
    nutrients: Collection[str] = RECIPE_NUTRIENTS,
    match_on: str = "name_zh",
) -> DataFrame:
    """Return the ``total`` per recipe, nutrient name and unit, rounded to one decimal place.

    Factors use six decimal places. Their products are summed exactly and rounded once, half away from zero,
    regardless of magnitude or partitioning.
    """
    values_df = (
        _values_by_name(release, nutrients, match_on)
        .select(
            "*",
            posexplode_outer(exact.split_into_limbs(col("value"))).alias(
                "value_place", "value_limb"
            ),
        )
        .groupBy(*_INGREDIENT_KEY, "value_place")
        .agg(F.sum(col("value_limb").cast("decimal(9, 0)")).alias("value_limb"))
    )
    partial_sums_df = (
        _matched_lines(
            items_df,
            values_df,
            posexplode_outer(exact.split_into_limbs(_grams())).alias(
                "grams_place", "grams_limb"
            ),
        )
        .groupBy(*_TOTAL_KEY, (col("value_place") + col("grams_place")).alias("place"))
        .agg(F.sum(col("value_limb") * col("grams_limb")).alias("amount"))
    )
    # A product has twice the scale of a factor, plus two digits for dividing by 100 g. Keep only one decimal place.
    total = exact.rounded_sum(
        col("place"), col("amount"), dropped_digits=2 * exact.DECIMALS + 1, decimals=1
    )
    return partial_sums_df.groupBy(*_TOTAL_KEY).agg(total.alias("total"))


def edible_totals(
    release: Release,
    items_df: DataFrame,
    nutrients: Collection[str] = RECIPE_NUTRIENTS,
    match_on: str = "name_zh",
) -> DataFrame:
    """Return unrounded totals for the edible portion, reducing purchased weights by each food's waste rate."""
    waste_pct = least(greatest(finite_or_null(col("waste_rate")), lit(0.0)), lit(100.0))
    edible_value = col("value") * (1 - waste_pct / 100)
    values_df = (
        _values_by_name(release, nutrients, match_on)
        .groupBy(*_INGREDIENT_KEY)
        .agg(F.sum(edible_value).alias("value"))
    )
    matched_df = _matched_lines(items_df, values_df, _grams().alias("grams"))
    return matched_df.groupBy(*_TOTAL_KEY).agg(
        F.sum(scale_to_portion(col("value"), col("grams"))).alias("total")
    )


def _values_by_name(
    release: Release, nutrients: Collection[str], match_on: str
) -> DataFrame:
    values_df = get_measurements(release, nutrients).withColumn(
        "value", finite_or_null(col("value_per_100g"))
    )
    return skew_join(
        values_df,
        select_food_columns(release, col(match_on).alias("ingredient"), "waste_rate"),
        ["food_id"],
    )


def _matched_lines(
    items_df: DataFrame, values_df: DataFrame, weight: Column
) -> DataFrame:
    return skew_join(
        items_df.select("recipe_id", "ingredient", weight),
        measured(values_df),
        ["ingredient"],
    )


def _grams() -> Column:
    return finite_or_null(col("grams"))
