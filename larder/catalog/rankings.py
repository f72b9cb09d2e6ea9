"""Top-k rankings of foods by nutrient value. Ties are broken by ascending food id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from larder.catalog.amounts import (
    select_food_columns,
    filter_finite_values,
    get_measurements,
)
from larder.functions.numbers import finite_or_null
from larder.operators.joins import measured, skew_join
from larder.operators.ranking import top_k, top_per_group
from larder.sources.release import Release

_BUCKETS_PER_RANK = 10


def get_top_measurements(
    release: Release, nutrient_name: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest measurements of a nutrient. A food with several can appear more than once."""
    values = get_measurements(release, [nutrient_name]).select(
        "food_id", finite_or_null(col("value_per_100g")).alias("value")
    )
    joined = skew_join(values, select_food_columns(release, "name_zh"), ["food_id"])
    return top_k(joined, [desc_nulls_last("value"), "food_id"], k).select(
        "place", "food_id", "name_zh", "value"
    )


def rank_foods_per_nutrient(release: Release, k: int = 5) -> DataFrame:
    """Return the top ``k`` distinct foods by value for each nutrient id.

    A first pass computes a lower bound on the k-th highest value. Measurements below it are pruned before the shuffle.
    """
    facts = filter_finite_values(release.food_nutrients)
    candidates = (
        skew_join(
            facts,
            measured(_compute_top_k_thresholds(release, k)),
            ["nutrient_id"],
            "left",
        )
        .where(isnull("reached") | (col("value_per_100g") >= col("reached")))
        .groupBy("nutrient_id", "food_id")
        .agg(F.max("value_per_100g").alias("value_per_100g"))
        .join(select_food_columns(release), "food_id", "left_semi")
    )
    nutrients = release.nutrients.select("id", "name", "unit").toDF(
        "nutrient_id", "nutrient_name", "unit"
    )
    return (
        top_per_group(
            candidates, ["nutrient_id"], [desc("value_per_100g"), "food_id"], k
        )
        .join(nutrients, "nutrient_id")
        .join(select_food_columns(release, "name_zh"), "food_id")
        .select(
            "nutrient_id",
            "nutrient_name",
            "unit",
            "place",
            "food_id",
            "name_zh",
            "value_per_100g",
        )
    )


def _compute_top_k_thresholds(release: Release, k: int) -> DataFrame:
    """Hash foods into buckets and return the k-th highest bucket maximum per nutrient.

    Each maximum comes from a different food, so at least ``k`` foods meet the threshold.
    """
    bucket_maxima = (
        filter_finite_values(release.food_nutrients)
        .groupBy("nutrient_id", pmod(xxhash64("food_id"), lit(k * _BUCKETS_PER_RANK)))
        .agg(
            max_by("food_id", "value_per_100g").alias("food_id"),
            F.max("value_per_100g").alias("reached"),
        )
        .join(select_food_columns(release), "food_id")
    )
    ranked = top_per_group(bucket_maxima, ["nutrient_id"], [desc("reached")], k)
    return ranked.where(col("place") == k).select("nutrient_id", "reached")
