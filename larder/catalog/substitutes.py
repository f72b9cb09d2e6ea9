"""Find substitutes for each food by nutrient similarity. All three searches are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct

from larder.catalog.amounts import pivot_food_amounts
from larder.functions.numbers import COMPARISON_DECIMALS
from larder.operators.joins import skew_join
from larder.operators.neighbours import nearest_in_space, nearest_on_line
from larder.operators.ranges import bottom_k_in_ranges
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import MACROS

REFERENCE_PORTION_GRAMS = 100.0

# Maximum amount by which a difference can exceed a limit and still round down to it.
_ROUNDING_TOLERANCE = 0.499999 * 10**-COMPARISON_DECIMALS


def find_nearest_by_nutrient(
    release: Release,
    nutrient_name: str,
    k: int = 5,
    max_gap: float = 2.0,
    *,
    same_category: bool = True
) -> DataFrame:
    """Find each food's ``k`` nearest neighbours by the ``amount`` of one nutrient, within ``max_gap``."""
    foods = pivot_food_amounts(
        release, {"value": nutrient_name}, "category_id"
    ).withColumnRenamed("food_id", "id")
    if not same_category:
        foods = foods.withColumn("category_id", lit(0))
    return nearest_on_line(foods.dropna(), "category_id", k, max_gap).select(
        col("id").alias("food_id"),
        "place",
        col("other_id").alias("substitute_id"),
        col("value").alias("amount"),
        col("other_value").alias("substitute_amount"),
        col("distance").alias("gap"),
    )


def find_lighter_alternatives(
    release: Release, keep: str, reduce: str, k: int = 3, max_gap: float = 2.0
) -> DataFrame:
    """For each food, find up to ``k`` in its category with a similar amount of ``keep`` and less of ``reduce``.

    Candidates are the ``k`` foods with the lowest ``reduced`` amount within ``max_gap`` of a ``kept`` amount.
    They depend only on the category and ``kept`` amount, so they are computed once per combination, then
    filtered for each food to those with a ``reduced`` amount below its own.
    """
    kept, reduced = col("kept"), col("reduced")
    foods = pivot_food_amounts(
        release, {"kept": keep, "reduced": reduce}, "category_id"
    )
    foods = materialize(foods.dropna().where((kept >= 0) & (reduced >= 0)))
    radius = max_gap + _ROUNDING_TOLERANCE
    join_keys = ["category_id", "kept"]
    candidates = bottom_k_in_ranges(
        foods.select(
            "category_id",
            kept.alias("value"),
            struct("reduced", "food_id", "kept").alias("item"),
        ),
        foods.select(*join_keys)
        .distinct()
        .withColumns({"low": kept - radius, "high": kept + radius}),
        "category_id",
        k,
    )
    return (
        skew_join(foods, candidates, join_keys)
        .select("food_id", "reduced", posexplode("items").alias("index", "other"))
        .where(col("other.reduced") < reduced)
        .select(
            "food_id",
            (col("index") + 1).alias("place"),
            col("other.food_id").alias("alternative_id"),
            "other.kept",
            "other.reduced",
            (reduced - col("other.reduced")).alias("saved"),
        )
    )


def get_macro_profiles(release: Release) -> DataFrame:
    """Return the foods whose protein, fat and carbohydrate are each non-null and between 0 and 100 g."""
    foods = pivot_food_amounts(release, MACROS)
    for column in MACROS:
        foods = foods.where(col(column).between(0, REFERENCE_PORTION_GRAMS))
    return foods


def find_nearest_by_macros(release: Release, k: int = 5) -> DataFrame:
    """Find each food's ``k`` nearest neighbours by protein, fat and carbohydrate across all categories."""
    foods = get_macro_profiles(release).withColumnRenamed("food_id", "id")
    return nearest_in_space(foods, list(MACROS), k, REFERENCE_PORTION_GRAMS).select(
        col("id").alias("food_id"),
        "place",
        col("other_id").alias("similar_id"),
        "distance",
    )
