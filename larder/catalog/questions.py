"""Point lookups of foods, served from sorted copies of a release so that only a few row groups are read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.catalog.amounts import get_measurements
from larder.operators.joins import filter_by_keys
from larder.recipes.totals import rounded_totals
from larder.sources.lookups import Lookups
from larder.sources.release import Release
from larder.sources.tables import literal_table


def get_food_profile(lookups: Lookups, column: str, value: object) -> DataFrame:
    """Return all measurements of foods matching an ``id``, ``code`` or ``name_zh``. An id need not be in ``foods``."""
    if column == "id":
        release = lookups.release.replace(
            food_nutrients=lookups.rows_with("food_nutrients", "food_id", [value])
        )
    else:
        release = _filter_release_by_foods(lookups, column, [value])
    return get_measurements(release).select(
        "food_id", "nutrient_id", "nutrient_name", "value_per_100g", "unit"
    )


def compute_single_recipe_totals(
    lookups: Lookups,
    ingredients: Sequence[tuple[str, float]],
    match_on: str = "name_zh",
) -> DataFrame:
    """Compute rounded nutrient totals for one recipe, given as ``(ingredient, grams)`` pairs."""
    recipe = literal_table(
        lookups.release.spark, ingredients, "ingredient string, grams double"
    )
    release = _filter_release_by_foods(
        lookups, match_on, [ingredient for ingredient, _ in ingredients]
    )
    return rounded_totals(
        release, recipe.withColumn("recipe_id", lit(1)), match_on=match_on
    ).drop("recipe_id")


def _filter_release_by_foods(
    lookups: Lookups, column: str, values: Sequence[object]
) -> Release:
    foods = lookups.rows_with("foods", column, values)
    facts = filter_by_keys(
        lookups.sorted_by("food_nutrients", "food_id"),
        foods.select(col("id").alias("food_id")),
    )
    return lookups.release.replace(foods=foods, food_nutrients=facts)
