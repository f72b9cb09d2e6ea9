"""Recipe jobs over the release and the ``recipe_items`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.recipes import ingredients, totals
from larder.recipes.nesting import compute_nested_energy
from larder.sources.release import open_release
from larder.sources.tables import read_table


def recipe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy and macronutrient totals per recipe, rounded to one decimal place."""
    return totals.rounded_totals(
        open_release(spark, data_dir), read_table(spark, data_dir, "recipe_items")
    )


def edible_recipe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipe totals for the edible portion of each ingredient's purchased weight."""
    return totals.edible_totals(
        open_release(spark, data_dir), read_table(spark, data_dir, "recipe_items")
    )


def resolve_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ingredient to a food by name or synonym, and report unmatched and ambiguous ingredients."""
    foods_df = open_release(spark, data_dir).foods
    return ingredients.match_ingredients(
        foods_df, read_table(spark, data_dir, "recipe_items")
    )


def suggest_ingredient_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for unmatched ingredients by fuzzy matching against food names."""
    foods_df = open_release(spark, data_dir).foods
    return ingredients.suggest_spellings(
        foods_df, read_table(spark, data_dir, "recipe_items")
    )


def nested_recipe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's energy including its sub-recipes, flagging cycles and missing sub-recipes."""
    return compute_nested_energy(
        open_release(spark, data_dir), read_table(spark, data_dir, "recipe_items")
    )
