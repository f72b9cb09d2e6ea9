"""Queries for browsing a release. Limited results keep the lowest ids, so they are deterministic."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from larder.catalog.amounts import select_food_columns, with_category
from larder.functions.text import contains_ascii_folded
from larder.operators.joins import skew_join
from larder.operators.ordering import number_rows
from larder.operators.ranking import top_per_group
from larder.sources.release import Release


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    counts = [table.agg(count("*").alias(name)) for name, table in tables.items()]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    return unioned.agg(*(F.max(name).alias(name) for name in tables))


def find_foods(release: Release, text: str, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` foods by id that have a category and whose Chinese name contains ``text``."""
    foods = select_food_columns(release, "code", "name_zh", "name_en", "category_id")
    foods = foods.where(contains_ascii_folded("name_zh", text))
    matches = with_category(foods, release, "inner").select(
        "food_id", "code", "name_zh", "name_en", "category"
    )
    return matches.orderBy("food_id").limit(limit)


def find_nutrients(release: Release, text: str) -> DataFrame:
    """Return the nutrients whose name contains ``text``, ranked by name."""
    nutrients = release.nutrients.select(col("id").alias("nutrient_id"), "name", "unit")
    return _with_position(
        nutrients.where(contains_ascii_folded("name", text)), ["name", "nutrient_id"]
    )


def count_foods_by_category(release: Release) -> DataFrame:
    """Count the foods per category and rank by descending count. Empty categories have a count of 0."""
    counts = release.foods.groupBy("category_id").agg(count("*").alias("food_count"))
    categories = release.categories.toDF("category_id", "name").join(
        counts, "category_id", "left"
    )
    return _with_position(
        categories.fillna(0, "food_count"), [desc("food_count"), "category_id"]
    )


def preview_categories(release: Release, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` foods by id in each category."""
    foods = select_food_columns(release, "category_id", "name_zh", "code")
    preview = top_per_group(foods, ["category_id"], ["food_id"], limit)
    return with_category(preview, release, "inner").select(
        "category_id", "category", "food_id", "name_zh", "code"
    )


def denormalize_measurements(release: Release) -> DataFrame:
    """Join measurements to their food, nutrient and category names, dropping those with no food or no nutrient."""
    foods = with_category(
        select_food_columns(release, "code", "name_zh", "category_id"), release, "left"
    )
    nutrient_categories = release.nutrient_categories.toDF(
        "category_id", "nutrient_category"
    )
    nutrients = release.nutrients.withColumnsRenamed(
        {"id": "nutrient_id", "name": "nutrient_name"}
    )
    nutrients = nutrients.join(nutrient_categories, "category_id", "left")
    facts = skew_join(release.food_nutrients, foods.drop("category_id"), ["food_id"])
    return skew_join(facts, nutrients, ["nutrient_id"]).select(
        "food_id",
        "code",
        "name_zh",
        "category",
        "nutrient_id",
        "nutrient_name",
        "nutrient_category",
        "unit",
        "value_per_100g",
        "sample_count",
        "std_deviation",
    )


def _with_position(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    return number_rows(df, order_by, "place").select(
        col("place").cast("int"), *df.columns
    )
