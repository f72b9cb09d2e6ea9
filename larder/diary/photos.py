"""Nutrient totals for photographed meals. An upstream recognizer gives each item a noisy ``photo_label``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from larder.catalog.amounts import pivot_food_amounts
from larder.diary.intake import build_portion_aggregates
from larder.functions.numbers import is_positive
from larder.functions.text import blank_to_null, trim_spaces
from larder.operators.joins import skew_join
from larder.search.fuzzy import find_nearest_foods
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import ENERGY_AND_MACROS


def clean_label() -> Column:
    return blank_to_null(trim_spaces("photo_label"))


def match_labels_to_foods(foods: DataFrame, log: DataFrame) -> DataFrame:
    """Match each distinct ``label`` to the nearest Chinese food name by edit distance, or nulls if none is close."""
    labels = (
        log.dropna(subset="photo_label").select(clean_label().alias("query")).dropna()
    )
    labels = materialize(labels.distinct())
    return labels.join(
        find_nearest_foods(foods, labels), "query", "left"
    ).withColumnRenamed("query", "label")


def compute_meal_totals(release: Release, log: DataFrame) -> DataFrame:
    """Compute the item count, resolved item count, and energy and macronutrient totals per photo."""
    grams = col("grams")
    log = log.dropna(subset="photo_id")
    items = log.select(
        "entry_id",
        "photo_id",
        clean_label().alias("label"),
        when(is_positive(grams), grams).alias("grams"),
    ).distinct()
    label_matches = match_labels_to_foods(release.foods, log).select("label", "food_id")
    amounts = skew_join(
        label_matches, pivot_food_amounts(release, ENERGY_AND_MACROS), ["food_id"]
    )
    return (
        skew_join(items, amounts, ["label"], "left")
        .groupBy("photo_id")
        .agg(
            count("*").alias("items"),
            count("food_id").alias("resolved_items"),
            *build_portion_aggregates(ENERGY_AND_MACROS)
        )
    )
