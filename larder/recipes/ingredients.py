"""Match free-text ingredients to foods, so that ingredients left out of recipe totals can be corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    zeroifnull,
)

from larder.functions.text import blank_to_null, trim_spaces
from larder.operators.joins import skew_join
from larder.search.fuzzy import find_nearest_foods
from larder.search.synonyms import synonym_pairs
from larder.sources.scratch import materialize


def match_ingredients(foods_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the match type (name, synonym or none), candidate count and usage counts for each raw ingredient."""

    def aggregate_candidates(names_df: DataFrame, kind: str) -> DataFrame:
        summary = struct(
            lit(kind).alias("matched_by"),
            F.min("id").alias("food_id"),
            count("*").alias("foods"),
        )
        return (
            names_df.toDF("name", "id").groupBy("name").agg(summary.alias(f"by_{kind}"))
        )

    usage_df = (
        items_df.dropna(subset="ingredient")
        .groupBy("ingredient")
        .agg(
            count("*").alias("line_count"),
            count_distinct("recipe_id").alias("recipe_count"),
        )
        .withColumn("name", blank_to_null(trim_spaces("ingredient")))
    )
    match = coalesce("by_name", "by_synonym")
    return (
        usage_df.join(
            aggregate_candidates(foods_df.select("name_zh", "id"), "name"),
            "name",
            "left",
        )
        .join(
            aggregate_candidates(
                synonym_pairs(foods_df).select("synonym", "food_id"), "synonym"
            ),
            "name",
            "left",
        )
        .select(
            "ingredient",
            coalesce(match["matched_by"], lit("none")).alias("matched_by"),
            match["food_id"].alias("food_id"),
            zeroifnull(match["foods"]).alias("candidate_count"),
            "line_count",
            "recipe_count",
        )
    )


def suggest_spellings(foods_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the closest food name, if any is close enough, for each ingredient with no name or synonym match."""
    unmatched_df = match_ingredients(foods_df, items_df).where(
        col("matched_by") == "none"
    )
    unmatched_df = materialize(
        unmatched_df.select(
            "ingredient", trim_spaces("ingredient").alias("query"), "line_count"
        )
    )
    nearest_df = skew_join(
        unmatched_df,
        find_nearest_foods(foods_df, unmatched_df.select("query").distinct()),
        ["query"],
    )
    return nearest_df.select(
        "ingredient", "food_id", "name_zh", "distance", "line_count"
    )
