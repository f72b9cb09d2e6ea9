"""Fuzzy matching of misspelt food names by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, length, lit

from larder.operators.edit_distance import MAX_EDITS, find_closest_texts
from larder.operators.joins import skew_join


def find_nearest_names(names_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Return each distinct ``query`` with its nearest ``text`` row and ``distance``, breaking ties by lowest ``id``.

    The edit distance must be at most two and less than half the query length. Unmatched queries are dropped.
    """
    max_edits = least(lit(MAX_EDITS), floor((length("query") - 1) / 2))
    closest_df = find_closest_texts(
        queries_df.where(col("query") != "").withColumn("max_edits", max_edits),
        names_df,
    )
    return skew_join(closest_df, names_df, ["id"])


def find_nearest_foods(foods_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Fuzzy match queries to Chinese food names and return ``query``, ``food_id``, ``name_zh`` and ``distance``."""
    nearest_df = find_nearest_names(
        foods_df.select("id", col("name_zh").alias("text")), queries_df
    )
    return nearest_df.select(
        "query", col("id").alias("food_id"), col("text").alias("name_zh"), "distance"
    )
