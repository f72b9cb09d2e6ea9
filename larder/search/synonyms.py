"""Synonym extraction, name-based grouping and near-duplicate detection for foods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    split,
    transform,
    zeroifnull,
)

from larder.functions.text import fold_case, grams, trim_spaces
from larder.operators.components import connected_components
from larder.operators.joins import skew_join
from larder.operators.set_similarity import find_similar_pairs
from larder.operators.substrings import GRAM_WIDTH

# Comma, full-width comma, enumeration comma and semicolon.
_ALIAS_DELIMITER = "[,，、;]"


def synonym_pairs(foods: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode aliases into ``synonym``, ``food_id``, ``name_zh`` and extra columns, excluding the food's own name."""
    aliases = array_distinct(
        transform(split("alias", _ALIAS_DELIMITER), lambda alias: trim_spaces(alias))
    )
    synonym = col("synonym")
    pairs = foods.select(
        explode(aliases).alias("synonym"),
        col("id").alias("food_id"),
        "name_zh",
        *extra_columns
    )
    return pairs.where((synonym != "") & ~synonym.eqNullSafe(col("name_zh")))


def synonym_table(foods: DataFrame) -> DataFrame:
    """Return synonym pairs with each synonym's ``food_count``. A count above 1 means it is ambiguous."""
    pairs = synonym_pairs(foods)
    return skew_join(
        pairs, pairs.groupBy("synonym").agg(count("*").alias("food_count")), ["synonym"]
    )


def group_by_shared_names(foods: DataFrame) -> DataFrame:
    """Group foods into connected components by shared names or synonyms, using the lowest id as ``group_id``.

    Foods that share a name are linked only to the one with the lowest id, so even a very common name
    adds just one edge per food.
    """
    official_names = foods.select(
        col("name_zh").alias("name"), col("id").alias("food_id")
    ).where("name != ''")
    names = official_names.union(synonym_pairs(foods).select("synonym", "food_id"))
    name_stats = names.groupBy("name").agg(
        F.min("food_id").alias("first_id"), count("*").alias("holders")
    )
    edges = skew_join(names, name_stats.where("holders > 1"), ["name"]).select(
        "food_id", "first_id"
    )
    components = connected_components(edges).toDF("food_id", "group_id")
    members = (
        foods.select(col("id").alias("food_id"))
        .join(components, "food_id", "left")
        .withColumn("group_id", coalesce("group_id", "food_id"))
    )
    return skew_join(
        members, components.groupBy("group_id").count(), ["group_id"], "left"
    ).select("food_id", "group_id", (zeroifnull("count") + 1).alias("group_size"))


def find_near_duplicates(foods: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find all pairs of foods whose case-folded Chinese names have a trigram similarity of at least ``threshold``."""
    token_sets = foods.select(
        "id", grams(fold_case("name_zh"), GRAM_WIDTH).alias("tokens")
    )
    return find_similar_pairs(token_sets, threshold).withColumnRenamed("id", "food_id")
