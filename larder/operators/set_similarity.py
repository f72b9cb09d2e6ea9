"""Exact Jaccard similarity self-join using prefix filtering.

When the tokens of every set are sorted by ascending frequency, two similar sets must share a token in their
prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only those
rare tokens are used as join keys, so a token common to most sets generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from larder.operators.joins import skew_join, repartition_for_fanout
from larder.sources.scratch import materialize

_MEMBERS_PER_TILE = 256


def find_similar_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Return ``id`` < ``other_id`` and ``similarity`` for each pair of rows whose ``tokens`` meet the threshold.

    Identical sets are deduplicated for the search and only expanded into row pairs in the final step.
    """
    df = df.where(F.size("tokens") > 0).select(
        "id", sort_array(array_distinct("tokens")).alias("tokens")
    )
    sets = materialize(
        df.groupBy("tokens").agg(
            F.min("id").alias("set"), F.count("*").alias("members")
        )
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    similar_sets = (
        _candidate_set_pairs(sets, threshold)
        .join(sets, "set")
        .join(sets.toDF("other_tokens", "other_set", "other_members"), "other_set")
        .withColumn(
            "similarity",
            overlap / (F.size("tokens") + F.size("other_tokens") - overlap),
        )
        .where(col("similarity") >= threshold)
        .select("set", "other_set", "other_members", "similarity")
    )
    identical_sets = sets.where(col("members") > 1).select(
        "set",
        col("set").alias("other_set"),
        col("members").alias("other_members"),
        lit(1.0).alias("similarity"),
    )
    return _expand_set_pairs(df, sets, similar_sets.unionByName(identical_sets))


def _expand_set_pairs(
    df: DataFrame, sets: DataFrame, set_pairs: DataFrame
) -> DataFrame:
    """Expand set pairs into row pairs. Large sets are salted into tiles to spread them across tasks."""

    def tile_count(members_column: str) -> Column:
        return ceil(col(members_column) / _MEMBERS_PER_TILE)

    tile = pmod(xxhash64("id"), tile_count("members")).alias("tile")
    members = materialize(skew_join(df, sets, ["tokens"]).select("set", "id", tile))
    row_set_pairs = repartition_for_fanout(
        skew_join(members.drop("tile"), set_pairs, ["set"]), "id", "other_set"
    )
    row_set_pairs = row_set_pairs.withColumn(
        "tile", explode(sequence(lit(0), tile_count("other_members") - 1))
    )
    min_id = least("id", "other_id")
    max_id = greatest("id", "other_id")
    return (
        skew_join(
            row_set_pairs,
            members.toDF("other_set", "other_id", "tile"),
            ["other_set", "tile"],
        )
        .where((col("set") != col("other_set")) | (col("id") < col("other_id")))
        .select(min_id.alias("id"), max_id.alias("other_id"), "similarity")
    )


def _candidate_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that could meet the threshold, with ``other_set`` no larger than ``set``."""
    tokens = sets.select("set", explode("tokens").alias("token"))
    ranked_tokens = (
        skew_join(tokens, tokens.groupBy("token").count().hint("merge"), ["token"])
        .groupBy("set")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("ordered"))
        .select(
            "set",
            F.size("ordered").alias("size"),
            posexplode("ordered").alias("rank", "entry"),
        )
        .where(col("entry.count") > 1)
        .select(
            "entry.token", "set", "size", (col("size") - col("rank")).alias("remaining")
        )
    )
    size = col("size")
    other_size = col("other_size")
    overlap_ratio = threshold / (1 + threshold)
    probe_prefixes = ranked_tokens.where(
        _meets_threshold(col("remaining"), size * threshold)
    )
    index_prefixes = ranked_tokens.where(
        _meets_threshold(col("remaining"), size * 2 * overlap_ratio)
    )
    return (
        skew_join(
            probe_prefixes,
            index_prefixes.toDF("token", "other_set", "other_size", "other_remaining"),
            ["token"],
        )
        .where(
            (size > other_size)
            | ((size == other_size) & (col("set") > col("other_set")))
        )
        .where(
            _meets_threshold(
                least("remaining", "other_remaining"),
                (size + other_size) * overlap_ratio,
            )
        )
        .select("set", "other_set")
        .distinct()
    )


def _meets_threshold(count: Column, min_count: Column) -> Column:
    """Compare with a tolerance so that floating-point error never filters out a valid pair."""
    return count >= min_count - 1e-9
