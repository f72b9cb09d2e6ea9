"""Skew-tolerant equi-joins and size-based join strategy selection."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from larder.sources.filesystem import Location
from larder.sources.scratch import materialize, scratch_path

_KEY_HASH = "_key_hash"
_MOST_BYTES_TO_HASH = 32 * 1024 * 1024
_MAX_IN_FILTER_KEYS = 500
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


class JoinSide(NamedTuple):
    """A materialized DataFrame with a join hint based on its size."""

    rows: DataFrame
    is_broadcast: bool


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to a ``groupBy`` on the join key,
    which is common with hot keys. Adding a hash of the key to the join keys leaves the result unchanged
    but gives the join its own partitioning, so both conditions hold under any session settings.
    """
    key_hash = xxhash64(*on)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        other.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *on], how
    )
    return joined.drop(_KEY_HASH)


def measured(table: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its actual size.

    Up to ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, which avoids shuffling the large
    side. Larger tables use a sort-merge join, which can spill and be split. Spark's own size estimate
    is unreliable here: it is far too high after a join, and too low after an ``explode``.
    """
    return prepare_join_side(table).rows


def prepare_join_side(table: DataFrame) -> JoinSide:
    """Prepare a join side as ``measured`` does, and also report whether it is broadcast.

    Use this when the caller's plan depends on whether the other side will be shuffled.
    """
    materialized, size_bytes = _materialize_with_size(table)
    if size_bytes <= _broadcast_threshold(table.sparkSession):
        return JoinSide(broadcast(materialized), is_broadcast=True)
    return JoinSide(materialized.hint("merge"), is_broadcast=False)


def prepare_lookup_side(table: DataFrame) -> DataFrame:
    """Materialize a lookup table with unique join keys and add a join hint based on its size.

    Unique keys shuffle evenly, so a table too large to broadcast can use a shuffled hash join, which streams the
    other side without sorting or buffering it. A hash table cannot spill, so large partitions still use sort-merge.
    """
    spark = table.sparkSession
    lookup, size_bytes = _materialize_with_size(table)
    if size_bytes <= _broadcast_threshold(spark):
        return broadcast(lookup)
    return lookup.hint(
        "shuffle_hash"
        if size_bytes <= _MOST_BYTES_TO_HASH * _shuffle_partitions(spark)
        else "merge"
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in the single-column DataFrame ``keys``.

    A small key set becomes a literal ``IN`` filter, which lets the scan skip most of a table sorted on that column.
    Larger sets use a semi join.
    """
    (column,) = keys.columns
    keys = keys.dropna().distinct()
    collected_keys = keys.take(_MAX_IN_FILTER_KEYS + 1)
    if len(collected_keys) <= _MAX_IN_FILTER_KEYS:
        return rows.where(col(column).isin([key for (key,) in collected_keys]))
    return skew_join(rows, measured(keys), [column], "left_semi")


def repartition_for_fanout(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by nearly unique keys across all shuffle partitions before a step that multiplies rows.

    Spark sizes tasks by input bytes, which does not account for the number of rows they generate.
    """
    return rows.repartition(_shuffle_partitions(rows.sparkSession), *keys)


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    path = scratch_path(table.sparkSession)
    return materialize(table, path), Location(table.sparkSession, path).size()


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)
