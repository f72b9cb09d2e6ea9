"""Size shuffle partitions by row count.

Adaptive query execution coalesces the session's shuffle partitions but does not split them for a sort or aggregation.
Without explicit sizing, each task processes a fixed fraction of a table, however large the table grows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

# Sorting or aggregating this many narrow rows (a few numbers and codes) takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * ROWS_PER_TASK)))


def repartition_by_row_count(
    rows: DataFrame, *keys: Column | str, row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, which a later groupBy or window on those keys reuses.

    Triggers a count unless ``row_count`` gives the number of rows or an upper bound. Its value never affects results.
    """
    row_count = rows.count() if row_count is None else row_count
    return rows.repartition(
        estimate_partition_count(rows.sparkSession, row_count), *keys
    )
