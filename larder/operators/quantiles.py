"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from larder.operators.ordering import group_sum, running_sum, sliced_window


def ranked_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative counts that ``quantile`` needs to a histogram of ``keys``, ``value`` and ``count``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory, so this ranks them
    across partitions instead. It also adds the group's ``mean`` to each row.
    """
    ranked = sliced_window(
        histogram.withColumn("_mass", col("value") * col("count")),
        keys,
        ["value"],
        _up_to=running_sum("count"),
        _total=group_sum("count"),
        _total_mass=group_sum("_mass"),
    )
    return ranked.withColumn("mean", col("_total_mass") / col("_total"))


def quantile(probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile of a ``ranked_histogram``."""
    position = (col("_total") - 1) * probability
    lower = F.min(when(col("_up_to") > floor(position), col("value")))
    upper = F.min(when(col("_up_to") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability. Values must not be null."""
    histogram = df.groupBy(*keys, col(column).alias("value")).count()
    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return ranked_histogram(histogram, keys).groupBy(*keys).agg(*quantiles)
