"""As-of (point-in-time) join: look up the value in effect for each row's key at the row's time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from larder.operators.joins import measured, skew_join
from larder.operators.ordering import last_non_null, sliced_window
from larder.sources.scratch import materialize


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, few_versions: int = 128
) -> DataFrame:
    """Add the ``value`` of the key's latest version at or before each row's time; null if there is none.

    ``versions`` must have non-null key, time and ``value`` columns and be unique by key and time. The join
    avoids a per-key Cartesian product. Keys with at most ``few_versions`` versions use an array lookup.
    Hot keys have their rows and versions unioned into a timeline, which may span any number of tasks.
    """
    versions = materialize(versions.select(key, time_col, "value"))
    hot_keys = materialize(
        versions.groupBy(key).count().where(col("count") > few_versions).select(key)
    )
    if hot_keys.isEmpty():
        return _join_by_lookup(df, versions, key, time_col)
    cold_sides, hot_sides = (
        [skew_join(side, hot_keys, [key], how) for side in (df, versions)]
        for how in ("left_anti", "left_semi")
    )
    return _join_by_lookup(*cold_sides, key, time_col).unionByName(
        _join_by_window(*hot_sides, key, time_col)
    )


def _join_by_lookup(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    histories = versions.groupBy(key).agg(
        sort_array(collect_list(struct(time_col, "value"))).alias("_history")
    )
    eligible_versions = F.filter(
        "_history", lambda version: version[time_col] <= col(time_col)
    )
    return skew_join(df, measured(histories), [key], "left").select(
        *df.columns, try_element_at(eligible_versions, lit(-1))["value"].alias("value")
    )


def _join_by_window(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Forward-fill values over a combined timeline of rows and versions.

    Versions have a null tie-breaker, so they sort before rows with the same time. Rows have a hash
    tie-breaker, so those with the same time can be split across partitions.
    """
    hashed = df.withColumn("_tie", xxhash64(*df.columns))
    timeline = hashed.unionByName(
        versions.withColumnRenamed("value", "_set_to"), allowMissingColumns=True
    )
    filled = sliced_window(
        timeline,
        [key],
        [time_col, asc_nulls_first("_tie")],
        value=last_non_null("_set_to"),
    )
    return filled.dropna(subset="_tie").select(*df.columns, "value")
