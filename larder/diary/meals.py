"""Sessionizes diary entries into meals: a gap of more than 30 minutes starts a new meal."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hour, minute, to_date, when

from larder.diary.intake import (
    build_amount_lookup,
    build_portion_aggregates,
    get_valid_entries,
)
from larder.operators.joins import skew_join
from larder.operators.sizing import repartition_by_row_count
from larder.sources.release import Release
from larder.vocabulary import ENERGY

MEAL_SESSION_GAP = timedelta(minutes=30)


def sessionize_meals(release: Release, log: DataFrame) -> DataFrame:
    """Return each meal's user, ``started_at``, ``ended_at``, and total ``entries``, ``grams`` and ``energy``."""
    row_count = log.count()
    partial_meals = preaggregate_meal_entries(
        get_valid_entries(log, row_count),
        build_amount_lookup(release, {"energy": ENERGY}),
        row_count,
    )
    return merge_meals(partial_meals, row_count=row_count)


def preaggregate_meal_entries(
    entries: DataFrame, amounts: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Aggregate valid entries per user and 30-minute tumbling window, which is too short to contain a session gap.

    This leaves at most 48 rows per user and day regardless of skew, so ``merge_meals`` can sort them per user.
    Pass an upper bound as ``row_count`` to avoid counting the entries.
    """
    eaten_at = col("eaten_at")
    half_hour = floor(
        (hour(eaten_at) * 3600 + minute(eaten_at) * 60)
        / MEAL_SESSION_GAP.total_seconds()
    )
    window_columns = {"day": to_date(eaten_at), "half_hour": half_hour}
    joined = skew_join(entries, amounts, ["food_code"], "left").withColumns(
        window_columns
    )
    return (
        repartition_by_row_count(
            joined, "user_id", *window_columns, row_count=row_count
        )
        .groupBy("user_id", *window_columns)
        .agg(
            F.min(eaten_at).alias("started_at"),
            F.max(eaten_at).alias("ended_at"),
            count("*").alias("entries"),
            F.sum("grams").alias("grams"),
            *build_portion_aggregates(["energy"]),
        )
        .drop("day", "half_hour")
    )


def merge_meals(
    partial_meals: DataFrame,
    *,
    cut_at_midnight: bool = False,
    row_count: int | None = None
) -> DataFrame:
    """Merge partial or complete meals that overlap or are at most ``MEAL_SESSION_GAP`` apart.

    Pass an upper bound as ``row_count`` to avoid counting the input rows.
    """
    day_keys = [to_date("started_at")] if cut_at_midnight else []
    user_window = Window.partitionBy("user_id", *day_keys).orderBy("started_at")
    latest_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_meal_start = latest_end.isNull() | (
        col("started_at") - latest_end > MEAL_SESSION_GAP
    )
    return (
        repartition_by_row_count(partial_meals, "user_id", row_count=row_count)
        .withColumn("opening", when(is_meal_start, col("started_at")))
        .withColumn("started_at", F.max("opening").over(user_window))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(column).alias(column) for column in ("entries", "grams", "energy")),
        )
    )
