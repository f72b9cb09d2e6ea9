"""Validate package nutrition labels against the stored nutrient values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    to_date,
    trunc,
    try_divide,
    when,
)

from larder.functions.numbers import round_for_comparison, finite_or_null, is_positive
from larder.operators.joins import skew_join

LABEL_TOLERANCE = 0.2
WEEKLY_KEYS = ["maker", "week_start"]
WEEKLY_COUNTS = ["label_count", "checked_labels", "failed_labels"]


def check_declared_amounts(
    labels_df: DataFrame, amounts_df: DataFrame, tolerance: float = LABEL_TOLERANCE
) -> DataFrame:
    """Return a ``status`` per declared amount: ok, over, under, or unknown if the declared or stored value is null.

    ``amounts_df`` has the columns ``code``, ``nutrient_name`` and ``amount``. The tolerance is inclusive and
    relative to the stored value, so a stored zero matches only a declared zero.
    """
    serving = col("serving_grams")
    declared_df = labels_df.select(
        "*", posexplode("declared").alias("index", "line")
    ).select(
        "label_id",
        (col("index") + 1).alias("pos"),
        col("food_code").alias("code"),
        "line.nutrient_name",
        when(
            is_positive(serving), finite_or_null(col("line.amount")) * 100 / serving
        ).alias("declared_per_100g"),
    )
    declared = col("declared_per_100g")
    stored = col("amount")
    status = (
        when(declared.isNull() | stored.isNull(), "unknown")
        .when(
            round_for_comparison(F.abs(declared - stored) - tolerance * F.abs(stored))
            <= 0,
            "ok",
        )
        .when(declared > stored, "over")
        .otherwise("under")
    )
    return skew_join(declared_df, amounts_df, ["code", "nutrient_name"], "left").select(
        "label_id",
        "pos",
        "nutrient_name",
        declared,
        stored.alias("stored_per_100g"),
        status.alias("status"),
    )


def weekly_counts(labels_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    """Count scanned, checked and failed labels per manufacturer and week. Weeks start on Monday."""
    status = col("status")
    label_results_df = (
        check_declared_amounts(labels_df, amounts_df)
        .groupBy("label_id")
        .agg(
            bool_or(status != "unknown").alias("checked"),
            bool_or(status.isin("over", "under")).alias("failed"),
        )
    )
    return (
        labels_df.dropna(subset="scanned_at")
        .join(label_results_df, "label_id", "left")
        .groupBy("maker", trunc(to_date("scanned_at"), "week"))
        .agg(count("*"), count_if("checked"), count_if("failed"))
        .toDF(*WEEKLY_KEYS, *WEEKLY_COUNTS)
    )


def with_failure_rate(weekly_df: DataFrame) -> DataFrame:
    """Add ``failed_pct``, which is null for weeks with no checked labels."""
    return weekly_df.withColumn(
        "failed_pct", try_divide(col("failed_labels") * 100.0, col("checked_labels"))
    )
