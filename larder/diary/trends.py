"""Dietary trends derived from daily totals.

Window functions here run over one row per user and date, so window partition size is bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    least,
    try_divide,
    unix_date,
    when,
)

from larder.diary.intake import USER_DAY_KEY
from larder.functions.numbers import sum_columns, round_for_comparison
from larder.operators.joins import skew_join
from larder.sources.tables import literal_table
from larder.vocabulary import KCAL_PER_GRAM

# Recommended daily amounts: energy in kcal, sodium in mg, the others in g.
DAILY_VALUES = {
    "energy": 2000.0,
    "protein": 60.0,
    "fat": 60.0,
    "carbohydrate": 300.0,
    "sodium": 2000.0,
}

_WEEK_DAYS = 7


def build_standard_daily_values(spark: SparkSession) -> DataFrame:
    return literal_table(
        spark, list(DAILY_VALUES.items()), "nutrient string, daily_value double"
    )


def compute_macro_ratios(daily_totals: DataFrame) -> DataFrame:
    """Compute the energy from the three macronutrients and each one's percentage of it.

    The percentages are null if any component is negative or the total is not positive.
    """
    kcal = {column: col(column) * factor for column, factor in KCAL_PER_GRAM.items()}
    total = sum_columns(kcal.values())
    has_valid_shares = (least(*kcal.values()) >= 0) & (total > 0)
    shares = [
        when(has_valid_shares, energy * 100 / total).alias(f"{column}_pct")
        for column, energy in kcal.items()
    ]
    return daily_totals.select(*USER_DAY_KEY, total.alias("macro_kcal"), *shares)


def compare_to_daily_values(
    daily_totals: DataFrame, daily_values: DataFrame
) -> DataFrame:
    """Compute the mean and maximum percentage of the daily value, and the days above it, per user and nutrient.

    ``daily_values`` has a ``daily_value`` for each ``nutrient``, which names a column of ``daily_totals``.
    """
    nutrient_columns = [
        column for column, dtype in daily_totals.dtypes if dtype == "double"
    ]
    total = col("total")
    daily_value = col("daily_value")
    percent = try_divide(total * 100, daily_value)
    return (
        skew_join(
            daily_totals.unpivot("user_id", nutrient_columns, "nutrient", "total"),
            daily_values,
            ["nutrient"],
        )
        .groupBy("user_id", "nutrient", "daily_value")
        .agg(
            count(total).alias("known_days"),
            avg(percent).alias("mean_pct"),
            F.max(percent).alias("max_pct"),
            count_if(round_for_comparison(total) > daily_value).alias("days_over"),
        )
    )


def compute_rolling_week_stats(
    daily_totals: DataFrame, sodium_limit: float = DAILY_VALUES["sodium"]
) -> DataFrame:
    """Compute trailing seven-day means and the streak of days over the sodium limit, per user and logged date.

    A date without entries is excluded from the means rather than counted as zero, and it ends a streak.
    """
    day, is_over = col("day"), col("is_over")
    user_window = Window.partitionBy("user_id").orderBy(day)
    week_window = user_window.rangeBetween(1 - _WEEK_DAYS, 0)
    continues_streak = lag(when(is_over, day)).over(user_window).eqNullSafe(day - 1)
    return (
        daily_totals.withColumns(
            {
                "day": unix_date("eaten_on"),
                "is_over": round_for_comparison(col("sodium")) > sodium_limit,
            }
        )
        .withColumn("run_start", when(is_over & ~continues_streak, day))
        .select(
            *USER_DAY_KEY,
            count("*").over(week_window).alias("logged_days"),
            avg("energy").over(week_window).alias("mean_energy"),
            avg("sodium").over(week_window).alias("mean_sodium"),
            when(is_over, day - F.max("run_start").over(user_window) + 1)
            .otherwise(0)
            .cast("long")
            .alias("sodium_streak"),
        )
    )
