"""Diary jobs over the release and ``intake_log`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.diary import intake, meals, photos, trends
from larder.sources.release import open_release
from larder.sources.tables import read_table
from larder.vocabulary import SODIUM


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's energy, macronutrients and sodium per day."""
    return intake.daily_totals(
        open_release(spark, data_dir), _read_intake_log(spark, data_dir)
    )


def daily_macro_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each user's daily energy that come from protein, fat and carbohydrate."""
    return trends.compute_macro_ratios(daily_intake(spark, data_dir))


def percent_of_daily_value(
    spark: SparkSession, data_dir: str, daily_values: DataFrame | None = None
) -> DataFrame:
    """Compare each user's daily intake to ``daily_values``, which defaults to the standard recommended amounts."""
    if daily_values is None:
        daily_values = trends.build_standard_daily_values(spark)
    return trends.compare_to_daily_values(daily_intake(spark, data_dir), daily_values)


def rolling_week_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rolling seven-day means and streaks of days over the sodium limit."""
    return trends.compute_rolling_week_stats(daily_intake(spark, data_dir))


def user_nutrient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean daily intake of every nutrient, and the share of the diet that it covers."""
    return intake.compute_nutrient_profiles(
        open_release(spark, data_dir), _read_intake_log(spark, data_dir)
    )


def top_sodium_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three foods by sodium intake."""
    sources = intake.get_top_nutrient_sources(
        open_release(spark, data_dir), _read_intake_log(spark, data_dir), SODIUM
    )
    return sources.withColumnRenamed("intake", "sodium")


def meal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full diary into meals, to backfill or verify the streaming output."""
    return meals.sessionize_meals(
        open_release(spark, data_dir), _read_intake_log(spark, data_dir)
    )


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per food, to assess the impact of an incorrect value."""
    return intake.estimate_food_reach(_read_intake_log(spark, data_dir))


def resolve_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching food for each noisy label produced by photo recognition."""
    return photos.match_labels_to_foods(
        open_release(spark, data_dir).foods, _read_intake_log(spark, data_dir)
    )


def photo_meal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nutrient totals for each photographed meal from its recognized labels and portions."""
    return photos.compute_meal_totals(
        open_release(spark, data_dir), _read_intake_log(spark, data_dir)
    )


def _read_intake_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_log")
