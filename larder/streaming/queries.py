"""Entry points that run each streaming job over all available data in its input table.

When rerun with the same output folder, a job reads only the files added since its previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.release import open_release
from larder.sources.scratch import scratch_path
from larder.streaming.compliance import LabelCompliance
from larder.streaming.diary import DailyTotals, MealSessions, SodiumAlerts
from larder.streaming.ingest import CurrentValues, FileIngestion
from larder.streaming.job import stream_table


def stream_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed laboratory files, skipping duplicates, and return the cleaned records."""
    job = FileIngestion(spark, _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "feed_files"))


def stream_value_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of corrections, which may be late or duplicated, and return the current measurements."""
    job = CurrentValues(open_release(spark, data_dir), _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the diary stream into daily totals per user, quarantining entries over two days late."""
    job = DailyTotals(open_release(spark, data_dir), _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "intake_log"))


def stream_sodium_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first diary entry per user and day whose running sodium total exceeds the limit."""
    job = SodiumAlerts(open_release(spark, data_dir), _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "intake_log"))


def stream_meal_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the diary stream into meals by inactivity gap and return each meal's totals."""
    job = MealSessions(open_release(spark, data_dir), _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "intake_log"))


def stream_label_compliance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the scanned package labels that deviate from the stored values by over 20%, per maker and week."""
    job = LabelCompliance(open_release(spark, data_dir), _folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "package_labels"))


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "stream")
