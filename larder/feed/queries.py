"""Standalone jobs for each build step, reading ``feed_files`` or ``feed_records`` from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.feed import accounting, normalize
from larder.feed.cleaning import clean, clean_distinct
from larder.sources.deliveries import file_manifest, unpack_files
from larder.sources.tables import read_table, write_table


def read_feed_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw records from all delivered JSON files and write ``rejected_files``."""
    return _read_files(spark, data_dir, output_dir, ".json").drop("member_name")


def read_feed_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw records from all delivered ZIP archives and write ``rejected_files``."""
    return _read_files(spark, data_dir, output_dir, ".zip")


def feed_file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``file_manifest``: each delivered file's checksum, status and the file it duplicates."""
    return write_table(
        file_manifest(read_table(spark, data_dir, "feed_files")),
        output_dir,
        "file_manifest",
    )


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with trimmed, typed columns."""
    return clean(_read_feed_records(spark, data_dir))


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the food category dimension, with ids assigned in name order."""
    return normalize.build_name_dimension(
        clean_distinct(_read_feed_records(spark, data_dir), ["category"]), "category"
    )


def build_nutrient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nutrient category dimension, with ids assigned in name order."""
    nutrient_categories = clean_distinct(
        _read_feed_records(spark, data_dir), ["nutrient_category"]
    )
    return normalize.build_name_dimension(nutrient_categories, "nutrient_category")


def build_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of distinct foods, with ids assigned in code order."""
    return normalize.build_food_table(_read_feed_records(spark, data_dir))


def build_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nutrient table, with ids in category and name order and the fat ratio split into three components."""
    return normalize.build_nutrient_table(_read_feed_records(spark, data_dir))


def split_ratio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every fat ratio in the feed into its three component measurements."""
    return normalize.extract_ratio_measurements(_read_feed_records(spark, data_dir))


def build_food_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the measurement fact table, keyed by the newly assigned food and nutrient ids."""
    return normalize.build_fact_table(_read_feed_records(spark, data_dir))


def feed_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-blank values that fail numeric parsing and become null in a build."""
    return accounting.find_parse_failures(_read_feed_records(spark, data_dir))


def reconcile_feed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that a build drops, loads, splits or duplicates."""
    return accounting.reconcile(_read_feed_records(spark, data_dir))


def feed_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report food and nutrient pairs that have conflicting values in the feed."""
    return accounting.find_value_conflicts(_read_feed_records(spark, data_dir))


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def _read_files(
    spark: SparkSession, data_dir: str, output_dir: str | None, suffix: str
) -> DataFrame:
    delivery = unpack_files(
        read_table(spark, data_dir, "feed_files").where(
            col("file_name").endswith(suffix)
        )
    )
    write_table(delivery.rejected, output_dir, "rejected_files")
    return delivery.records
