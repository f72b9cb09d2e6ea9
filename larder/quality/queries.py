"""Data quality jobs over the release and the ``package_labels`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.catalog.amounts import get_code_amounts_long, filter_to_requested_nutrients
from larder.quality import integrity, plausibility
from larder.quality.package_labels import check_declared_amounts
from larder.quality.validation import validate_stored
from larder.sources.release import open_release
from larder.sources.tables import read_table


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pre-publish check with its observed value, plus the overall result."""
    return validate_stored(spark, data_dir).to_frame(spark)


def list_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that fail the orphan checks."""
    return integrity.find_orphans(open_release(spark, data_dir))


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many foods have a missing or negative value for each nutrient."""
    return integrity.compute_coverage(open_release(spark, data_dir))


def duplicate_food_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate food codes and the attributes that differ between the duplicates."""
    return integrity.find_duplicate_codes(open_release(spark, data_dir).foods)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each expected not-null and unique constraint."""
    return integrity.count_constraint_violations(open_release(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that are outliers for their nutrient."""
    return plausibility.find_outliers(open_release(spark, data_dir).food_nutrients)


def implausible_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foods whose measurements fail the mass or energy consistency check."""
    return plausibility.find_inconsistent_foods(open_release(spark, data_dir))


def verify_package_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each amount declared on a package label is within 20% of the stored value."""
    labels_df = read_table(spark, data_dir, "package_labels")
    release = filter_to_requested_nutrients(
        open_release(spark, data_dir), labels_df.selectExpr("inline(declared)")
    )
    return check_declared_amounts(labels_df, get_code_amounts_long(release))
