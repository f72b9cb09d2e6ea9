"""Model jobs that read the release and the ``intake_log`` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.models.category import predict_categories
from larder.models.energy import predict_energy
from larder.models.exchange_groups import cluster_exchange_groups
from larder.models.label_matcher import match_labels
from larder.models.minerals import estimate_minerals
from larder.sources.release import open_release
from larder.sources.tables import read_table


def predict_food_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each food's energy from its macronutrients and return it alongside the measured value."""
    return predict_energy(open_release(spark, data_dir))


def predict_food_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each food's category, to fill in missing categories and cross-check existing ones."""
    return predict_categories(open_release(spark, data_dir))


def impute_minerals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate potassium, calcium, magnesium and phosphorus for every food."""
    return estimate_minerals(open_release(spark, data_dir))


def learn_label_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each photo label to a food using other users' confirmations."""
    return match_labels(
        open_release(spark, data_dir).foods, read_table(spark, data_dir, "intake_log")
    )


def cluster_food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster foods into twelve exchange groups by macronutrient profile."""
    return cluster_exchange_groups(open_release(spark, data_dir))
