"""Summary statistics of nutrient values across foods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    grouping,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from larder.catalog.amounts import (
    select_food_columns,
    filter_finite_values,
    get_food_amounts_long,
)
from larder.operators.quantiles import quantile, ranked_histogram
from larder.sources.release import Release
from larder.vocabulary import ENERGY, FAT, SODIUM

RAW = "生鮮"
# Fried, roasted, smoked, boiled, steamed and raw, in order of priority.
COOKING_METHODS = ("油炸", "烘烤", "煙燻", "水煮", "清蒸", RAW)

_REVIEW_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def compute_nutrient_distributions(release: Release) -> DataFrame:
    """Compute each nutrient's count, min, max, exact median, mean and standard deviation, per category and overall.

    Each food is counted once, using its maximum value. All statistics are computed from a histogram of values,
    which is far smaller than the fact table.
    """
    group_keys = ["scope", "category_id", "nutrient_id"]
    histogram = (
        filter_finite_values(release.food_nutrients)
        .groupBy("food_id", "nutrient_id")
        .agg(F.max("value_per_100g").alias("value"))
        .join(select_food_columns(release, "category_id"), "food_id")
        .groupingSets(
            [["category_id", "nutrient_id", "value"], ["nutrient_id", "value"]],
            "category_id",
            "nutrient_id",
            "value",
        )
        .agg(
            when(grouping("category_id") == 1, "all")
            .otherwise("category")
            .alias("scope"),
            F.count("*").alias("count"),
        )
    )
    value, count = col("value"), col("count")
    squared_deviations = F.sum(count * F.pow(value - col("mean"), 2))
    return (
        ranked_histogram(histogram, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("food_count"),
            F.min(value).alias("min_value"),
            quantile(0.5).alias("median_value"),
            F.max("mean").alias("mean_value"),
            F.max(value).alias("max_value"),
            sqrt(try_divide(squared_deviations, F.sum(count) - 1)).alias(
                "stddev_value"
            ),
        )
    )


def estimate_nutrient_quantiles(
    facts: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Compute each nutrient's exact count, min and max, and estimate its quartiles and p99 with a one-pass sketch."""
    value = col("value_per_100g")
    estimates = percentile_approx(
        value, list(_REVIEW_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_finite_values(facts)
        .groupBy("nutrient_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_REVIEW_QUANTILES)
            ),
            F.max(value).alias("max_value"),
        )
    )


def summarize_by_cooking_method(
    release: Release,
    nutrient_names: Sequence[str] = (ENERGY, FAT, SODIUM),
    methods: Sequence[str] = COOKING_METHODS,
    baseline: str = RAW,
) -> DataFrame:
    """Aggregate amounts by category, cooking method and nutrient, with each mean's ratio to the ``baseline`` mean.

    A release has no cooking method column, so the method is inferred as the first keyword in ``methods`` found
    in the food's name, falling back to the first found in its description.
    """
    method = coalesce(
        *(
            when(col(field).contains(word), word)
            for field in ("name_zh", "description")
            for word in methods
        )
    )
    summary = (
        get_food_amounts_long(release, nutrient_names)
        .join(
            select_food_columns(
                release, "category_id", method.alias("method")
            ).dropna(),
            "food_id",
        )
        .groupBy("category_id", "method", "nutrient_name")
        .agg(
            F.count("*").alias("food_count"),
            F.min("amount").alias("min_value"),
            avg("amount").alias("mean_value"),
            F.max("amount").alias("max_value"),
        )
    )
    mean = col("mean_value")
    window = Window.partitionBy("category_id", "nutrient_name")
    baseline_mean = F.max(when((col("method") == baseline) & (mean > 0), mean)).over(
        window
    )
    return summary.withColumn("ratio_to_raw", mean / baseline_mean)
