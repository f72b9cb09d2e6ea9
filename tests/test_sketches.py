"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, exp, lit, randn

from larder.catalog.summaries import estimate_nutrient_quantiles
from larder.diary.intake import estimate_food_reach
from larder.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, awkward_dir):
    synthetic_df = spark.range(100_000).select(
        lit(500).alias("nutrient_id"), exp(randn(1)).alias("value_per_100g")
    )
    facts_df = (
        read_table(spark, awkward_dir, "food_nutrients")
        .select(*synthetic_df.columns)
        .union(synthetic_df)
    )
    grouped = (
        facts_df.toPandas()
        .loc[lambda pdf: np.isfinite(pdf.value_per_100g)]
        .groupby("nutrient_id")
        .value_per_100g
    )
    quantiles = estimate_nutrient_quantiles(facts_df).collect()
    assert len(quantiles) == grouped.ngroups
    for row in quantiles:
        values = grouped.get_group(row.nutrient_id).to_numpy()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (25, 50, 75, 99):
            estimate = row[f"p{percentile}"]
            rank = percentile / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert estimate in values
            assert (values < estimate).sum() <= rank + tolerance and (
                values <= estimate
            ).sum() >= rank - tolerance


def test_reach_estimate_is_within_tolerance_and_ignores_order_and_duplicates(
    spark, awkward_dir
):
    staple_df = spark.range(200_000).select(
        col("id").alias("user_id"), lit("staple").alias("food_code")
    )
    intake_df = read_table(spark, awkward_dir, "intake_log").unionByName(
        staple_df, allowMissingColumns=True
    )
    exact_df = intake_df.groupBy("food_code").agg(
        count_distinct("user_id"), F.min("eaten_at"), F.max("eaten_at")
    )
    expected = {code: stats for code, *stats in exact_df.collect() if code is not None}
    reach = estimate_food_reach(intake_df).collect()
    assert len(reach) == len(expected)
    for code, estimate, *timestamps in reach:
        assert (
            abs(estimate - expected[code][0]) <= 0.04 * expected[code][0]
            and timestamps == expected[code][1:]
        )
    assert_same_rows(estimate_food_reach(intake_df.union(intake_df).coalesce(1)), reach)
