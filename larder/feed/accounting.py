"""Reconciliation reports for data that a build silently drops or duplicates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from larder.feed.cleaning import FIELD_RULES, trim_fields
from larder.feed.normalize import (
    get_distinct_foods,
    measurements,
    extract_nutrients,
    explode_measurements,
)
from larder.functions.numbers import parse_number
from larder.operators.joins import measured, skew_join
from larder.session import run_concurrently
from larder.sources.schemas import NUMERIC_FIELDS
from larder.sources.tables import literal_table
from larder.vocabulary import RATIO_ANALYTE, RATIO_COMPONENTS

OUTCOMES = ("no_code", "no_nutrient", "bad_ratio", "ratio", "plain")


def find_parse_failures(raw: DataFrame) -> DataFrame:
    """Return non-blank values that fail numeric parsing, with row and distinct code counts per field and value."""
    failure_conditions = {
        field: FIELD_RULES[field](col(field)).isNull() for field in NUMERIC_FIELDS
    }
    failure_conditions["value_raw"] = (
        col("nutrient_name") != RATIO_ANALYTE
    ) & parse_number(col("value_raw")).isNull()
    return (
        trim_fields(raw)
        .select(
            "code",
            *(
                when(failed, col(field)).alias(field)
                for field, failed in failure_conditions.items()
            )
        )
        .unpivot("code", list(failure_conditions), "field", "raw_text")
        .where(col("raw_text") != "")
        .groupBy("field", "raw_text")
        .agg(count("*").alias("row_count"), count_distinct("code").alias("code_count"))
    )


def find_value_conflicts(raw: DataFrame) -> DataFrame:
    """Return (code, nutrient name) pairs with conflicting values. A build keeps all values; readers use the maximum."""
    value = col("value_per_100g")
    return (
        measurements(raw)
        .dropna(subset="code")
        .groupBy("code", "nutrient_name")
        .agg(
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .where(col("min_value") < col("max_value"))
    )


def reconcile(raw: DataFrame) -> DataFrame:
    """Count feed rows and the fact rows they produce, grouped by outcome.

    A row's fact count is the number of foods matching its code times the number of nutrients matching
    its name, so the fact table does not need to be built.
    """
    spark = raw.sparkSession
    food_counts = get_distinct_foods(raw).groupBy("code").count().toDF("code", "foods")
    nutrient_counts = (
        extract_nutrients(raw)
        .groupBy("name")
        .count()
        .toDF("nutrient_name", "nutrients")
    )
    food_counts, nutrient_counts = run_concurrently(
        spark, [partial(measured, food_counts), partial(measured, nutrient_counts)]
    )
    ambiguous_components = nutrient_counts.where(
        col("nutrient_name").isin(*RATIO_COMPONENTS) & (col("nutrients") > 1)
    )

    from_ratio = col("from_ratio")
    is_first_piece = col("piece") == 0
    outcome = (
        when(isnull("code"), "no_code")
        .when(from_ratio.isNull(), "no_nutrient")
        .when(isnull("piece"), "bad_ratio")
        .when(from_ratio, "ratio")
        .otherwise("plain")
    )
    fact_count = col("foods") * col("nutrients")
    has_fanout = (fact_count > 1) | (
        (outcome == "ratio") & lit(not ambiguous_components.isEmpty())
    )
    totals = (
        skew_join(
            skew_join(
                explode_measurements(raw), nutrient_counts, ["nutrient_name"], "left"
            ),
            food_counts,
            ["code"],
            "left",
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            count_if(is_first_piece | isnull("piece")).alias("feed_rows"),
            F.sum(fact_count).alias("fact_rows"),
            F.sum(when(isnull("value_per_100g"), fact_count)).alias("null_fact_rows"),
            count_if(is_first_piece & has_fanout).alias("multiplied_rows"),
        )
    )
    outcomes = literal_table(spark, [(name,) for name in OUTCOMES], "outcome string")
    return outcomes.join(totals, "outcome", "left").fillna(0)
