"""Nutrient intake from diary entries.

An entry is *valid* if it has a timestamp and a finite, positive weight. It may be delivered more than once,
always as an exact copy, and is deduplicated. Food codes must match exactly. An unmatched entry, or one whose
food lacks an amount, is excluded from the sum, so a total with no known amounts is null rather than zero.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    isnull,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
)

from larder.catalog.amounts import pivot_code_amounts, get_code_amounts_long
from larder.functions.numbers import round_for_comparison, scale_to_portion, is_positive
from larder.operators.joins import prepare_lookup_side, measured, skew_join
from larder.operators.ranking import top_per_group
from larder.operators.sizing import repartition_by_row_count
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import MAIN_NUTRIENTS

USER_DAY_KEY = ["user_id", "eaten_on"]


def is_valid_entry() -> Column:
    return (
        col("eaten_at").isNotNull()
        & col("grams").isNotNull()
        & is_positive(col("grams"))
    )


def get_valid_entries(log: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return the deduplicated valid entries with an ``eaten_on`` date.

    Pass an upper bound as ``row_count`` to avoid counting the entries.
    """
    entries = log.where(is_valid_entry()).select(
        "entry_id", "user_id", "eaten_at", "food_code", "grams"
    )
    return (
        repartition_by_row_count(entries, "entry_id", row_count=row_count)
        .distinct()
        .withColumn("eaten_on", to_date("eaten_at"))
    )


def build_amount_lookup(
    release: Release, nutrients: Mapping[str, str] = MAIN_NUTRIENTS
) -> DataFrame:
    """Build a lookup table of amounts by ``food_code``, materialized and sized for the join with entries."""
    return prepare_lookup_side(
        pivot_code_amounts(release, nutrients).withColumnRenamed("code", "food_code")
    )


def build_portion_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build aggregates that sum each per-100 g amount column, scaled to the entries' ``grams``."""
    return [
        F.sum(scale_to_portion(col(column), col("grams"))).alias(column)
        for column in columns
    ]


def group_by_user_day(entries: DataFrame, row_count: int | None = None) -> GroupedData:
    """Group entries by user and date, keeping the number of entries per task bounded.

    A join on food spreads a user's entries across partitions, so partial aggregation would hold nearly one group per
    entry. Repartitioning first avoids that, and including the hour splits a high-volume user's day across tasks.
    """
    return repartition_by_row_count(
        entries, *USER_DAY_KEY, hour("eaten_at"), row_count=row_count
    ).groupBy(*USER_DAY_KEY)


def daily_totals(
    release: Release, log: DataFrame, nutrients: Mapping[str, str] = MAIN_NUTRIENTS
) -> DataFrame:
    """Compute nutrient totals per user and date, counting valid ``entries`` and ``unmatched_entries`` among them."""
    row_count = log.count()
    joined = skew_join(
        get_valid_entries(log, row_count),
        build_amount_lookup(release, nutrients),
        ["food_code"],
        "left",
    )
    return group_by_user_day(joined, row_count).agg(
        count("*").alias("entries"),
        count_if(isnull("first_food_id")).alias("unmatched_entries"),
        *build_portion_aggregates(nutrients),
    )


def compute_nutrient_profiles(release: Release, log: DataFrame) -> DataFrame:
    """Compute the ``total``, its mean ``per_day`` and the share of the diet covered, per user and nutrient.

    A food has dozens of nutrients, so foods are exploded into nutrients last, after entries have been
    aggregated per user and food and sorted by user. The exploded rows are then aggregated map-side
    instead of being shuffled. Range partitioning splits a high-volume user across tasks.
    """
    entries = materialize(
        get_valid_entries(log).select("user_id", "eaten_on", "food_code", "grams")
    )
    user_totals = entries.groupBy("user_id").agg(
        count_distinct("eaten_on").alias("days"), F.sum("grams").alias("all_grams")
    )
    nutrient_keys = release.nutrients.groupBy(col("name").alias("nutrient_name")).agg(
        F.min("id").alias("key")
    )
    amounts_by_food = (
        skew_join(get_code_amounts_long(release), nutrient_keys, ["nutrient_name"])
        .groupBy(col("code").alias("food_code"))
        .agg(collect_list(struct("key", "amount")).alias("content"))
        .select(
            "food_code",
            col("content.key").alias("keys"),
            col("content.amount").alias("amounts"),
        )
    )
    user_food_totals = entries.groupBy("user_id", "food_code").agg(
        F.sum("grams").alias("grams")
    )
    intake = scale_to_portion(col("amounts")[col("index")], col("grams"))
    return (
        skew_join(user_food_totals, measured(amounts_by_food), ["food_code"])
        .repartitionByRange("user_id", "food_code")
        .sortWithinPartitions("user_id")
        .select("user_id", "grams", "amounts", posexplode("keys").alias("index", "key"))
        .groupBy("user_id", "key")
        .agg(F.sum(intake).alias("total"), F.sum("grams").alias("grams"))
        .join(user_totals, "user_id")
        .join(nutrient_keys, "key")
        .select(
            "user_id",
            "nutrient_name",
            "total",
            (col("total") / col("days")).alias("per_day"),
            (col("grams") * 100 / col("all_grams")).alias("covered_pct"),
        )
    )


def get_top_nutrient_sources(
    release: Release, log: DataFrame, nutrient_name: str, k: int = 3
) -> DataFrame:
    """Return each user's top ``k`` food codes by ``intake`` of a nutrient, with their share of the user's total."""
    user_food_totals = (
        get_valid_entries(log)
        .groupBy("user_id", "food_code")
        .agg(count("*").alias("entries"), F.sum("grams").alias("grams"))
    )
    sources = materialize(
        skew_join(
            user_food_totals,
            build_amount_lookup(release, {"amount": nutrient_name}),
            ["food_code"],
        )
        .withColumn(
            "intake",
            round_for_comparison(scale_to_portion(col("amount"), col("grams"))),
        )
        .where(col("intake") > 0)
        .select("user_id", "food_code", "entries", "intake")
    )
    return (
        top_per_group(sources, ["user_id"], [desc("intake"), "food_code"], k)
        .join(
            sources.groupBy("user_id").agg(F.sum("intake").alias("all_intake")),
            "user_id",
        )
        .withColumn("share_pct", col("intake") * 100 / col("all_intake"))
        .select("user_id", "place", "food_code", "entries", "intake", "share_pct")
    )


def estimate_food_reach(log: DataFrame) -> DataFrame:
    """Estimate the distinct user count per food code, with the first and last time the food was eaten.

    The theta sketch keeps the 8,192 smallest hashes. It is exact below that cardinality and within about 1%
    above it. It stays small for rare foods and is unaffected by row order or duplicate entries.
    """
    user_estimate = theta_sketch_estimate(theta_sketch_agg("user_id", 13))
    return (
        log.dropna(subset="food_code")
        .groupBy("food_code")
        .agg(
            user_estimate.alias("user_estimate"),
            F.min("eaten_at").alias("first_eaten_at"),
            F.max("eaten_at").alias("last_eaten_at"),
        )
    )
