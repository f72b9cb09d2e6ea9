"""Apply upserts and deletes to a release's measurements without rebuilding it.

Changes are keyed by the (code, nutrient name) *pair* and resolved last-write-wins on ``changed_at``, with ties
broken by the highest ``change_id``. Out-of-order and duplicate deliveries therefore do not affect the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    when,
)

from larder.catalog.amounts import select_food_columns, get_measurements
from larder.functions.numbers import finite_or_null
from larder.operators.joins import skew_join
from larder.operators.ordering import next_value, running_sum, sliced_window
from larder.operators.ranking import top_per_group
from larder.sources.filesystem import Location
from larder.sources.patched import PatchedTable
from larder.sources.release import Release
from larder.sources.scratch import materialize

PAIR_KEY = ["code", "nutrient_name"]

_FACT_KEY = ["food_id", "nutrient_id"]


def get_max_value_per_pair(measurements: DataFrame) -> DataFrame:
    """Return the maximum finite ``value_per_100g`` per pair, or null if there is none. Drops rows with null keys."""
    max_value = F.max(finite_or_null(col("value_per_100g"))).alias("value_per_100g")
    return measurements.dropna(subset=PAIR_KEY).groupBy(*PAIR_KEY).agg(max_value)


def get_release_values(
    release: Release, nutrient_names: list[str] | None = None
) -> DataFrame:
    """Return the value of each pair measured in a release, optionally filtered to ``nutrient_names``."""
    facts = get_measurements(release, nutrient_names)
    return get_max_value_per_pair(
        skew_join(facts, select_food_columns(release, "code"), ["food_id"])
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation. Deletes are flagged as ``deleted`` and have a null value."""
    is_delete = col("op") == "delete"
    return changes.where(fault().isNull()).select(
        *PAIR_KEY,
        when(~is_delete, finite_or_null(col("value_per_100g"))).alias("value_per_100g"),
        is_delete.alias("deleted"),
        "change_id",
        "changed_at",
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with the ``reason``."""
    return changes.withColumn("reason", fault()).dropna(subset="reason").distinct()


def get_latest_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the latest change for each pair."""
    return top_per_group(
        validated_changes, PAIR_KEY, [desc("changed_at"), desc("change_id")], 1
    ).drop("place")


def deduplicate_simultaneous_changes(validated_changes: DataFrame) -> DataFrame:
    """Keep the change with the highest ``change_id`` for each pair and ``changed_at``."""
    return top_per_group(
        validated_changes, [*PAIR_KEY, "changed_at"], [desc("change_id")], 1
    ).drop("place")


def apply_changes(values: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge upserts and deletes into ``values``, recording each pair's latest ``change_id``. Upserts may add pairs."""
    latest_changes = get_latest_changes(valid_changes(changes)).withColumnRenamed(
        "value_per_100g", "new_value"
    )
    value = when(isnull("change_id"), col("value_per_100g")).otherwise(col("new_value"))
    return (
        values.select(*PAIR_KEY, "value_per_100g")
        .join(latest_changes, PAIR_KEY, "full")
        .where(~col("deleted").eqNullSafe(True))
        .select(*PAIR_KEY, value.alias("value_per_100g"), "change_id")
    )


def current_values(spark: SparkSession, base_dir: str) -> PatchedTable:
    """Return the table of corrected measurements that ``apply_value_changes`` maintains under ``base_dir``."""
    schema = (
        "code string, nutrient_name string, value_per_100g double, change_id bigint"
    )
    return PatchedTable(Location(spark, base_dir) / "current_values", schema, "code")


def apply_changes_to_facts(release: Release, changes: DataFrame) -> DataFrame:
    """Apply changes to ``food_nutrients``. Each affects all foods and nutrients matching its code and nutrient name.

    Existing rows for the affected keys are removed. An upsert inserts one row per key, with a null sample count
    and standard deviation.
    """
    foods = select_food_columns(release, "code")
    nutrients = release.nutrients.select(
        col("id").alias("nutrient_id"), col("name").alias("nutrient_name")
    )
    latest_changes = skew_join(
        get_latest_changes(valid_changes(changes)), nutrients, ["nutrient_name"]
    )
    fact_changes = materialize(
        skew_join(foods, latest_changes, ["code"]).select(
            *_FACT_KEY, "value_per_100g", "deleted"
        )
    )
    unchanged = skew_join(release.food_nutrients, fact_changes, _FACT_KEY, "left_anti")
    return unchanged.unionByName(
        fact_changes.where(~col("deleted")).drop("deleted"), allowMissingColumns=True
    )


def unapplied_changes(release: Release, changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are invalid or reference an unknown food or nutrient, with the ``reason``."""
    codes = release.foods.select("code", lit(True).alias("has_food")).distinct()
    names = release.nutrients.select(
        col("name").alias("nutrient_name"), lit(True).alias("has_nutrient")
    ).distinct()
    unmatched_reason = when(isnull("has_food"), "no food has this code").when(
        isnull("has_nutrient"), "no nutrient has this name"
    )
    joined = skew_join(
        skew_join(changes, codes, ["code"], "left"), names, ["nutrient_name"], "left"
    )
    reason = coalesce(fault(), unmatched_reason).alias("reason")
    return joined.select(*changes.columns, reason).dropna(subset="reason").distinct()


def build_version_history(values: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected pair, with ``valid_from`` and ``valid_to`` per version.

    The released value is the first version and has a null ``valid_from``. A delete closes the current version
    without opening a new one.
    """
    deduplicated_changes = deduplicate_simultaneous_changes(valid_changes(changes))
    changed_keys = valid_changes(changes).select(*PAIR_KEY).distinct()
    initial_versions = values.join(changed_keys, PAIR_KEY, "left_semi").withColumn(
        "deleted", lit(False)
    )
    events = deduplicated_changes.unionByName(
        initial_versions, allowMissingColumns=True
    )
    versions = sliced_window(
        events.withColumn("opens", (~col("deleted")).cast("int")),
        PAIR_KEY,
        [asc_nulls_first("changed_at")],
        version_no=running_sum("opens"),
        valid_to=next_value("changed_at"),
    )
    return versions.where(~col("deleted")).select(
        *PAIR_KEY,
        col("version_no").cast("int"),
        "value_per_100g",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "change_id",
    )


def fault() -> Column:
    """Return an expression for a change's first validation error, which is null if the change is valid."""
    is_invalid_op = isnull("op") | ~col("op").isin("upsert", "delete")
    null_errors = [
        when(isnull(column), f"{column} is null")
        for column in (*PAIR_KEY, "changed_at")
    ]
    return coalesce(
        when(is_invalid_op, "op is neither upsert nor delete"), *null_errors
    )
