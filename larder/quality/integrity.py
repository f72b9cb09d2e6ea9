"""Detailed integrity reports: orphaned foreign keys, duplicate codes, missing values and constraint violations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from larder.catalog.amounts import select_food_columns, filter_finite_values
from larder.functions.numbers import finite_or_null
from larder.functions.text import concat_matching_names
from larder.operators.joins import skew_join
from larder.sources.release import Release

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("foods", "category_id", "categories"),
    ("nutrients", "category_id", "nutrient_categories"),
    ("food_nutrients", "food_id", "foods"),
    ("food_nutrients", "nutrient_id", "nutrients"),
)

# Expected schema constraints. These are not enforced at build time.
NOT_NULL = (
    ("categories", "name"),
    ("nutrient_categories", "name"),
    ("nutrients", "name"),
    ("foods", "code"),
    ("foods", "name_zh"),
)
UNIQUE = (
    ("categories", ("name",)),
    ("nutrient_categories", ("name",)),
    ("nutrients", ("name",)),
    ("foods", ("code",)),
    ("food_nutrients", ("food_id", "nutrient_id")),
)

_COMPARED_ATTRIBUTES = (
    "name_zh",
    "name_en",
    "category_id",
    "alias",
    "description",
    "waste_rate",
    "serving_size",
)


def find_orphans(release: Release) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count. Null keys are ignored."""
    tables = release.tables()

    def find_orphan_keys(table: str, column: str, parent_table: str) -> DataFrame:
        key_counts_df = tables[table].groupBy(col(column).alias("id")).count().dropna()
        return key_counts_df.join(tables[parent_table], "id", "left_anti").select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col("id").alias("missing_id"),
            col("count").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphan_keys(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def compute_coverage(release: Release, missing_pct_below: float = 10.0) -> DataFrame:
    """Return, per nutrient, the counts of foods with measured and negative values and the percentage missing one."""
    food_count = release.foods.count()
    counts_df = (
        filter_finite_values(release.food_nutrients)
        .groupBy("food_id", "nutrient_id")
        .agg(F.min("value_per_100g").alias("lowest"))
        .join(select_food_columns(release), "food_id", "left_semi")
        .groupBy("nutrient_id")
        .agg(
            count("*").alias("measured_foods"),
            count_if(col("lowest") < 0).alias("negative_foods"),
        )
    )
    return (
        release.nutrients.select(col("id").alias("nutrient_id"), "name", "unit")
        .join(counts_df, "nutrient_id", "left")
        .fillna(0, ["measured_foods", "negative_foods"])
        .withColumn(
            "missing_pct",
            (food_count - col("measured_foods")) * 100.0 / max(food_count, 1),
        )
        .withColumn("well_covered", col("missing_pct") < missing_pct_below)
    )


def find_duplicate_codes(foods_df: DataFrame) -> DataFrame:
    """Return duplicate food codes, including null, and the attributes that differ between the duplicates.

    Each food is compared with the lowest-id food for its code, so text columns are shuffled only for duplicates.
    """
    foods_df = foods_df.withColumns(
        {name: finite_or_null(col(name)) for name in ("waste_rate", "serving_size")}
    )
    foods_df = foods_df.select(
        array("code").alias("key"), "id", struct(*_COMPARED_ATTRIBUTES).alias("own")
    )
    summary_cols = ["key", "food_count", "first_food_id", "last_food_id"]
    duplicates_df = (
        foods_df.groupBy("key")
        .agg(count("*"), F.min("id"), F.max("id"))
        .toDF(*summary_cols)
        .where(col("food_count") > 1)
        .join(
            foods_df.select("id", "own").toDF("first_food_id", "first"), "first_food_id"
        )
    )
    mismatch_flags = {
        name: bool_or(~col("own")[name].eqNullSafe(col("first")[name]))
        for name in _COMPARED_ATTRIBUTES
    }
    return (
        skew_join(foods_df, duplicates_df, ["key"])
        .groupBy(*summary_cols)
        .agg(concat_matching_names(mismatch_flags).alias("differing_fields"))
        .select(col("key")[0].alias("code"), *summary_cols[1:], "differing_fields")
    )


def count_constraint_violations(release: Release) -> DataFrame:
    """Return one row per not-null or unique constraint, with counts of the violating keys and rows."""
    tables = release.tables()

    def build_result(
        table: str, column: str, rule: str, bad_keys: Column, bad_rows: Column
    ) -> list[Column]:
        return [
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            bad_keys.cast("long").alias("bad_keys"),
            bad_rows.alias("bad_rows"),
        ]

    def check_not_null(table: str, column: str) -> DataFrame:
        return tables[table].agg(
            *build_result(
                table, column, "not_null", lit(None), count_if(isnull(column))
            )
        )

    def check_unique(table: str, cols: tuple[str, ...]) -> DataFrame:
        dupes_df = (
            tables[table]
            .select(*cols)
            .dropna()
            .groupBy(*cols)
            .count()
            .where(col("count") > 1)
        )
        return dupes_df.agg(
            *build_result(
                table, ",".join(cols), "unique", count("*"), zeroifnull(F.sum("count"))
            )
        )

    results = [check_not_null(*rule) for rule in NOT_NULL] + [
        check_unique(*rule) for rule in UNIQUE
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("bad_rows") == 0
    )
