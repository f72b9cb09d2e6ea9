"""Validation checks that a release must pass before it is published."""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    try_divide,
    when,
    zeroifnull,
)

from larder.functions.numbers import sum_columns, is_finite
from larder.operators.joins import skew_join
from larder.search.index import INDEXES, NUTRIENT_INDEX, match_phrase, load_indexes
from larder.sources.filesystem import Location
from larder.sources.lookups import missing_layouts
from larder.sources.release import Release, open_release
from larder.sources.tables import literal_table, table_path
from larder.vocabulary import ENERGY, RATIO_COMPONENTS, VITAMIN

VERDICT = "verdict"
_CHECK_SCHEMA = "check_name string, observed double, passed boolean"
_MUST_BE_ZERO = (
    "orphan_foods",
    "orphan_nutrients",
    "orphan_fact_foods",
    "orphan_fact_nutrients",
    "missing_ratio_nutrients",
    "negative_values",
    "duplicate_codes",
)


@dataclass(frozen=True)
class Thresholds:
    """Row count and completeness thresholds for a full national food composition table."""

    foods_above: int = 2000
    categories: int = 18
    nutrient_categories: int = 11
    nutrients_above: int = 100
    missing_energy_pct_below: float = 10.0


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Check:
    name: str
    observed: float
    expected: str
    passed: bool


@dataclass(frozen=True)
class Validation:
    """Data check results and storage errors for a release."""

    checks: list[Check]
    storage_faults: list[str] = field(default_factory=list)

    @property
    def failures(self) -> list[str]:
        failed = [check for check in self.checks if not check.passed]
        return [
            f"{c.name} is {c.observed:g}, expected {c.expected}" for c in failed
        ] + self.storage_faults

    @property
    def passed(self) -> bool:
        return not self.failures

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, plus a ``verdict`` row with the total failure count."""
        rows = [
            (check.name, float(check.observed), check.passed) for check in self.checks
        ]
        return literal_table(
            spark,
            [*rows, (VERDICT, float(len(self.failures)), self.passed)],
            _CHECK_SCHEMA,
        )


def validate_tables(
    release: Release, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Validation:
    """Run all data checks in a single query that scans the measurements once."""
    metrics = _compute_metrics(release).first()

    def check_above(name: str, threshold: float) -> Check:
        return Check(
            name, metrics[name], f"above {threshold:g}", metrics[name] > threshold
        )

    def check_below(name: str, threshold: float) -> Check:
        return Check(
            name, metrics[name], f"below {threshold:g}", metrics[name] < threshold
        )

    def check_equals(name: str, expected: int) -> Check:
        return Check(name, metrics[name], str(expected), metrics[name] == expected)

    return Validation(
        [
            check_above("food_count", thresholds.foods_above),
            check_equals("category_count", thresholds.categories),
            check_equals("nutrient_category_count", thresholds.nutrient_categories),
            check_above("nutrient_count", thresholds.nutrients_above),
            *(check_equals(name, 0) for name in _MUST_BE_ZERO),
            check_below("missing_energy_pct", thresholds.missing_energy_pct_below),
            Check("vitamin_hits", metrics["vitamin_hits"], "any number", True),
        ]
    )


def validate_stored(
    spark: SparkSession,
    release_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    require_indexes: bool = False,
) -> Validation:
    """Validate a stored release's data and check that its search indexes are both complete and current, or both absent.

    With ``require_indexes``, both indexes and all lookup layouts must exist.
    """
    checks = validate_tables(open_release(spark, release_dir), thresholds).checks
    indexes = load_indexes(spark, release_dir)
    errors = []
    for name in sorted(INDEXES.keys() - indexes.keys()):
        if Location(spark, table_path(release_dir, name)).exists():
            errors.append(
                f"search index {name} is unfinished, or older than {INDEXES[name]}"
            )
        elif indexes or require_indexes:
            errors.append(f"search index {name} is missing")
    if NUTRIENT_INDEX in indexes:
        scan_hits = next(
            check.observed for check in checks if check.name == "vitamin_hits"
        )
        index_hits = match_phrase(indexes[NUTRIENT_INDEX], VITAMIN).count()
        if index_hits != scan_hits:
            errors.append(
                f"search index {NUTRIENT_INDEX} finds {index_hits} of {scan_hits} vitamins"
            )
    if require_indexes:
        errors += [
            f"lookup on {spec.table}.{spec.column} is missing"
            for spec in missing_layouts(spark, release_dir)
        ]
    return Validation(checks, errors)


def _compute_metrics(release: Release) -> DataFrame:
    """Return a single row with one metric column per check."""
    name = col("name")
    present_components = sum_columns(
        (count_if(name == component) > 0).cast("int") for component in RATIO_COMPONENTS
    )
    metric_dfs = [
        release.categories.agg(count("*").alias("category_count")),
        release.nutrient_categories.agg(count("*").alias("nutrient_category_count")),
        _join_parent(release.foods, "category_id", release.categories).agg(
            count("*").alias("food_count"),
            count_if(_is_orphan("category_id")).alias("orphan_foods"),
        ),
        release.foods.groupBy("code")
        .count()
        .agg(count_if(col("count") > 1).alias("duplicate_codes")),
        _join_parent(release.nutrients, "category_id", release.nutrient_categories).agg(
            count("*").alias("nutrient_count"),
            count_if(_is_orphan("category_id")).alias("orphan_nutrients"),
            (len(RATIO_COMPONENTS) - present_components).alias(
                "missing_ratio_nutrients"
            ),
            count_if(name.contains(VITAMIN)).alias("vitamin_hits"),
        ),
        _compute_fact_metrics(release),
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    food_count = col("food_count")
    return union_df.agg(
        *(zeroifnull(F.max(column)).alias(column) for column in union_df.columns)
    ).withColumn(
        "missing_energy_pct",
        zeroifnull(
            try_divide((food_count - col("foods_with_energy")) * 100.0, food_count)
        ),
    )


def _compute_fact_metrics(release: Release) -> DataFrame:
    value = col("value_per_100g")
    nutrients_df = release.nutrients.select(
        col("id").alias("nutrient_id"),
        col("name").eqNullSafe(ENERGY).alias("is_energy"),
    )
    food_metrics_df = (
        skew_join(release.food_nutrients, nutrients_df, ["nutrient_id"], "left")
        .groupBy("food_id")
        .agg(
            count("*").alias("facts"),
            count_if(col("is_energy").isNull()).alias("without_nutrient"),
            count_if(is_finite(value) & (value < 0)).alias("negative"),
            bool_or(col("is_energy") & is_finite(value)).alias("has_energy"),
        )
    )
    return _join_parent(food_metrics_df, "food_id", release.foods).agg(
        F.sum(when(_is_orphan("food_id"), col("facts"))).alias("orphan_fact_foods"),
        F.sum("without_nutrient").alias("orphan_fact_nutrients"),
        F.sum("negative").alias("negative_values"),
        count_if(~_is_orphan("food_id") & col("has_energy")).alias("foods_with_energy"),
    )


def _join_parent(child_df: DataFrame, fk_col: str, parent_df: DataFrame) -> DataFrame:
    return child_df.join(
        parent_df.select(col("id").alias("parent_id")),
        col(fk_col) == col("parent_id"),
        "left",
    )


def _is_orphan(fk_col: str) -> Column:
    return col(fk_col).isNotNull() & col("parent_id").isNull()
