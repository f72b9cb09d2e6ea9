"""Point lookups on a stored release, backed by sorted Parquet.

Each table is sorted by its first lookup key, with a sorted copy under ``lookups/`` for each additional
key. A filter on the sort column reads only the row groups and pages whose min/max range includes the value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from larder.session import run_concurrently
from larder.sources.derived import fingerprint, is_current, record_source
from larder.sources.release import Release, open_release
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import table_path, write_table


@dataclass(frozen=True)
class Layout:
    """A stored sort order for a table. The ``then_by`` columns spread a skewed key across multiple files."""

    table: str
    column: str
    then_by: tuple[str, ...]
    stored_as: str

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        return write_table(
            df, folder, self.stored_as, cluster_by=(self.column, *self.then_by)
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[self.table]).parquet(
            table_path(folder, self.stored_as)
        )


LAYOUTS = (
    Layout("foods", "code", ("id",), "foods"),
    Layout("foods", "category_id", ("id",), "lookups/foods_by_category_id"),
    Layout("foods", "name_zh", ("id",), "lookups/foods_by_name_zh"),
    Layout("nutrients", "category_id", ("id",), "nutrients"),
    Layout("nutrients", "name", ("id",), "lookups/nutrients_by_name"),
    Layout(
        "food_nutrients", "nutrient_id", ("food_id", "value_per_100g"), "food_nutrients"
    ),
    Layout(
        "food_nutrients",
        "food_id",
        ("nutrient_id", "value_per_100g"),
        "lookups/food_nutrients_by_food_id",
    ),
)


def write_layouts(release: Release, folder: str) -> None:
    """Write foods, nutrients and food_nutrients in every sort order needed for lookups."""
    run_concurrently(
        release.spark,
        [
            partial(layout.write, release.table(layout.table), folder)
            for layout in LAYOUTS
        ],
    )


def look_up(
    spark: SparkSession, folder: str, table: str, column: str, value: object
) -> DataFrame:
    """Return the rows of a table where ``column`` equals ``value``. ``None`` matches nulls."""
    layouts = {(layout.table, layout.column): layout for layout in LAYOUTS}
    if (table, column) not in layouts:
        available = ", ".join(".".join(key) for key in layouts)
        raise ValueError(f"no lookup on {table}.{column}; there are {available}")
    df = layouts[table, column].read(spark, folder)
    if value is None:
        return df.where(col(column).isNull())
    return df.where(col(column) == lit(value).cast(df.schema[column].dataType))


def missing_layouts(
    spark: SparkSession, release_dir: str, folder: str | None = None
) -> list[Layout]:
    """Return the layouts that are missing, incomplete or stale in ``folder`` (default: ``release_dir``)."""
    fingerprints = layout_sources(spark, release_dir)
    return [
        layout
        for layout in LAYOUTS
        if not is_current(
            spark, folder or release_dir, layout.stored_as, fingerprints[layout]
        )
    ]


def layout_sources(spark: SparkSession, release_dir: str) -> dict[Layout, str]:
    """Return the fingerprint of each layout's source table."""
    fingerprints = {
        table: fingerprint(spark, release_dir, table)
        for table in {layout.table for layout in LAYOUTS}
    }
    return {layout: fingerprints[layout.table] for layout in LAYOUTS}


def update_layouts(spark: SparkSession, release_dir: str, folder: str) -> None:
    """Write all layouts of a stored release to ``folder`` if any of them is missing or stale."""
    if missing_layouts(spark, release_dir, folder):
        write_layouts(open_release(spark, release_dir), folder)
        record_layouts(spark, release_dir, folder)


def record_layouts(spark: SparkSession, release_dir: str, folder: str) -> None:
    for layout, source_fingerprint in layout_sources(spark, release_dir).items():
        record_source(spark, folder, layout.stored_as, source_fingerprint)


class Lookups:
    """Lookups on a stored release that use an up-to-date sorted copy if available, or else scan the base table."""

    def __init__(
        self, spark: SparkSession, release_dir: str, folder: str | None = None
    ):
        self.release = open_release(spark, release_dir)
        self._folder = folder or release_dir
        current_layouts = set(LAYOUTS) - set(
            missing_layouts(spark, release_dir, folder)
        )
        self._layouts = {
            (layout.table, layout.column): layout for layout in current_layouts
        }

    def sorted_by(self, table: str, column: str) -> DataFrame:
        layout = self._layouts.get((table, column))
        return (
            layout.read(self.release.spark, self._folder)
            if layout
            else self.release.table(table)
        )

    def rows_with(self, table: str, column: str, values: Sequence[object]) -> DataFrame:
        df = self.sorted_by(table, column)
        return df.where(
            col(column).isin(
                [lit(value).cast(df.schema[column].dataType) for value in values]
            )
        )


def describe_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return key distribution statistics for each stored layout."""

    def describe(layout: Layout) -> DataFrame:
        key_counts = (
            layout.read(spark, folder).groupBy(col(layout.column).alias("key")).count()
        )
        is_null = col("key").isNull()
        row_count = col("count")
        return key_counts.agg(
            lit(layout.table).alias("table_name"),
            lit(layout.column).alias("column_name"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(is_null, row_count))).alias("null_rows"),
            count("key").alias("distinct_keys"),
            zeroifnull(F.max(when(~is_null, row_count))).alias("largest_key_rows"),
        )

    return reduce(DataFrame.unionByName, map(describe, LAYOUTS))
