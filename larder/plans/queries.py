"""End-to-end jobs over the tables in a data directory. Output goes to a temporary directory if none is given.

Default run dates are fixed so that trial runs are reproducible. The ``monthly`` and ``package`` commands
default to the current date.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.plans.build import build
from larder.plans.monthly import run_monthly
from larder.plans.playground import FOOD_PREVIEW, VITAMINS_IN_CHICKEN, run_sql
from larder.plans.publish import ReleaseShelf, describe_published
from larder.plans.revise import publish_corrections, publish_update
from larder.search.index import INDEXES, current_index
from larder.session import run_concurrently
from larder.sources.feeds import open_feed
from larder.sources.lookups import describe_layouts, update_layouts
from larder.sources.release import open_release
from larder.sources.scratch import scratch_path
from larder.sources.tables import read_table, table_path


def build_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a full release from ``feed_records`` and return the build report as a single row."""
    output_dir = output_dir or scratch_path(spark, "release")
    feed = open_feed(spark, table_path(data_dir, "feed_records"), "records")
    return build(feed, output_dir, f"{output_dir}/report.json").to_frame(spark)


def build_release_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a full release from ``feed_files`` and return the build report and file counts as a single row."""
    output_dir = output_dir or scratch_path(spark, "release")
    feed = open_feed(spark, table_path(data_dir, "feed_files"), "file-table")
    file_counts = {
        kind: lit(count).cast("long")
        for kind, count in feed.delivery.file_counts().items()
    }
    return (
        build(feed, output_dir, f"{output_dir}/report.json")
        .to_frame(spark)
        .withColumns(file_counts)
    )


def run_monthly_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2025, 6, 1),
) -> DataFrame:
    """Build from ``feed_records``, validate, publish if all checks pass, and return the check results."""
    feed = open_feed(spark, table_path(data_dir, "feed_records"), "records")
    releases_dir = output_dir or scratch_path(spark, "releases")
    return run_monthly(feed, releases_dir, run_date).to_frame(spark)


def package_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2025, 5, 1),
) -> DataFrame:
    """Publish the stored tables as a dated, checksummed release and return a summary of the published tables."""
    store = ReleaseShelf(spark, output_dir or scratch_path(spark, "releases"))
    version, verified = store.package(open_release(spark, data_dir), run_date)
    summary_df = describe_published(spark, store.path(version), verified)
    return summary_df.select(
        "table_name", lit(version).alias("version"), *summary_df.columns[1:]
    )


def write_lookup_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted layouts needed by the release's seven lookups and return a summary of each one's keys."""
    output_dir = output_dir or scratch_path(spark, "lookups")
    update_layouts(spark, data_dir, output_dir)
    return describe_layouts(spark, output_dir)


def playground_sql(
    spark: SparkSession, data_dir: str, query: str = FOOD_PREVIEW
) -> DataFrame:
    """Run an ad hoc SQL query against the release. The default query previews ten foods."""
    return run_sql(open_release(spark, data_dir), query)


def search_from_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = VITAMINS_IN_CHICKEN,
) -> DataFrame:
    """Run a SQL query that may call ``search_foods`` and ``search_nutrients``, writing the indexes if needed."""
    indexes = run_concurrently(
        spark,
        [partial(current_index, spark, data_dir, name, output_dir) for name in INDEXES],
    )
    return run_sql(
        open_release(spark, data_dir),
        query,
        indexes=dict(zip(INDEXES, indexes, strict=True)),
    )


def publish_corrected_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Apply ``value_changes`` to the release, publish it as a new version, and return its measurements."""
    store = ReleaseShelf(spark, output_dir or scratch_path(spark, "releases"))
    changes_df = read_table(spark, data_dir, "value_changes")
    version = publish_corrections(
        open_release(spark, data_dir), changes_df, store, run_date
    )
    return open_release(spark, store.path(version)).food_nutrients.select(
        lit(version).alias("version"), "*"
    )


def update_release_from_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2025, 6, 1),
) -> DataFrame:
    """Publish a new version from ``feed_records``, preserving existing ids, and return change counts per table."""
    store = ReleaseShelf(spark, output_dir or scratch_path(spark, "releases"))
    return publish_update(
        open_release(spark, data_dir),
        read_table(spark, data_dir, "feed_records"),
        store,
        run_date,
    )
