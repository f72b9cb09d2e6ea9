"""The full build: clean the feed, normalize it, write tables and search indexes, and report."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.catalog.browse import count_table_rows
from larder.feed.normalize import normalize
from larder.search.index import (
    FOOD_INDEX,
    INDEXES,
    NUTRIENT_INDEX,
    food_index,
    nutrient_index,
    write_index,
)
from larder.session import run_concurrently
from larder.sources.derived import fingerprint, record_source
from larder.sources.feeds import Feed
from larder.sources.filesystem import Location
from larder.sources.lookups import record_layouts, write_layouts
from larder.sources.release import BuildState, Release, open_release
from larder.sources.scratch import scratch_scope
from larder.sources.tables import literal_table, table_path, write_table
from larder.vocabulary import RATIO_PREFIX

logger = logging.getLogger(__name__)

NO_SEARCH_WARNING = "search indexes were not written; searches will scan the tables"


@dataclass(frozen=True)
class BuildReport:
    """Summary of a build's input and output. ``pms_records_processed`` counts the fat-ratio nutrients."""

    input_file: str
    counts: dict[str, int]
    pms_records_processed: int
    fts_enabled: bool
    warnings: list[str]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        counts = {**self.counts, "pms_records_processed": self.pms_records_processed}
        schema = ", ".join(
            [*(f"{name} bigint" for name in counts), "fts_enabled boolean"]
        )
        return literal_table(spark, [(*counts.values(), self.fts_enabled)], schema)


def build(
    feed: Feed,
    output_dir: str,
    report_path: str | None = None,
    *,
    search_indexes: bool = True,
) -> BuildReport:
    """Build a release from a feed, overwriting any previous build in ``output_dir``.

    Readers reject the directory while it is being written, and after an interrupted build until a rerun
    completes. A release is usable without search indexes, so missing indexes are a warning, not a failure.
    Unreadable input files also produce a warning and are listed in the ``rejected_files`` table.
    """
    spark = feed.records.sparkSession
    warnings = []
    with scratch_scope(spark):
        release = normalize(feed.records)
        BuildState(complete=False).save(spark, output_dir)
        has_indexes = store_release(release, output_dir, search_indexes=search_indexes)
    if not has_indexes:
        warnings.append(NO_SEARCH_WARNING)
    if feed.delivery and (
        rejected_count := write_table(
            feed.delivery.rejected, output_dir, "rejected_files"
        ).count()
    ):
        warnings.append(f"files rejected: {rejected_count}")
    BuildState(complete=True).save(spark, output_dir)

    stored_release = open_release(spark, output_dir)
    ratio_nutrients = stored_release.nutrients.where(
        col("name").startswith(RATIO_PREFIX)
    )
    tables_to_count = {
        "total_records": feed.records,
        **stored_release.tables(),
        "ratio_nutrients": ratio_nutrients,
    }
    counts = count_table_rows(tables_to_count).first().asDict()
    ratio_count = counts.pop("ratio_nutrients")
    report = BuildReport(feed.name, counts, ratio_count, has_indexes, warnings)
    if report_path:
        Location(spark, report_path).write_json(asdict(report))
    return report


def store_release(
    release: Release, folder: str, *, search_indexes: bool = True
) -> bool:
    """Write the five tables in every lookup layout, plus the indexes. Return whether the indexes were written."""
    spark = release.spark
    has_indexes, *_ = run_concurrently(
        spark,
        [
            lambda: search_indexes and _try_build_indexes(release, folder),
            partial(write_layouts, release, folder),
            partial(write_table, release.categories, folder, "categories"),
            partial(
                write_table, release.nutrient_categories, folder, "nutrient_categories"
            ),
        ],
    )
    record_layouts(spark, folder, folder)
    for index_name, source_table in INDEXES.items():
        if has_indexes:
            record_source(
                spark, folder, index_name, fingerprint(spark, folder, source_table)
            )
        else:
            Location(spark, table_path(folder, index_name)).set_aside()
    return has_indexes


def _try_build_indexes(release: Release, folder: str) -> bool:
    write_tasks = [
        partial(write_index, food_index(release.foods), folder, FOOD_INDEX),
        partial(write_index, nutrient_index(release.nutrients), folder, NUTRIENT_INDEX),
    ]
    try:
        run_concurrently(release.spark, write_tasks)
    except (PySparkException, Py4JJavaError):
        logger.exception("could not write the search indexes to %s", folder)
        return False
    return True
