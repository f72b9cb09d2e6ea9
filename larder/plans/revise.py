"""Publish a new version of a stored release by applying corrections or a new feed.

Both produce a full release, including indexes and lookups, that any job can read. The version is published
atomically, even if validation fails; the check results are included as the ``validation`` table.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from larder.changes.corrections import apply_changes_to_facts, unapplied_changes
from larder.changes.delta import (
    apply_delta,
    summarize_update,
    compute_table_delta,
    with_stored_ids,
)
from larder.feed.normalize import normalize
from larder.plans.build import store_release
from larder.plans.publish import ReleaseShelf
from larder.quality.validation import validate_stored
from larder.session import run_concurrently
from larder.sources.release import RELEASE_TABLES, Release, open_release
from larder.sources.scratch import materialize, scratch_scope
from larder.sources.tables import table_path, write_table


def publish_corrections(
    release: Release, changes_df: DataFrame, store: ReleaseShelf, run_date: date
) -> str:
    """Publish a corrected release and return its version. Invalid and unmatched changes go to ``unapplied_changes``."""
    with scratch_scope(release.spark):
        corrected = release.replace(
            food_nutrients=materialize(apply_changes_to_facts(release, changes_df))
        )
        return _publish(
            corrected,
            {"unapplied_changes": unapplied_changes(release, changes_df)},
            store,
            run_date,
        )


def publish_update(
    stored: Release, feed_df: DataFrame, store: ReleaseShelf, run_date: date
) -> DataFrame:
    """Publish a feed update and return a per-table summary. Row-level changes go to its ``delta`` directory."""
    spark = stored.spark
    with scratch_scope(spark):
        incoming = with_stored_ids(normalize(feed_df), stored)
        tasks = [
            partial(
                materialize,
                compute_table_delta(stored.table(name), incoming.table(name)),
            )
            for name in RELEASE_TABLES
        ]
        deltas = dict(zip(RELEASE_TABLES, run_concurrently(spark, tasks), strict=True))
        tasks = [
            partial(materialize, apply_delta(stored.table(name), deltas[name]))
            for name in RELEASE_TABLES
        ]
        updated = Release.of(
            **dict(zip(RELEASE_TABLES, run_concurrently(spark, tasks), strict=True))
        )
        version = _publish(
            updated,
            {f"delta/{name}": df for name, df in deltas.items()},
            store,
            run_date,
        )
    release_dir = store.path(version)
    published_deltas = {
        name: spark.read.parquet(table_path(release_dir, f"delta/{name}"))
        for name in RELEASE_TABLES
    }
    return summarize_update(open_release(spark, release_dir), published_deltas)


def _publish(
    release: Release,
    extra_tables: Mapping[str, DataFrame],
    store: ReleaseShelf,
    run_date: date,
) -> str:
    spark = release.spark
    with store.staging() as staged:
        write_tasks = [
            partial(write_table, df, staged.path, name)
            for name, df in extra_tables.items()
        ]
        indexes_written, *_ = run_concurrently(
            spark, [partial(store_release, release, staged.path), *write_tasks]
        )
        if not indexes_written:
            raise RuntimeError(
                "the search indexes could not be written, so nothing was published"
            )
        write_table(
            validate_stored(spark, staged.path).to_frame(spark),
            staged.path,
            "validation",
        )
        version = store.next_version(run_date)
        store.publish(staged, version)
    return version
