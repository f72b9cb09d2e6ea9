"""Date-versioned, checksummed releases that are immutable once published.

A release is assembled in a staging directory, checksummed, verified and moved to its version directory. The
publish marker is written last. Readers rely on the marker because a move is not atomic on object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    left,
    lit,
    substr,
    substring_index,
    zeroifnull,
)

from larder.session import run_concurrently
from larder.sources.files import file_digest, list_files
from larder.sources.filesystem import Location, OwnedFolder
from larder.sources.release import Release, open_release
from larder.sources.scratch import materialize
from larder.sources.tables import write_table

CHECKSUM_FILE = "checksums.txt"
_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION = re.compile(r"v(\d{8})(?:-(\d+))?")
_DIGEST_LENGTH = 64


class ChecksumError(RuntimeError):
    """Raised when a release's files do not match its checksum manifest."""


class ReleaseShelf:
    """A directory of releases named vYYYYMMDD, with vYYYYMMDD-2 and so on for later releases on the same day."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.root = Location(spark, root_dir)

    def path(self, version: str) -> str:
        return (self.root / version).path

    def versions(self) -> list[str]:
        """Return the published versions, oldest first."""
        matches = filter(None, map(_VERSION.fullmatch, self.root.children()))
        sorted_matches = sorted(
            matches, key=lambda match: (match[1], int(match[2] or 1))
        )
        return [
            match[0]
            for match in sorted_matches
            if (self.root / match[0] / _PUBLISHED_MARKER).exists()
        ]

    def latest(self) -> Release:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no published release in {self.root.path}")
        return open_release(self.spark, self.path(versions[-1]))

    def next_version(self, run_date: date) -> str:
        existing_names = set(self.root.children())
        version, run_number = f"v{run_date:%Y%m%d}", 1
        while version in existing_names:
            run_number += 1
            version = f"v{run_date:%Y%m%d}-{run_number}"
        return version

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new staging directory, which is removed on exit unless it has been moved."""
        staging_dir = OwnedFolder(
            self.spark, (self.root / f"staging-{uuid.uuid4().hex}").path
        )
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def publish(self, staging_dir: Location, version: str) -> DataFrame:
        """Publish a staged release under an unused version and return the per-file checksum results."""
        write_checksums(self.spark, staging_dir.path)
        checksum_results = materialize(verify_checksums(self.spark, staging_dir.path))
        if mismatch := checksum_results.where(~col("ok")).first():
            raise ChecksumError(
                f"{mismatch.file} of {version} does not match {CHECKSUM_FILE}"
            )
        target_dir = self.root / version
        staging_dir.rename(target_dir)
        (target_dir / _PUBLISHED_MARKER).write_text([version, "\n"])
        return checksum_results

    def package(self, release: Release, run_date: date) -> tuple[str, DataFrame]:
        """Publish the five tables as is, without validation, and return the version and its checksum results."""
        with self.staging() as staging_dir:
            write_tasks = [
                partial(write_table, table, staging_dir.path, name)
                for name, table in release.tables().items()
            ]
            run_concurrently(self.spark, write_tasks)
            version = self.next_version(run_date)
            return version, self.publish(staging_dir, version)


def write_checksums(spark: SparkSession, release_dir: str) -> None:
    """Write a manifest with the SHA-256 of every data file, in the format that ``sha256sum --check`` reads.

    Executors hash the files. The driver collects only one line per file, one partition at a time.
    """
    digests = (
        _data_files(spark, release_dir)
        .select("sha256", "file")
        .repartition(1)
        .sortWithinPartitions("file")
    )
    lines = (f"{sha256}  {file}\n" for sha256, file in digests.toLocalIterator())
    (Location(spark, release_dir) / CHECKSUM_FILE).write_text(lines)


def verify_checksums(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return ``file``, ``size_bytes`` and ``ok`` for every data file in the manifest or the directory.

    ``ok`` is true only if the file is in both and its checksum matches.
    """
    manifest = spark.read.text(
        (Location(spark, release_dir) / CHECKSUM_FILE).path
    ).select(
        substr("value", lit(_DIGEST_LENGTH + 3)).alias("file"),
        left("value", lit(_DIGEST_LENGTH)).alias("listed"),
    )
    joined = _data_files(spark, release_dir).join(manifest, "file", "full")
    return joined.select(
        "file", "size_bytes", col("sha256").eqNullSafe(col("listed")).alias("ok")
    )


def describe_published(
    spark: SparkSession, release_dir: str, checksum_results: DataFrame
) -> DataFrame:
    """Return the total and distinct row counts, checksum status and file statistics of each published table."""

    def count_rows(name: str, table: DataFrame) -> DataFrame:
        return (
            table.groupBy(*table.columns)
            .count()
            .agg(
                lit(name).alias("table_name"),
                zeroifnull(F.sum("count")).alias("row_count"),
                count("*").alias("distinct_rows"),
            )
        )

    file_stats = checksum_results.groupBy(
        substring_index("file", ".parquet", 1).alias("table_name")
    ).agg(
        bool_and("ok").alias("checksums_ok"),
        count("size_bytes").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    tables = open_release(spark, release_dir).tables()
    return reduce(
        DataFrame.unionByName, (count_rows(*item) for item in tables.items())
    ).join(file_stats, "table_name")


def _data_files(spark: SparkSession, release_dir: str) -> DataFrame:
    files = list_files(spark, release_dir).withColumnRenamed("file_name", "file")
    data_files = files.where(
        col("file").endswith(".parquet") & ~col("file").rlike("(^|/)[_.]")
    )
    return data_files.select("file", "size_bytes", file_digest("path").alias("sha256"))
