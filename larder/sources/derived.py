"""Checks whether a derived table (an index or sorted copy) is complete and up to date with its source."""

import hashlib
import re

from pyspark.sql import SparkSession

from larder.sources.filesystem import Location
from larder.sources.tables import resolve_table_location, table_path

_SOURCE_FILE = "_source.txt"
# Spark part-file names include the write's UUID, so they identify a copied file even if its mtime has changed.
_UNIQUE_NAME = re.compile(r"part-\d+-[0-9a-f-]{36}")


def fingerprint(spark: SparkSession, folder: str, *tables: str) -> str:
    """Hash the tables' file listings. The hash changes whenever a table is overwritten or appended to."""
    listing = [
        (table, name, size, None if _UNIQUE_NAME.match(name) else mtime)
        for table in tables
        for name, size, mtime in resolve_table_location(
            spark, folder, table
        ).data_files()
    ]
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def record_source(
    spark: SparkSession, folder: str, name: str, source_fingerprint: str
) -> None:
    """Store the source fingerprint in a derived table's directory after the table has been written."""
    (Location(spark, table_path(folder, name)) / _SOURCE_FILE).write_text(
        [source_fingerprint]
    )


def is_current(
    spark: SparkSession, folder: str, name: str, source_fingerprint: str
) -> bool:
    table = Location(spark, table_path(folder, name))
    return (
        table.is_committed()
        and (table / _SOURCE_FILE).exists()
        and (table / _SOURCE_FILE).read_text() == source_fingerprint
    )
