"""Named Parquet tables in a folder: table ``foods`` is the file or folder ``foods.parquet``."""

import time
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.filesystem import MARK_COMMITTED, Location
from larder.sources.schemas import SCHEMAS
from larder.sources.scratch import scratch_path

# A quarter of Parquet's default, because lookups skip data at row group granularity.
_CLUSTERED_ROW_GROUP_BYTES = 32 * 1024 * 1024
# Keeps a file small enough for one task to checksum.
_MAX_ROWS_PER_FILE = 5_000_000
_STAGING_MARKER = ".new-"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def resolve_table_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Return the table's location, or its latest committed staging directory if an overwrite was interrupted."""
    table = Location(spark, table_path(folder, name))
    if table.exists():
        return table
    staging_dirs = (
        table.parent / sibling
        for sibling in table.parent.children()
        if sibling.startswith(table.name + _STAGING_MARKER)
    )
    return max(
        (d for d in staging_dirs if d.is_committed()),
        key=lambda d: d.name,
        default=table,
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table with its declared schema. Raise if it is missing."""
    table = resolve_table_location(spark, folder, name)
    table.require("table")
    return spark.read.schema(SCHEMAS[name]).parquet(table.path)


def read_requests(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the catalog requests of one kind: search, pattern, lookup, compare or screen."""
    requests = read_table(spark, folder, "catalog_requests")
    return requests.where(requests.kind == kind)


def write_table(
    rows: DataFrame, folder: str | None, name: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and read it back. Without a folder, it is written to a temporary scratch path.

    The table is staged and renamed once complete. Any existing version stays readable until then, so the rows may
    be derived from it, and is then moved aside rather than deleted. If the job is interrupted at that point,
    ``resolve_table_location`` finds the staged version.

    ``cluster_by`` sorts the rows across files, so that a filter on its first column skips nearly all
    row groups and pages by their min/max statistics. Additional columns spread a skewed value
    over many files instead of concentrating it in one task.
    """
    spark = rows.sparkSession
    target = Location(spark, table_path(folder or scratch_path(spark, "output"), name))
    writer = rows.write
    if cluster_by:
        writer = rows.orderBy(*cluster_by).write.option(
            "parquet.block.size", _CLUSTERED_ROW_GROUP_BYTES
        )
    staging = (
        Location(
            spark, f"{target.path}{_STAGING_MARKER}{time.time_ns()}-{uuid.uuid4().hex}"
        )
        if folder
        else target
    )
    writer.options(maxRecordsPerFile=_MAX_ROWS_PER_FILE, **MARK_COMMITTED).parquet(
        staging.path
    )
    if staging is not target:
        target.set_aside()
        staging.rename(target)
    return spark.read.schema(rows.schema).parquet(target.path)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few literal rows, such as one recipe or a report."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
