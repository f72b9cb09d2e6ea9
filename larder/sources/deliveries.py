"""Ingestion of files delivered by laboratories: JSON arrays, JSON Lines, and ZIP archives of either.

The input is either a table with the columns ``file_name`` (unique), ``landed_at`` and ``content``, or a listing from
``larder.sources.files``, in which case each file is streamed from its ``path``. Archives and JSON arrays are not
splittable, so a file is the unit of parallelism. Very large feeds should be delivered as JSON Lines, which
``larder.sources.feeds`` reads in splits.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, nullif, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators.joins import measured, skew_join
from larder.sources.files import file_digest
from larder.sources.schemas import FEED_KEYS
from larder.sources.scratch import materialize
from larder.sources.unpack import unpack_batches

_STATUS_SCHEMA = "file_name string, member_name string, status string, reason string, record_count bigint"


@dataclass(frozen=True)
class Delivery:
    """Parsed records and per-file statuses for a set of files.

    ``records`` has ``file_name``, ``member_name`` and the 14 raw fields. ``statuses`` has one row per
    file, with a status of ok, unknown_type, bad_archive, no_json or bad_json.
    """

    records: DataFrame
    statuses: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.statuses.where(col("status") != "ok").select(
            "file_name", "status", "reason"
        )

    def file_counts(self) -> dict[str, int]:
        is_ok = col("status") == "ok"
        counts = self.statuses.agg(
            count_if(is_ok).alias("files_read"),
            count_if(~is_ok).alias("files_rejected"),
        )
        return counts.first().asDict()


def unpack_files(files: DataFrame) -> Delivery:
    """Unpack and parse each file once. A file with any error yields no records and does not affect the others."""
    parsed = materialize(_unpack(files, FEED_KEYS))
    is_record = col("status").isNull()
    rejected_files = measured(parsed.where(col("status") != "ok").select("file_name"))
    records = skew_join(
        parsed.where(is_record), rejected_files, ["file_name"], "left_anti"
    )
    return Delivery(
        records.select("file_name", "member_name", *FEED_KEYS),
        parsed.where(~is_record).drop(*FEED_KEYS),
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``landed_at``, ``size_bytes`` and ``sha256`` for each file."""
    if "path" in files.columns:
        size = col("size_bytes")
        digest = file_digest("path")
    else:
        size = length("content").cast("long")
        digest = sha2("content", 256)
    return files.select(
        "file_name", "landed_at", size.alias("size_bytes"), digest.alias("sha256")
    )


def file_manifest(files: DataFrame) -> DataFrame:
    """Return each file's size, SHA-256, status, record count and, for duplicates, the earliest identical file."""
    digests = materialize(with_digests(files))
    originals = digests.groupBy("sha256").agg(
        F.min(struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    return (
        skew_join(digests, originals, ["sha256"])
        .join(_unpack(files, {}), "file_name")
        .withColumn("copy_of", nullif("original", "file_name"))
        .select(
            "file_name", "size_bytes", "sha256", "status", "record_count", "copy_of"
        )
    )


def _unpack(files: DataFrame, keys: dict[str, str]) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join([_STATUS_SCHEMA, *(f"{field} string" for field in keys)])
    )
    unpack = partial(unpack_batches, schema=to_arrow_schema(schema), keys=keys)
    return files.select(
        "file_name", "path" if "path" in files.columns else "content"
    ).mapInArrow(unpack, schema)
