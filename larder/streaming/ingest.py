"""Streaming ingestion of a release's inputs: laboratory files and corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from larder.changes.corrections import (
    PAIR_KEY,
    fault,
    invalid_changes,
    get_release_values,
    valid_changes,
)
from larder.feed.cleaning import clean
from larder.operators.joins import skew_join, repartition_for_fanout
from larder.session import run_concurrently
from larder.sources.deliveries import unpack_files, with_digests
from larder.sources.files import FILE_LISTING, list_files
from larder.sources.filesystem import Location
from larder.sources.release import Release
from larder.sources.schemas import SCHEMAS
from larder.sources.scratch import materialize
from larder.streaming.job import StreamJob
from larder.streaming.tables import (
    BEFORE_FIRST_BATCH,
    AppendTable,
    PartitionedTable,
    UpsertTable,
)

# Batches never read the corrected values, so bucketing only serves to spread compaction over time.
_VALUE_BUCKETS = 4


class FileIngestion(StreamJob):
    """Appends the cleaned records of landed files, skipping content that has already been ingested.

    Ingested file digests are hashed into ``buckets`` buckets, and a batch reads only those it needs.
    The bucket count must not change between runs.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        super().__init__(spark, folder)
        self.records = AppendTable(
            self.folder / "clean_records", SCHEMAS["clean_records"]
        )
        self.taken = PartitionedTable(
            self.folder / "taken_files",
            "sha256 string, suffix string, file_name string",
            _bucket("sha256", buckets),
        )
        self.rejected = AppendTable(
            self.folder / "rejected_files",
            "file_name string, status string, reason string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest new files. Those with the same content and suffix parse identically, so only the first is unpacked."""
        dedup_key = ["sha256", "suffix"]
        suffix = regexp_extract("file_name", r"\.[^.]*\z", 0).alias("suffix")
        files = materialize(with_digests(batch).select("file_name", "sha256", suffix))
        new_files = materialize(
            skew_join(
                files, self.taken.read_near(batch_id, files), dedup_key, "left_anti"
            )
        )
        unique_files = new_files.groupBy(*dedup_key).agg(
            F.min("file_name").alias("file_name")
        )
        delivery = unpack_files(batch.join(unique_files, "file_name", "left_semi"))
        rejections = unique_files.join(delivery.rejected, "file_name").drop("file_name")
        appends = {
            self.records: clean(delivery.records),
            self.taken: unique_files.join(delivery.rejected, "file_name", "left_anti"),
            self.rejected: skew_join(new_files, rejections, dedup_key),
        }
        run_concurrently(
            self.spark,
            [partial(table.append, batch_id, df) for table, df in appends.items()],
        )

    def result(self) -> DataFrame:
        return self.records.read()


class LandingIngestion(FileIngestion):
    """Ingests every file under a landing folder, regardless of name or size. Move files there only once complete.

    Spark's file source would skip some files, so a rate source triggers each micro-batch, which lists the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, landing: str, buckets: int = 16
    ):
        super().__init__(spark, folder, buckets)
        Location(spark, landing).require("input")
        self.landing = landing
        self._listed = PartitionedTable(
            self.folder / "listed_files", FILE_LISTING, _bucket("file_name", buckets)
        )

    def watch(self, **trigger) -> StreamingQuery:
        return self.start(
            self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
            **trigger,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        listing = list_files(self.spark, self.landing)
        new_files = materialize(
            listing.join(self._listed.read(before=batch_id), "file_name", "left_anti")
        )
        if not new_files.isEmpty():
            super().process(
                repartition_for_fanout(
                    self._listed.append_unseen(batch_id, new_files, "file_name"),
                    "file_name",
                ),
                batch_id,
            )


class CurrentValues(StreamJob):
    """Upserts corrections into a release's measurements.

    The state store holds the latest change per food-nutrient pair, including tombstones. An older change therefore
    cannot overwrite a newer one or restore a deleted pair, and a batch never has to read the table.
    """

    def __init__(self, release: Release, folder: str):
        super().__init__(release.spark, folder)
        self.values = UpsertTable(
            self.folder / "current_values",
            "code string, nutrient_name string, value_per_100g double, deleted boolean, "
            "change_id bigint, changed_at timestamp_ntz",
            PAIR_KEY,
            _bucket("code", _VALUE_BUCKETS),
        )
        self.invalid = UpsertTable(
            self.folder / "invalid_changes",
            f"{SCHEMAS['value_changes']}, reason string",
            ["change_id"],
            _bucket("change_id", _VALUE_BUCKETS),
        )
        self.values.upsert(
            BEFORE_FIRST_BATCH,
            get_release_values(release).withColumn("deleted", lit(False)),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Keep the latest change per pair. Invalid changes are also grouped by change id, so each passes through."""
        latest = F.max(
            struct("changed_at", "change_id", "received_at", "op", "value_per_100g")
        )
        invalid_change_id = when(fault().isNotNull(), col("change_id"))
        return (
            stream.groupBy(*PAIR_KEY, invalid_change_id)
            .agg(latest.alias("latest"))
            .select(*PAIR_KEY, "latest.*")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        upserts = {
            self.values: valid_changes(batch),
            self.invalid: invalid_changes(batch),
        }
        run_concurrently(
            self.spark,
            [partial(table.upsert, batch_id, df) for table, df in upserts.items()],
        )

    def result(self) -> DataFrame:
        return self.values.read().drop("changed_at")


def _bucket(column: str, buckets: int) -> Column:
    return pmod(xxhash64(column), lit(buckets))
