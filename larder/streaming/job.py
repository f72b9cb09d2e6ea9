"""Shared source, checkpoint and micro-batch handling for streaming jobs."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.sources.filesystem import Location
from larder.sources.schemas import SCHEMAS
from larder.sources.scratch import scratch_scope
from larder.sources.tables import table_path

# State can grow as large as a table, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a known table as a stream: existing files first, then new files as they arrive."""
    path = table_path(folder, name)
    Location(spark, path).require("input")
    # The file source requires a directory or a glob. Using a glob lets the path be a single file too.
    glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with _apply_default_settings(self.spark, _STATE_STORE_CONFIG):
            return writer.start(
                outputMode="update",
                checkpointLocation=(self.folder / "checkpoint").path,
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already configured. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
