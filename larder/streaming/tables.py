"""Exactly-once Parquet sinks for ``foreachBatch``.

Each micro-batch writes one directory, which becomes visible only once committed. A batch replayed after a restart
reads the snapshot from before that batch, so it produces the same rows, and its earlier write is all-or-nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from larder.operators.ranking import top_per_group
from larder.operators.sizing import repartition_by_row_count
from larder.sources.filesystem import MARK_COMMITTED, Location
from larder.sources.partitions import (
    Versions,
    partition_name,
    read_partitions,
    write_partitions,
)
from larder.sources.scratch import materialize

BEFORE_FIRST_BATCH = -1

# Compaction rewrites each row at most twice, which bounds how much a single batch writes.
_MAX_MERGES = 2

# Maps each partition to its segments, oldest first, as (directory name, compaction level) pairs.
Pieces = dict[str, list[tuple[str, int]]]


class AppendTable:
    """An append-only table that micro-batches write to but never read."""

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = StructType.fromDDL(schema)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch's rows unless the batch is already committed."""
        batch_dir = self.location / f"batch_{batch_id}"
        if not batch_dir.is_committed():
            batch_dir.set_aside()
            rows.to(self.schema).write.options(**MARK_COMMITTED).parquet(batch_dir.path)

    def read(self) -> DataFrame:
        batch_dirs = (
            self.location / name
            for name in self.location.children()
            if name.startswith("batch_")
        )
        paths = [batch_dir.path for batch_dir in batch_dirs if batch_dir.is_committed()]
        spark = self.location.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else spark.range(0).select().to(self.schema)
        )


class PartitionedTable:
    """A partitioned table (e.g. by day) where each batch appends rows and reads only the partitions it touches.

    Once a partition has ``merge_after`` small segments, they are compacted into one. Other partitions are left
    unchanged, so per-batch I/O does not depend on how long the stream has run.
    """

    def __init__(
        self, location: Location, schema: str, partition: Column, merge_after: int = 8
    ):
        self.location = location
        self.partition = partition
        self.merge_after = merge_after
        self.schema = StructType.fromDDL(schema)
        self._versions = Versions(location)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch's rows unless already committed. Rows loaded before the first batch are never compacted."""
        if self._versions.has(batch_id):
            return
        manifest = self._versions.latest(before=batch_id)
        batch_dir = f"batch_{batch_id}"
        for partition in write_partitions(
            rows.to(self.schema), self.location / batch_dir, self.partition
        ):
            manifest.setdefault(partition, []).append(
                (batch_dir, _MAX_MERGES if batch_id == BEFORE_FIRST_BATCH else 0)
            )
        for level in range(_MAX_MERGES):
            self._merge(manifest, level, f"merge_{batch_id}_{level + 1}")
        self._versions.publish(batch_id, manifest)

    def append_unseen(
        self, batch_id: int, rows: DataFrame, key: str, row_count: int | None = None
    ) -> DataFrame:
        """Append and return the distinct rows whose key did not appear in an earlier batch.

        Rows with the same key must belong to the same partition. This avoids ``dropDuplicates``, which would keep
        every key ever seen in executor state and reload it whenever an executor is lost.

        Pass an upper bound as ``row_count`` to skip counting rows that are expensive to compute.
        """
        existing_df = self.read_near(batch_id, rows)
        total_rows = existing_df.count() + (
            rows.count() if row_count is None else row_count
        )
        new_df = (
            repartition_by_row_count(rows.to(self.schema), key, row_count=total_rows)
            .distinct()
            .join(existing_df, key, "left_anti")
        )
        self.append(batch_id, new_df)
        batch_dir = self.location / f"batch_{batch_id}"
        return self.location.spark.read.schema(self.schema).parquet(
            batch_dir.path, recursiveFileLookup=True
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot from before the given batch."""
        return self._read(self._versions.latest(before))

    def read_near(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Read the snapshot from before ``batch_id``, pruned to the partitions that ``rows`` belong to."""
        manifest = self._versions.latest(before=batch_id)
        partitions = (
            rows.select(partition_name(self.partition)).distinct().collect()
            if manifest
            else []
        )
        return self._read(
            {
                partition: manifest[partition]
                for (partition,) in partitions
                if partition in manifest
            }
        )

    def stored_rows(self) -> int:
        """Count the rows a full read scans, which is at least as many as it returns."""
        return self._scan(self._versions.latest()).count()

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or replays, for a retention job to delete."""
        last_batch_id = max(self._versions.numbers(), default=BEFORE_FIRST_BATCH)
        manifests = self._versions.latest(
            before=last_batch_id + 1
        ), self._versions.latest(before=last_batch_id)
        live_dirs = {
            name
            for manifest in manifests
            for segments in manifest.values()
            for name, _ in segments
        }
        data_dirs = [
            name
            for name in self.location.children()
            if name.startswith(("batch_", "merge_"))
        ]
        stale_dirs = [
            name
            for name in data_dirs
            if name not in live_dirs and int(name.split("_")[1]) < last_batch_id
        ]
        return [(self.location / name).path for name in stale_dirs]

    def _read(self, manifest: Pieces) -> DataFrame:
        return self._combined(manifest)

    def _combined(self, manifest: Pieces) -> DataFrame:
        return self._scan(manifest)

    def _scan(self, manifest: Pieces) -> DataFrame:
        partition_dirs = (
            (dir_name, partition)
            for partition, segments in manifest.items()
            for dir_name, _ in segments
        )
        return read_partitions(self.location, partition_dirs, self.schema)

    def _merge(self, manifest: Pieces, level: int, output_dir: str) -> None:
        """Compact each partition's latest ``merge_after`` segments into one if they are all at ``level``."""
        latest = {
            partition: segments[-self.merge_after :]
            for partition, segments in manifest.items()
        }
        to_compact = {
            name: segments
            for name, segments in latest.items()
            if [n for _, n in segments] == [level] * self.merge_after
        }
        if to_compact:
            for partition in write_partitions(
                self._combined(to_compact), self.location / output_dir, self.partition
            ):
                manifest[partition][-self.merge_after :] = [(output_dir, level + 1)]


class UpsertTable(PartitionedTable):
    """A merge-on-read table with one row per key, in which each batch upserts or deletes rows.

    A batch writes only changed rows, and reads return the latest row for each key. The partition must be
    determined by the key.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: Sequence[str],
        partition: Column,
        merge_after: int = 8,
    ):
        super().__init__(
            location,
            f"{schema}, _batch bigint, _removed boolean",
            partition,
            merge_after,
        )
        self.key = list(key)

    def upsert(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed``. Keys must be unique across both inputs."""
        changes_df = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(batch_id, changes_df.withColumn("_batch", lit(batch_id)))

    def replace(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Upsert ``new`` and delete the keys that appear only in ``old``."""
        if not self._versions.latest(before=batch_id):
            self.upsert(batch_id, new)
            return
        new = materialize(new)
        self.upsert(batch_id, new, removed=old.join(new, self.key, "left_anti"))

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Increment the running totals in all non-key columns. Key matching is null-safe; sums ignore nulls."""
        if not self._versions.latest(before=batch_id):
            self.upsert(batch_id, increments_df)
            return
        increments_df = materialize(increments_df)
        existing_df = self.read_near(batch_id, increments_df)
        matched_df = existing_df.join(
            increments_df,
            [existing_df[key].eqNullSafe(increments_df[key]) for key in self.key],
            "left_semi",
        )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in existing_df.columns
            if column not in self.key
        ]
        self.upsert(
            batch_id,
            increments_df.unionByName(matched_df).groupBy(*self.key).agg(*sum_exprs),
        )

    def _read(self, manifest: Pieces) -> DataFrame:
        return (
            self._combined(manifest).where(~col("_removed")).drop("_batch", "_removed")
        )

    def _combined(self, manifest: Pieces) -> DataFrame:
        df = super()._combined(manifest)
        if any(len(segments) > 1 for segments in manifest.values()):
            df = top_per_group(df, self.key, [desc("_batch")], 1).drop("place")
        return df
