"""A large table that applies small change sets by rewriting only the affected buckets."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, left, lit, pmod, sha2, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from larder.sources.filesystem import Location
from larder.sources.partitions import (
    Versions,
    partition_name,
    read_partitions,
    write_partitions,
)


class PatchedTable:
    """A *base* table, written once and hash-bucketed by ``key``, plus a patched copy of each changed bucket.

    The bucket count is the number of shuffle partitions when the base is written. Updates are published atomically,
    so readers see the last published version while an update is running or after one is interrupted.
    """

    def __init__(self, location: Location, schema: str, key: str):
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self._versions = Versions(location)

    def read(self) -> DataFrame:
        state = self._versions.latest()
        if not state:
            raise FileNotFoundError(f"table not found: {self.location.path}")
        return self._read(
            state["base"]
            | {bucket: folder for bucket, (_, folder) in state["patches"].items()}
        )

    def update(
        self,
        base: DataFrame,
        source: str,
        changes: DataFrame,
        apply: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Update the table to ``apply(base, changes)``. ``apply`` must process each key independently.

        The base is read only if the ``source`` fingerprint differs from the stored one. A bucket is rewritten only
        if its changes differ from those of the previous update.
        """
        previous_state = state = self._versions.latest()
        if state.get("source") != source:
            num_buckets = int(
                self.location.spark.conf.get("spark.sql.shuffle.partitions")
            )
            state = {
                "source": source,
                "buckets": num_buckets,
                "base": self._write(base, "base", num_buckets),
                "patches": {},
            }

        checksum = F.sum(
            conv(left(sha2(to_json(struct("*")), 256), lit(16)), 16, 10).cast(
                "decimal(20)"
            )
        )
        by_bucket = changes.groupBy(partition_name(self._bucket(state["buckets"])))
        checksums = dict(by_bucket.agg(checksum.cast("string")).collect())
        patches = {
            bucket: patch
            for bucket, patch in state["patches"].items()
            if patch[0] == checksums.get(bucket)
        }
        if stale_buckets := sorted(checksums.keys() - patches.keys()):
            stale_base = self._read(
                {bucket: state["base"].get(bucket) for bucket in stale_buckets}
            )
            pending_changes = changes.where(
                self._bucket(state["buckets"]).isin(*map(int, stale_buckets))
            )
            patch_folders = self._write(
                apply(stale_base, pending_changes), "patch", state["buckets"]
            )
            patches |= {
                bucket: [checksums[bucket], patch_folders.get(bucket)]
                for bucket in stale_buckets
            }
        if (new_state := state | {"patches": patches}) != previous_state:
            self._versions.publish(
                max(self._versions.numbers(), default=0) + 1, new_state
            )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets))

    def _write(self, df: DataFrame, prefix: str, num_buckets: int) -> dict[str, str]:
        folder = f"{prefix}-{uuid.uuid4().hex}"
        written_buckets = write_partitions(
            df.to(self.schema), self.location / folder, self._bucket(num_buckets)
        )
        return dict.fromkeys(written_buckets, folder)

    def _read(self, folders: dict[str, str | None]) -> DataFrame:
        """Read each bucket from its folder. A bucket without a folder is treated as empty."""
        return read_partitions(
            self.location,
            ((f, bucket) for bucket, f in folders.items() if f),
            self.schema,
        )
