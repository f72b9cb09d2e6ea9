"""Partitioned Parquet I/O, with versioned manifests that track which partition directories make up a table."""

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from larder.sources.filesystem import MARK_COMMITTED, Location

_PARTITION = "partition"


def partition_name(value: Column) -> Column:
    """Convert a date, number or string to a partition name. Nulls map to ``none``."""
    return coalesce(value.cast("string"), lit("none")).alias(_PARTITION)


def write_partitions(
    df: DataFrame, folder: Location, partition_key: Column
) -> list[str]:
    """Write partitioned Parquet unless the write is already committed, and return the partition names."""
    if not folder.is_committed():
        folder.set_aside()
        # Rebalancing writes one file per small partition while still splitting large ones across tasks.
        rebalanced = df.withColumn(_PARTITION, partition_name(partition_key)).hint(
            "rebalance", _PARTITION
        )
        rebalanced.write.options(**MARK_COMMITTED).partitionBy(_PARTITION).parquet(
            folder.path
        )
    return [
        name.partition("=")[2]
        for name in folder.children()
        if name.startswith(_PARTITION)
    ]


def read_partitions(
    root: Location, partitions: Iterable[tuple[str, str]], schema: StructType
) -> DataFrame:
    """Read the given (folder, partition name) pairs, with each folder relative to ``root``."""
    paths = [
        f"{root.path}/{folder}/{_PARTITION}={partition}"
        for folder, partition in partitions
    ]
    return (
        root.spark.read.schema(schema).parquet(*paths)
        if paths
        else root.spark.range(0).select().to(schema)
    )


class Versions:
    """Versioned JSON manifests. Each is committed atomically, publishing everything it references at once."""

    def __init__(self, root: Location):
        self.folder = root / "versions"

    def numbers(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in self.folder.children()
            if name.endswith(".json")
        )

    def has(self, version: int) -> bool:
        return self._file(version).exists()

    def latest(self, before: int | None = None) -> dict[str, Any]:
        """Return the latest manifest (earlier than version ``before``, if given), or an empty dict if none exists."""
        if before is not None and self.has(before - 1):
            return self._file(before - 1).read_json()
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self._file(versions[-1]).read_json() if versions else {}

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        temp_file = self.folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_json(manifest)
        temp_file.rename(self._file(version))

    def _file(self, version: int) -> Location:
        return self.folder / f"{version}.json"
