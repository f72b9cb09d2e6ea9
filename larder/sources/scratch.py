"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """Return a unique temporary path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    return f"{_scoped_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back.

    This truncates lineage like ``checkpoint()``. It also enables column pruning in downstream reads
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    # Without dictionary encoding, the write is a third faster and the on-disk size is closer to the in-memory size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop and deletes the previous checkpoint to limit disk usage."""

    def __init__(self):
        self._latest: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows. They may be derived from the previous checkpoint, which is unreadable afterwards."""
        spark = rows.sparkSession
        folder = OwnedFolder(spark, scratch_path(spark, "pass"))
        materialized = materialize(rows, (folder / "rows").path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    Intended for jobs and micro-batches that write all their output within the block.
    """
    folder = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = OwnedFolder(spark, f"{root}/larder-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]
