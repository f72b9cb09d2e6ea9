"""Small-file I/O and directory listings on any file system that Spark can access."""

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Spark ignores directories whose name starts with an underscore.
REPLACED_FOLDER = "_replaced"

# Writer options that force the ``_SUCCESS`` marker checked by ``is_committed``, regardless of the cluster default.
MARK_COMMITTED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Location:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as reported by Spark's file sources."""
        return self._files.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self, description: str) -> None:
        """Fail fast with a clear error, before any job starts, if this path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")

    def is_committed(self) -> bool:
        """Return whether a Spark write to this directory completed successfully."""
        return (self / "_SUCCESS").exists()

    def children(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def data_files(self) -> list[tuple[str, int, int]]:
        """Return sorted (name, size in bytes, mtime) tuples for the non-hidden files at or under this path."""
        files = []
        pending_paths = [self._path] if self.exists() else []
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                if (name := status.getPath().getName()).startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    files.append((name, status.getLen(), status.getModificationTime()))
        return sorted(files)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Move this path, if it exists, into a sibling ``_replaced`` directory. Cleanup is left to its owner."""
        if self.exists():
            backup_dir = self.parent / REPLACED_FOLDER
            backup_dir.make_folder()
            self.rename(backup_dir / f"{self.name}-{uuid.uuid4().hex}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, chunks: Iterable[str]) -> None:
        """Stream text chunks to this file, holding only one in memory at a time."""
        with closing(self._files.create(self._path, True)) as stream:
            for chunk in chunks:
                stream.write(chunk.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        self.write_text([json.dumps(document, ensure_ascii=False, indent=2), "\n"])


class OwnedFolder(Location):
    """A directory created by this run. A run may delete only the directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"already exists: {self.path}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
