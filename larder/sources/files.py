"""Lists files recursively and streams files of any size inside tasks.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and load a binary file as one
value of at most 2 GB. This module uses Arrow's file systems instead: local disks, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import sys
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from larder.operators.joins import repartition_for_fanout
from larder.sources.filesystem import Location
from larder.sources.tables import literal_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_LISTING = (
    "file_name string, landed_at timestamp_ntz, size_bytes bigint, path string"
)
_BLOCK_BYTES = 1 << 20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or a directory recursively with relative names. ``landed_at`` is the mtime in UTC."""
    location = Location(spark, path)
    location.require("input")
    uri = location.uri
    filesystem, root = _resolve(uri)
    if (root_info := filesystem.get_file_info(root)).is_file:
        files = [(root_info.base_name, root_info, uri)]
    else:
        file_infos = (
            info
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if info.is_file
        )
        files = [
            (name := info.path.removeprefix(root).lstrip("/"), info, f"{uri}/{name}")
            for info in file_infos
        ]
    rows = [
        (name, info.mtime.replace(tzinfo=None), info.size, file_uri)
        for name, info, file_uri in files
    ]
    return repartition_for_fanout(literal_table(spark, rows, FILE_LISTING), "file_name")


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve(path)
    return filesystem.open_input_file(file_path)


def file_digest(path: Column | str) -> Column:
    """Compute the SHA-256 hex digest of the file at each path."""

    def hash_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(_digest, paths.to_pylist()), pa.string())

    return arrow_udf(hash_files, "string").asNondeterministic()(path)


def _digest(path: str) -> str:
    digest = hashlib.sha256()
    with open_file(path) as file:
        for block in iter(partial(file.read, _BLOCK_BYTES), b""):
            digest.update(block)
    return digest.hexdigest()


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for Arrow, which expects percent-encoding and ``s3`` instead of ``s3a`` or ``s3n``."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
