"""Reads a build's input feed in any of the supported formats."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.sources.deliveries import Delivery, unpack_files
from larder.sources.files import list_files
from larder.sources.filesystem import Location
from larder.sources.schemas import FEED_KEYS

FEED_FORMATS = {
    "files": "a ZIP or JSON file, or a folder of them; faulty files are set aside",
    "file-table": "a Parquet table with the name and content of such files",
    "json-lines": "trusted JSON with one object per line, split over tasks; a faulty line fails the job",
    "records": "a Parquet table of the 14 raw text fields",
}


@dataclass(frozen=True)
class Feed:
    """Records with the 14 raw text fields, their source name and, for delivered files, the ``Delivery``."""

    records: DataFrame
    name: str = ""
    delivery: Delivery | None = None

    @classmethod
    def from_files(cls, files: DataFrame, name: str = "") -> "Feed":
        delivery = unpack_files(files)
        return cls(delivery.records, name, delivery)


def open_feed(spark: SparkSession, path: str, feed_format: str) -> Feed:
    """Open a feed in one of the ``FEED_FORMATS``. Raises ``FileNotFoundError`` if the path does not exist.

    Parquet is read with its stored schema, because an explicit schema would silently read the wrong table as nulls.
    """
    Location(spark, path).require("input")
    match feed_format:
        case "files":
            return Feed.from_files(list_files(spark, path), path)
        case "file-table":
            return Feed.from_files(spark.read.parquet(path), path)
        case "json-lines":
            schema = ", ".join(f"`{key}` string" for key in FEED_KEYS.values())
            return Feed(
                spark.read.json(path, schema, mode="FAILFAST").toDF(*FEED_KEYS), path
            )
        case "records":
            return Feed(spark.read.parquet(path).select(*FEED_KEYS), path)
    raise ValueError(
        f"unknown feed format {feed_format!r}; there are {', '.join(FEED_FORMATS)}"
    )
