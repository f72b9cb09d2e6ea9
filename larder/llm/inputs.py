"""Reads corpus tables and tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(corpus_dir, table_name))


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a vocabulary file. The bytes are serialized with the tasks, so executors do not need the directory."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
