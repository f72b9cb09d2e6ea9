"""Helpers to checkpoint intermediate tables and join results back to documents with null or duplicate ids."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from larder.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_KEY = "_row_key"
_COPY = "_row_copy"


def checkpoint_rows(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each write in the block. Spark otherwise keeps them until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def select_documents(
    docs: DataFrame, selected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one ``docs`` row per distinct ``doc_id`` and ``text_digest`` in ``selected``, with its ``extra_cols``.

    Ties between rows with the same id and digest are broken deterministically by a hash of all columns.
    """

    def join_key(digest: Column) -> Column:
        return concat(
            digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
        )

    # Spark also applies this rank limit before the shuffle, so each task shuffles only one copy of a duplicated row.
    dedup_window = Window.partitionBy(_KEY).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    ranked = docs.withColumn(_KEY, join_key(text_digest())).withColumn(
        _COPY, row_number().over(dedup_window)
    )
    selected_keys = selected.select(
        join_key(col("text_digest")).alias(_KEY), *extra_cols
    )
    return ranked.where(col(_COPY) == 1).join(selected_keys, _KEY).drop(_KEY, _COPY)
