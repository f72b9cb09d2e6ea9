"""Exact deduplication against a persistent index of previously seen texts, using only DataFrame operations.

Texts are duplicates if they are identical after lowercasing A-Z. The index has one row per distinct text and is
bucketed and sorted by digest, so each batch is matched with a sort-merge join that shuffles only the batch's
digests. The index is append-only and is never shuffled.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lower,
    monotonically_increasing_id,
    struct,
    translate,
)

from larder.llm.rows import select_documents, checkpoint_rows, text_digest
from larder.operators.joins import skew_join
from larder.sources.filesystem import Location
from larder.sources.scratch import scratch_path


class DigestIndex:
    """Maps the SHA-256 digest of each ingested text to the id of its canonical document.

    Without a ``path``, the index lasts for the lifetime of the application. ``buckets`` is fixed at creation and
    defaults to the number of shuffle partitions; aim for about ten million texts per bucket.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, path or scratch_path(spark, "digest-index"))
        layout_file = self.folder / "layout.json"
        if not layout_file.exists():
            temp_file = self.folder / f"_layout-{uuid.uuid4().hex}"
            temp_file.write_json(
                {
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                }
            )
            temp_file.rename(layout_file)
        self.buckets = layout_file.read_json()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {self.folder.path} has {self.buckets} buckets, not {buckets}"
            )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark reads bucketing metadata only from the catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        data_dir = self.folder / "digests"
        data_dir.make_folder()
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{files}}",
            files=data_dir.uri,
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def admit(self, candidates: DataFrame) -> DataFrame:
        """Insert new ``digest`` and ``keep_id`` rows, and return all candidates with their indexed ``keep_id``.

        Candidates must have distinct digests. The operation is idempotent, so a failed job can safely be rerun.
        """
        # Checkpoint so that Spark cannot push the anti-join below the aggregation that deduplicated the candidates.
        candidates = checkpoint_rows(candidates).repartition(self.buckets, "digest")
        with self.table() as table_name:
            index_df = self.spark.table(table_name).hint("merge")
            new_rows = checkpoint_rows(candidates.join(index_df, "digest", "left_anti"))
            existing_rows = checkpoint_rows(
                candidates.drop("keep_id").join(index_df, "digest")
            )
            new_rows.select("digest", "keep_id").repartition(
                self.buckets, "digest"
            ).write.insertInto(table_name)
        return new_rows.unionByName(existing_rows)


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Flag which rows of a batch to keep, and add their texts to the index.

    Returns ``doc_id``, ``keep_id`` (the canonical document for this text), ``group_size`` (the number of batch rows
    with this text), ``kept``, ``text_sha256`` of the lowercased text, and ``text_digest`` of the original.

    An already indexed text keeps its existing canonical document. Otherwise the largest ``doc_id`` is chosen, and
    a null id only if there is no other. If several rows share that id and text, only one is marked ``kept``.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digests = checkpoint_rows(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            text_digest(lowercased).alias("digest"),
            text_digest().alias("text_digest"),
            monotonically_increasing_id().alias("row"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    with_keep_id = skew_join(digests, index.admit(groups), ["digest"])
    # Contains only the (digest, doc_id) pairs that occur more than once.
    duplicate_ids = (
        digests.groupBy("digest", array("doc_id").alias("id"))
        .agg(
            count("*").alias("rows"),
            F.min(struct("text_digest", "row"))["row"].alias("first_row"),
        )
        .where("rows > 1")
    )
    is_first = col("row") == coalesce("first_row", "row")
    return skew_join(
        with_keep_id.withColumn("id", array("doc_id")),
        duplicate_ids,
        ["digest", "id"],
        "left",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id").eqNullSafe(col("keep_id")) & is_first).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_digest",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their original columns."""
    return select_documents(docs, find_exact_duplicates(docs, index).where("kept"))
