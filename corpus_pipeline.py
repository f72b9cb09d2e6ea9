"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from larder.llm.decontamination import remove_benchmark_overlap
from larder.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from larder.llm.inputs import read_corpus_table
from larder.llm.language_id import drop_unidentified, fit_language_classifier
from larder.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from larder.llm.near_dedup import drop_near_duplicates
from larder.llm.queries import SOURCE_WEIGHTS
from larder.llm.rows import checkpoint_rows
from larder.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop those that clearly match no known language."""
    return drop_unidentified(docs, fit_language_classifier(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the highest id."""
    return drop_exact_duplicates(docs, DigestIndex(spark))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove overlapping passages from the rest."""
    return _recompute_n_chars(
        remove_benchmark_overlap(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` it is sampled in, with the sampled word count in ``taken``."""
    mixed = apply_mix(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    return _recompute_n_chars(
        mixed.select(*docs.drop("epoch", "taken").columns, "epoch", "taken")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = checkpoint_rows(stage(spark, docs, sf_dir), result_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after text is removed. Rows with null text keep their existing value."""
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
