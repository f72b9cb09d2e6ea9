"""Jobs that run the corpus operators on a folder containing the ``documents`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from larder.llm.decontamination import find_benchmark_overlap
from larder.llm.exact_dedup import DigestIndex, find_exact_duplicates
from larder.llm.inputs import read_corpus_table, read_tokenizer
from larder.llm.language_id import fit_language_classifier, identify_language
from larder.llm.language_model import fit_language_model, score_documents
from larder.llm.line_dedup import remove_duplicate_lines
from larder.llm.mixing import assign_cyclic_weights, plan_mix
from larder.llm.near_dedup import find_near_duplicates
from larder.llm.secret_scan import find_secrets
from larder.llm.token_counts import count_pieces

SOURCE_WEIGHTS = (1, 2, 3)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the plaintext and encoded credentials in each document."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda secret: secret.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("secrets", lambda secret: size(secret.layers) == 0)
    return find_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext)).cast("bigint").alias("n_encoded"),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, folder).withColumn("held_out", _in_fold(3, 1))
    classifier = fit_language_classifier(docs.where("NOT held_out"))
    return identify_language(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def score_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a recurrent and a unigram model, holding out a tenth of them from training."""
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(10, 0)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    model: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the pieces in each document's best unigram segmentation under a SentencePiece vocabulary."""
    counts = count_pieces(
        read_corpus_table(spark, folder), read_tokenizer(model, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_pieces",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = remove_duplicate_lines(read_corpus_table(spark, folder))
    return deduplicated.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def group_exact_copies(
    spark: SparkSession, folder: str, index_path: str | None = None
) -> DataFrame:
    """Identify the canonical document for each text, using the index at ``index_path`` or a new one."""
    return find_exact_duplicates(
        read_corpus_table(spark, folder), DigestIndex(spark, index_path)
    ).drop("text_digest")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_corpus_table(spark, folder)).drop("text_digest")


def measure_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark. Shorter items must match in full."""
    overlap = find_benchmark_overlap(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights 1, 2, 3, 1, ... and at most three repeats per source."""
    docs = read_corpus_table(spark, folder)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
