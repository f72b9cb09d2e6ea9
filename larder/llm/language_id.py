"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct n-grams of 1 to ``max_gram`` UTF-8 bytes shared by two
texts, normalized so that self-similarity is 1. N-grams are hashed to a fixed number of bits. The Nystrom
approximation restricts the regression to a few landmark texts, and languages are fitted one-vs-rest.
See Ionescu, Popescu and Cahill, 2016, and Rudi, Camoriano and Rosasco, 2015.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from larder.llm.batches import with_arrow_columns, slice_by_bytes, to_valid_utf8
from larder.llm.rows import checkpoint_rows
from larder.llm.vectors import sum_vectors, vector_batch
from larder.llm.words import utf8_bytes
from larder.operators.joins import measured

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_TEXTS_PER_MATMUL = 8
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted regression model. The kernel is a dot product, so the landmarks reduce to per-feature weights."""

    languages: list[str]
    weights: np.ndarray
    max_gram: int

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> dict[str, np.ndarray]:
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        if len(valid_idx):
            blocks = _iter_ngram_presence_blocks(texts.take(valid_idx), self.max_gram)
            # Skip feature normalization: it scales a text's outputs equally, so the label and score are unaffected.
            outputs = np.vstack(
                [block.astype(np.float32) @ self.weights for block in blocks]
            ).astype(np.float64)
            clipped = outputs.clip(min=1e-12)
            label_idx[valid_idx], scores[valid_idx] = outputs.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        return {"lang_pred": labels[label_idx], "score": scores}


def fit_language_classifier(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit on ``text`` and ``lang`` using a stratified pseudo-random sample capped at ``texts_per_language``.

    Rows with a null language or no letters are ignored, and duplicates are dropped. Landmarks are split evenly across
    languages, with at least one each. Only the landmarks and their small normal equations are collected to the driver.
    """
    sample = _sample_per_language(labelled, texts_per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageClassifier(
            [], np.zeros((_NUM_FEATURES, 0), np.float32), max_gram
        )

    def pack_features(texts: pa.Array) -> dict[str, list[bytes]]:
        return {
            "bits": [
                np.packbits(row).tobytes()
                for block in _iter_ngram_presence_blocks(texts, max_gram)
                for row in block
            ]
        }

    def featurize(df: DataFrame) -> DataFrame:
        return with_arrow_columns(df, pack_features, "bits binary", "text").select(
            "lang", "bits"
        )

    landmark_df = featurize(
        sample.orderBy("place", "lang").limit(max(landmarks, len(languages)))
    )
    landmark_bits = _to_bit_matrix(
        sorted(bytes(row.bits) for row in landmark_df.collect())
    )

    def compute_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((len(landmark_bits), len(landmark_bits) + len(languages)))
            for chunk in slice_by_bytes(batch["text"]):
                kernel = _compute_cosine_kernel(
                    _to_bit_matrix(pack_features(batch["text"][chunk])["bits"]),
                    landmark_bits,
                )
                targets = np.eye(len(languages))[
                    pc.index_in(batch["lang"][chunk], pa.array(languages)).to_numpy()
                ]
                total += kernel.T @ np.hstack([kernel, targets])
            yield vector_batch(total)

    train_df = sample.select("lang", "text").repartition(4 * len(languages))
    sums = sum_vectors(train_df, compute_normal_equations).reshape(
        len(landmark_bits), -1
    )
    gram, moments = np.hsplit(sums, [len(landmark_bits)])
    coefficients = np.linalg.lstsq(
        gram + ridge * _compute_cosine_kernel(landmark_bits, landmark_bits),
        moments,
        rcond=1e-10,
    )[0]
    weights = np.zeros((_NUM_FEATURES, len(languages)))
    for landmark, coefficient in zip(
        landmark_bits,
        coefficients / _compute_norms(landmark_bits)[:, None],
        strict=True,
    ):
        weights[np.unpackbits(landmark.view(np.uint8)).view(bool)] += coefficient
    return LanguageClassifier(languages, weights.astype(np.float32), max_gram)


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of all positive regression outputs.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the classifier has no languages.
    """
    has_letter = coalesce(col("text").rlike(_LETTER), lit(False))
    return with_arrow_columns(
        docs,
        classifier.predict,
        "lang_pred string, score double",
        to_valid_utf8(),
        has_letter,
    )


def drop_unidentified(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows classified as a known language with a score of at least ``min_score``, preserving their columns.

    A classifier with no languages cannot score texts, so in that case only rows with no letters are dropped.
    """
    if not classifier.languages:
        return docs.where(col("text").rlike(_LETTER))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), classifier
    )
    return predictions.where((col("score") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def _sample_per_language(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` per language: slightly oversample map-side by hash, then apply the limit by rank."""
    labelled = labelled.where(col("lang").isNotNull()).select("doc_id", "lang", "text")
    counts = measured(labelled.groupBy("lang").agg(count("*").alias("rows")))
    sampled = labelled.join(counts, "lang").where(
        pmod(xxhash64("doc_id", "text"), col("rows")) < 1.25 * max_rows + 50
    )
    deduplicated = (
        sampled.where(col("text").rlike(_LETTER))
        .select("lang", to_valid_utf8().alias("text"))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    return checkpoint_rows(
        deduplicated.withColumn("place", rank).where(col("place") <= max_rows)
    )


def _iter_ngram_presence_blocks(texts: pa.Array, max_gram: int) -> Iterator[np.ndarray]:
    """Yield small boolean matrices of hashed n-gram presence, with one row per lowercased text."""
    encoded = utf8_bytes(pc.utf8_lower(texts))
    for start in range(0, len(encoded), _TEXTS_PER_MATMUL):
        block = encoded[start : start + _TEXTS_PER_MATMUL]
        presence = np.zeros((len(block), _NUM_FEATURES), bool)
        for row, text in zip(presence, block, strict=True):
            byte_values = np.frombuffer(b" %b " % text, np.uint8).astype(np.uint32)
            ngram_hashes = np.full(len(byte_values) + 1, _GOLDEN_RATIO)
            for offset in range(max_gram):
                ngram_hashes = (
                    ngram_hashes[:-1] ^ byte_values[offset:]
                ) * _GOLDEN_RATIO
                row[(ngram_hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)] = (
                    True
                )
        yield presence


def _to_bit_matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint64).reshape(len(packed), -1)


def _compute_norms(bit_rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(bit_rows).sum(axis=1))


def _compute_cosine_kernel(
    bit_rows: np.ndarray, landmark_bits: np.ndarray
) -> np.ndarray:
    shared_counts = np.array(
        [
            np.bitwise_count(landmark_bits & row).sum(axis=1, dtype=np.uint32)
            for row in bit_rows
        ]
    )
    return shared_counts / np.outer(
        _compute_norms(bit_rows), _compute_norms(landmark_bits)
    )
