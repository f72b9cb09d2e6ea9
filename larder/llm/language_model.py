"""Trains a recurrent language model on the full corpus and uses it to score documents.

Text is tokenized on ASCII whitespace with A-Z lowercased, and each document ends with an EOS token. The network
vocabulary holds the most frequent words. An out-of-vocabulary (OOV) word is read and predicted as its *shape*, the
character classes of its first and last character, and its probability given that shape comes from exact corpus
counts. Every word therefore has a probability, and scores are comparable with those of the smoothed unigram model
over the same counts.
"""

import copy
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from larder.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    slice_by_bytes,
    to_valid_utf8,
)
from larder.llm.gru import EOS_TOKEN_ID, GatedNetwork, Trainer
from larder.llm.rows import checkpoint_rows
from larder.llm.vectors import sum_vectors, vector_batch
from larder.llm.words import WHITESPACE, split_words
from larder.operators.joins import skew_join

SMOOTHING = 0.1

# Character classes used for word shapes; all other characters fall into one extra class.
_CHAR_CLASSES = (
    *string.ascii_lowercase,
    string.digits,
    ".!?",
    ",;:",
    string.punctuation,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)
_NUM_SHAPES = (len(_CHAR_CLASSES) + 1) ** 2
# Token id layout: EOS, then word shapes, then the network vocabulary.
_FIRST_SHAPE_ID = EOS_TOKEN_ID + 1
_FIRST_WORD_ID = _FIRST_SHAPE_ID + _NUM_SHAPES

_MAX_BROADCAST_WORD_LENGTH = 48
_WARM_UP_TOKENS = 1_000_000
# Use large slices: the network benefits from batching many documents, and token ids take little memory.
_NETWORK_SLICE_BYTES = 32 << 20


@dataclass(frozen=True)
class Lexicon:
    """Corpus counts sent to tasks: the most frequent ``words``, network vocabulary first, and per-shape totals."""

    words: pa.Array
    counts: np.ndarray
    network_words: int
    shape_totals: np.ndarray

    def for_training(self) -> "Lexicon":
        words = pa.concat_arrays([self.words[: self.network_words]])
        return Lexicon(
            words,
            self.counts[: self.network_words],
            self.network_words,
            self.shape_totals,
        )

    def read(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slice's words, text offsets, lexicon indices (the lexicon size if missing) and token ids."""
        slices = [
            split_words(texts[chunk], WHITESPACE)[:2] for chunk in slice_by_bytes(texts)
        ]
        # Arrow rehashes the whole lexicon on every call, so look up all slices at once.
        matches = pc.index_in(
            pa.chunked_array([words for words, _ in slices]), self.words
        )
        for words, offsets in slices:
            indices = matches[: len(words)].fill_null(len(self.words)).to_numpy()
            matches = matches[len(words) :]
            token_ids = np.where(
                indices < self.network_words,
                _FIRST_WORD_ID + indices,
                _FIRST_SHAPE_ID + _compute_word_shapes(words),
            )
            yield words, offsets, indices, token_ids.astype(
                np.min_scalar_type(_FIRST_WORD_ID + self.network_words)
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics. ``word_counts`` is a DataFrame and can be arbitrarily large."""

    network: GatedNetwork
    lexicon: Lexicon
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    network_words: int = 3072,
    n_classes: int = 32,
    window: int = 16,
    n_syncs: int = 2,
    learning_rate: float = 0.02,
    shipped_words: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens and train the network for one epoch over the documents.

    Documents are hashed into ``n_syncs`` shards. For each shard, every task trains a replica on its partition, and
    the replicas are averaged, weighted by token count. Parameter averaging needs a shared initialization that has
    already learned its features, which a warm-up on about a million tokens provides. The trained weights depend on
    the input partitioning.

    At most ``shipped_words`` word counts are sent to the tasks; the rest are looked up with a join.
    """
    texts = docs.select(
        to_valid_utf8().alias("text"), xxhash64("doc_id", "text").alias("draw")
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, shape int, count bigint"
    )
    word_counts = checkpoint_rows(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )
    n_docs = docs.count()
    tokens_by_shape, words_by_shape = np.zeros((2, _NUM_SHAPES), np.int64)
    for shape, n_tokens, n_words in (
        word_counts.groupBy("shape").agg(F.sum("count"), count("*")).collect()
    ):
        tokens_by_shape[shape], words_by_shape[shape] = n_tokens, n_words
    total_tokens = int(tokens_by_shape.sum()) + n_docs
    distinct_tokens = int(words_by_shape.sum()) + (n_docs > 0)

    words, counts = _get_most_frequent_words(word_counts, shipped_words)
    vocab_size = min(network_words, len(words))
    np.subtract.at(
        tokens_by_shape, _compute_word_shapes(words)[:vocab_size], counts[:vocab_size]
    )
    np.subtract.at(words_by_shape, _compute_word_shapes(words)[:vocab_size], 1)
    lexicon = Lexicon(
        words, counts, vocab_size, tokens_by_shape + SMOOTHING * (words_by_shape + 1)
    )
    network = GatedNetwork(
        np.concatenate([[n_docs], tokens_by_shape, counts[:vocab_size]]),
        hidden_size,
        n_classes,
    )

    warm_up_sample = texts.where(
        pmod(xxhash64("draw"), lit(max(total_tokens, 1))) < _WARM_UP_TOKENS
    ).distinct()
    shards = [
        texts.where(pmod("draw", lit(n_syncs)) == shard_id)
        for shard_id in range(n_syncs)
    ]
    for round_idx, shard in enumerate(
        [warm_up_sample.repartition(1).sortWithinPartitions("draw"), *shards]
    ):
        _train_and_average_replicas(
            shard.select("text"),
            network,
            lexicon.for_training(),
            learning_rate / (1 + 2 * round_idx),
            window,
        )
    return LanguageModel(
        network, lexicon, word_counts, n_docs, total_tokens, distinct_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    Both scores are the log10 probability of the full text including EOS: ``score`` under the network, and
    ``base_score`` under the unigram model (count + 0.1) / (tokens + 0.1 * (distinct tokens + 1)). A null or empty
    text is scored as a single EOS token.
    """
    network, lexicon = model.network, model.lexicon
    schema = "n_tokens bigint, log_counts double, log_probability double, absent array<string>"
    partial_scores = checkpoint_rows(
        with_arrow_columns(
            docs.select("doc_id", "text"),
            lambda texts: _score_texts(texts, network, lexicon),
            schema,
            to_valid_utf8(),
            slice_bytes=_NETWORK_SLICE_BYTES,
        )
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    # Words missing from the lexicon were scored as unseen. They are rare, so this join has no hot keys.
    missing_words = partial_scores.select("row", explode("absent").alias("word"))
    corrections = (
        skew_join(missing_words, model.word_counts, ["word"])
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    n_tokens = col("n_tokens")
    correction = zeroifnull("gain")
    n_known = (
        n_tokens - int(model.documents == 0) - col("n_absent") + zeroifnull("found")
    )
    log_eos_count = math.log10(model.documents + SMOOTHING)
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return (
        partial_scores.withColumn("n_absent", size("absent"))
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (
                col("log_counts") + correction + log_eos_count - n_tokens * log_total
            ).alias("base_score"),
            (col("log_probability") + correction).alias("score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch["text"] for batch in filter(len, batches)):
        words = pa.chunked_array(
            [
                split_words(texts[chunk], WHITESPACE).values
                for chunk in slice_by_bytes(texts)
            ]
        )
        distinct_words, counts = words.value_counts().flatten()
        shapes = _compute_word_shapes(distinct_words).astype(np.int32)
        yield pa.record_batch(
            {"word": distinct_words.cast(pa.string()), "shape": shapes, "count": counts}
        )


def _get_most_frequent_words(
    word_counts: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``max_words`` words by descending count. A histogram sets the cutoff to avoid a large sort."""
    short_words = word_counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    count_bin = floor(8 * log2("count"))
    min_bin, remaining = math.inf, max_words
    for bin_id, n_words in sorted(
        short_words.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        remaining -= n_words
        min_bin = bin_id if remaining >= 0 else min_bin
    top_words = (
        short_words.where(count_bin >= min_bin)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return (
        top_words["word"].combine_chunks().cast(pa.large_string()),
        top_words["count"].to_numpy(),
    )


def _train_and_average_replicas(
    texts: DataFrame,
    network: GatedNetwork,
    lexicon: Lexicon,
    learning_rate: float,
    window: int,
) -> None:
    def compute_weighted_update(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(copy.deepcopy(network), learning_rate, window)
        n_tokens = 0
        for batch in filter(len, batches):
            slices = lexicon.read(batch["text"])
            tokens = np.concatenate(
                [
                    np.insert(token_ids, offsets[1:], EOS_TOKEN_ID)
                    for _, offsets, _, token_ids in slices
                ]
            )
            trainer.learn(tokens)
            n_tokens += len(tokens)
        if n_tokens:
            yield vector_batch(
                n_tokens
                * np.append(trainer.network.parameters - network.parameters, 1.0)
            )

    total = sum_vectors(texts, compute_weighted_update)
    if len(total):
        network.parameters += (total[:-1] / total[-1]).astype(np.float32)


def _score_texts(
    texts: pa.Array, network: GatedNetwork, lexicon: Lexicon
) -> dict[str, np.ndarray | pa.Array]:
    lexicon_log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
    log_shape_total = np.concatenate(
        [[0], np.log10(lexicon.shape_totals), np.zeros(lexicon.network_words)]
    )
    tokens = []
    n_tokens = []
    log_counts = []
    oov_log_probs = []
    missing_words = []
    for words, offsets, indices, token_ids in lexicon.read(texts):
        n_words = np.diff(offsets)
        word_log_counts = lexicon_log_counts[indices]
        text_idx = np.repeat(np.arange(len(n_words)), n_words)
        missing_idx = np.flatnonzero(indices == len(lexicon.words))
        tokens.append(np.insert(token_ids, offsets[1:], EOS_TOKEN_ID))
        n_tokens.append(n_words + 1)
        log_counts.append(np.bincount(text_idx, word_log_counts, len(n_words)))
        oov_log_probs.append(
            np.bincount(
                text_idx,
                (token_ids < _FIRST_WORD_ID)
                * (word_log_counts - log_shape_total[token_ids]),
                len(n_words),
            )
        )
        missing_words.append(
            pa.ListArray.from_arrays(
                np.searchsorted(missing_idx, offsets), words.take(missing_idx)
            )
        )
    n_tokens = np.concatenate(n_tokens)
    network_log_probs = network.log_likelihoods(
        np.concatenate(tokens), lengths_to_offsets(n_tokens)
    ) / math.log(10)
    return {
        "n_tokens": n_tokens,
        "log_counts": np.concatenate(log_counts),
        "log_probability": network_log_probs + np.concatenate(oov_log_probs),
        "absent": pa.concat_arrays(missing_words),
    }


def _compute_word_shapes(words: pa.LargeStringArray) -> np.ndarray:
    if not len(words):
        return np.zeros(0, int)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
    data = np.frombuffer(data, np.uint8)
    return _CHAR_CLASS_BY_BYTE.take(data[offsets[:-1]]) * (
        len(_CHAR_CLASSES) + 1
    ) + _CHAR_CLASS_BY_BYTE.take(data[offsets[1:] - 1])
