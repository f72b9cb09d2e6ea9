"""Hashes benchmark windows (word n-grams) and uses a Bloom filter to find candidate matches in texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from larder.llm.words import NOT_ALPHANUMERIC, Words, mix64, split_words

_NUM_HASHES = 12
_MAX_CELLS = 8 << 20


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter over windows of the given ``lengths`` in words, stored in 64-bit ``cells``."""

    lengths: frozenset[int]
    cells: np.ndarray

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the hashes of all benchmark ``windows`` in each text, with occasional false positives."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        hit_starts = [np.zeros(0, np.int64)]
        hit_hashes = [np.zeros(0, np.uint64)]
        for length, hashes in _ngram_hashes(words, max(self.lengths, default=0)):
            starts = np.arange(len(hashes) if length in self.lengths else 0)
            for hash_index in range(_NUM_HASHES):
                cell, mask = _cell_and_mask(hashes[starts], hash_index, len(self.cells))
                starts = starts[self.cells[cell] & mask > 0]
            hit_starts.append(starts)
            hit_hashes.append(hashes[starts])
        return {
            "windows": _group_hashes_by_text(
                words, np.concatenate(hit_starts), np.concatenate(hit_hashes)
            )
        }


def item_windows(items: pa.Array, window: int) -> dict[str, np.ndarray | pa.Array]:
    """Return each item's hashed ``windows`` and their ``length``: ``window`` words, or the whole item if shorter."""
    words = split_words(items, NOT_ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    lengths = np.minimum(n_words, window)
    ngram_lengths = np.repeat(lengths, n_words)
    starts = np.flatnonzero(
        np.arange(len(ngram_lengths)) + ngram_lengths
        <= np.repeat(words.bounds[1:], n_words)
    )
    window_hashes = np.zeros(len(starts), np.uint64)
    for length, hashes in _ngram_hashes(words, window):
        matches_length = ngram_lengths[starts] == length
        window_hashes[matches_length] = hashes[starts[matches_length]]
    return {
        "windows": _group_hashes_by_text(words, starts, window_hashes),
        "length": lengths,
    }


def build_bloom_filter(windows: DataFrame) -> WindowBloomFilter:
    """Build a Bloom filter from ``window`` hashes and their ``length``, collecting only the aggregated cells.

    The filter has one cell per window, capped at 64 MB. Beyond the cap the false positive rate rises, which
    increases runtime but does not affect results.
    """
    counts_by_length = dict(windows.groupBy("length").count().collect())
    n_cells = min(sum(counts_by_length.values()) + 1, _MAX_CELLS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hash_index in range(_NUM_HASHES):
                cell, mask = _cell_and_mask(
                    batch["window"].to_numpy().view(np.uint64), hash_index, n_cells
                )
                yield pa.record_batch(
                    {"cell": cell.astype(np.int32), "bit": mask.view(np.int64)}
                )

    masks = windows.select("window").mapInArrow(compute_masks, "cell int, bit bigint")
    indices, values = (
        column.to_numpy()
        for column in masks.groupBy("cell").agg(bit_or("bit")).toArrow().columns
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[indices] = values.view(np.uint64)
    return WindowBloomFilter(frozenset(counts_by_length), cells)


def _ngram_hashes(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the hashes of the n-grams of that length, by start position."""
    hashes = word_hashes = words.hashes()
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = mix64(hashes[:-1]) + word_hashes[length:]


def _cell_and_mask(
    hashes: np.ndarray, hash_index: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix64(hashes + np.uint64(hash_index))
    return (mixed >> np.uint64(6)) % np.uint64(n_cells), np.uint64(1) << (
        mixed & np.uint64(63)
    )


def _group_hashes_by_text(
    words: Words, starts: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Group n-gram hashes into one list per text, based on each n-gram's start position."""
    order = np.argsort(starts, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[order], words.bounds), hashes[order].view(np.int64)
    )
