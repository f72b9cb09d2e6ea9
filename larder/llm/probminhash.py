"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions", 2018. It equals the Jaccard index when no shingle repeats. The signatures follow ProbMinHash1a from
Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity", 2020.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm.batches import lengths_to_offsets, concat_ranges
from larder.llm.words import NOT_ALPHANUMERIC, mix64, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_REGISTER_BITS = np.uint64(24)
_COLUMNS_PER_MATMUL = 4096


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes and counts per text. ``bounds[i:i + 2]`` holds the offsets of text ``i``."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[span], self.counts[span]


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash and count word n-grams of length ``width``. A shorter text has one shingle, or none if it has no words."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    rolling_hashes = padded_hashes
    for shift in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * _GOLDEN_RATIO + padded_hashes[shift:]

    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one signature of shingle hashes per text.

    The chance that two signatures match in a register equals their probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its count. Each arrival is assigned to a random register,
    which keeps the earliest. A shingle is pruned once its arrival time passes the maximum across its text's
    registers, so most shingles of a long text are sampled only once.
    """
    n_texts = len(shingles.bounds) - 1
    min_arrivals = np.full((n_texts, n_registers), np.inf)
    signatures = np.zeros((n_texts, n_registers), np.uint64)
    text_idx = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))
    seeds = shingles.hashes
    rates = shingles.counts
    last_arrival = 0.0
    n_draws = 0
    while len(seeds):
        draw_idx = np.arange(n_draws + 1, n_draws + 2 + n_draws // 4, dtype=np.uint64)
        random_bits = mix64(seeds + _GOLDEN_RATIO * draw_idx[:, None])
        uniform = ((random_bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
            64 - int(_REGISTER_BITS)
        )
        arrivals = last_arrival - np.cumsum(np.log(uniform), axis=0) / rates
        low_bits = random_bits & ((np.uint64(1) << _REGISTER_BITS) - np.uint64(1))
        register_idx = (
            text_idx * n_registers
            + (low_bits * np.uint64(n_registers) >> _REGISTER_BITS).view(np.int64)
        ).ravel()
        np.minimum.at(min_arrivals.ravel(), register_idx, arrivals.ravel())
        min_idx = np.flatnonzero(min_arrivals.ravel()[register_idx] == arrivals.ravel())
        signatures.ravel()[register_idx[min_idx]] = seeds[min_idx % len(seeds)]
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_idx])
        text_idx = text_idx[active]
        seeds = seeds[active]
        rates = rates[active]
        last_arrival = arrivals[-1, active]
        n_draws = int(draw_idx[-1])
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers to an LSH key, seeded with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for register in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Return the exact similarity: the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i)."""
    (left_hashes, left_counts), (right_hashes, right_counts) = shingles.of(
        left
    ), shingles.of(right)
    _, left_idx, right_idx = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    # When sorted by x / y, the maximum is the y term for every shingle before i and the x term for the rest.
    order = np.argsort(left_counts[left_idx] / right_counts[right_idx])
    x = left_counts[left_idx[order]]
    y = right_counts[right_idx[order]]
    x_sums = left_counts.sum() - np.cumsum(x) + x
    y_sums = right_counts.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


def compute_similarity_upper_bounds(
    shingles: Shingles, tile: slice, probes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each probe's similarity to every other member. Indices are relative to ``tile``.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most
    ab / (a + b - ab), with equality when no shingle repeats. The fractions are computed with two matrix products.
    """
    offsets = shingles.bounds[tile.start : tile.stop + 1]
    span = slice(offsets[0], offsets[-1])
    n_texts = len(offsets) - 1
    text_idx = np.repeat(np.arange(n_texts), np.diff(offsets))
    normalized_counts = (
        shingles.counts[span] / np.bincount(text_idx, shingles.counts[span])[text_idx]
    )
    _, shingle_idx, doc_freq = np.unique(
        shingles.hashes[span], return_inverse=True, return_counts=True
    )
    is_shared_with_probe = (doc_freq > 1) & (
        np.bincount(shingle_idx, np.isin(text_idx, probes, kind="table")) > 0
    )
    col_idx = np.where(is_shared_with_probe, np.cumsum(is_shared_with_probe) - 1, -1)[
        shingle_idx
    ]

    a, b = np.zeros((2, len(probes), len(members)), np.float32)
    for start in range(
        0, n_cols := int(is_shared_with_probe.sum()), _COLUMNS_PER_MATMUL
    ):
        weights = np.zeros(
            (n_texts, min(_COLUMNS_PER_MATMUL, n_cols - start)), np.float32
        )
        block_entries = np.flatnonzero(
            col_idx // _COLUMNS_PER_MATMUL == start // _COLUMNS_PER_MATMUL
        )
        weights[text_idx[block_entries], col_idx[block_entries] - start] = (
            normalized_counts[block_entries]
        )
        probe_weights = weights[probes]
        member_weights = weights[members].T
        a += probe_weights @ np.sign(member_weights)
        b += np.sign(probe_weights) @ member_weights
    return a * b / np.maximum(a + b - a * b, 1e-30)
