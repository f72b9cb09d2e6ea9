"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from larder.llm.batches import lengths_to_offsets

# Word separators. Non-ASCII characters are always part of a word.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """The ASCII-lowercased words of a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def byte_span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the UTF-8 byte offsets of words ``start:stop`` within the given text."""
        first_word = self.bounds[text_index]
        text_start = self.text_starts[text_index]
        return int(self.starts[first_word + start] - text_start), int(
            self.ends[first_word + stop - 1] - text_start
        )

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on runs of ``separators``, which must be ASCII and include the space character."""
    encoded = utf8_bytes(texts)
    joined = b" ".join([b"", *encoded, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_bytes = joined.translate(bytes(range(256)).lower(), separators)
    values = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Words(
        values, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def code_point_offsets(text: bytes, byte_offsets: np.ndarray | list) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets. Accepts an array of any shape."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return np.asarray(byte_offsets) - np.searchsorted(continuations, byte_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
