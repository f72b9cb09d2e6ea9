"""Counts the pieces in each text's best unigram segmentation without materializing the segmentation.

An Aho-Corasick automaton finds the vocabulary's pieces in the text. The Viterbi recursion then tracks only the best
score and its piece count for the next few positions, so it needs no lattice, backpointers or token ids.

The rules match SentencePiece's unigram encoder. Scores accumulate in single precision and are recentered to zero
when they grow large. Ties go to the path with the longer last piece. An out-of-vocabulary character scores 10 below
the lowest-scoring piece. With byte fallback it counts as one piece per byte; otherwise consecutive unknown
characters count as one piece. A user-defined symbol scores 0.1 for each byte after the first.
"""

import re
from functools import cached_property
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from larder.llm.batches import (
    SLICE_BYTES,
    with_arrow_columns,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    slice_by_weight,
    to_valid_utf8,
)
from larder.llm.model_file import read_user_defined_ids

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10
_SYMBOL_BONUS = 0.1
_RECENTER_THRESHOLD = 100_000
_MAX_CHAR_BYTES = 4

_LANES = 512
_STEPS_PER_BATCH = 64
# The Viterbi recursion is vectorized across many texts and needs two bytes per character.
_SLICE_BYTES = 32 << 20


def count_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_pieces`` using the pieces, scores and normalization of a serialized SentencePiece model.

    For a unigram model, this is the encoded length. Other models are treated as unigram vocabularies, so the count
    does not reflect their merge rules. Null and empty texts have no pieces, and BOS/EOS tokens are not counted.
    """
    return with_arrow_columns(
        docs,
        _PieceCounter(model),
        "n_pieces bigint",
        to_valid_utf8(),
        slice_bytes=_SLICE_BYTES,
    )


class _PieceCounter:
    """Counts pieces from each position's *match*: the longest piece starting there, which implies the shorter ones.

    Match ids 0 to 3 represent an unknown character of 1 to 4 bytes. The remaining ids are pieces sorted by length.
    """

    def __init__(self, model: bytes):
        self.model = model
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        bonuses = {
            piece_id: _SYMBOL_BONUS * (len(sp.id_to_piece(piece_id).encode()) - 1)
            for piece_id in read_user_defined_ids(model)
        }
        piece_scores = {
            sp.id_to_piece(piece_id).replace(_SPACE_MARK, " "): bonuses.get(
                piece_id, sp.get_score(piece_id)
            )
            for piece_id in range(len(sp))
            if not any(check(piece_id) for check in special_checks)
        }
        self.pieces = sorted(piece_scores, key=len)
        self.has_bytes = any(map(sp.is_byte, range(len(sp))))
        self.spans_words = any(re.search("[^ ] ", piece) for piece in self.pieces)
        alphabet = set("".join(self.pieces))
        self.separator = next(
            character for character in map(chr, count(1)) if character not in alphabet
        )

        self.scores = np.full(
            (len(self.pieces[-1]), _MAX_CHAR_BYTES + len(self.pieces)),
            -np.inf,
            np.float32,
        )
        self.scores[0] = np.float32(min(piece_scores.values())) - np.float32(
            _UNKNOWN_PENALTY
        )
        self.unknown_bytes = np.arange(1, self.scores.shape[1] + 1, dtype=np.int32)
        for match_id, piece in enumerate(self.pieces, _MAX_CHAR_BYTES):
            self.unknown_bytes[match_id] = (
                0 if piece[0] in piece_scores else len(piece[0].encode())
            )
            for last_index in range(len(piece)):
                if piece[: last_index + 1] in piece_scores:
                    self.scores[last_index, match_id] = piece_scores[
                        piece[: last_index + 1]
                    ]

    @cached_property
    def normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """An automaton of reversed pieces, so that searching reversed text reports where each piece starts."""
        automaton = ahocorasick.Automaton()
        for match_id, piece in enumerate(self.pieces, _MAX_CHAR_BYTES):
            automaton.add_word(piece[::-1], match_id)
        automaton.make_automaton()
        return automaton

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words, lengths = zip(
            *(self._words(texts[part]) for part in slice_by_bytes(texts)), strict=True
        )
        lengths = np.concatenate(lengths)
        n_pieces = np.zeros(len(texts), np.int64)
        starts = lengths_to_offsets(lengths)
        length_order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(length_order):
            matches = self._matches(pa.chunked_array(words))
            for text_indices in np.split(
                length_order, range(_LANES, len(length_order), _LANES)
            ):
                n_pieces[text_indices] = self._viterbi(
                    matches, starts[text_indices], lengths[text_indices]
                )
        return {"n_pieces": n_pieces}

    def _words(self, texts: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return the normalized texts split at boundaries that no piece can cross, and each text's length."""
        normalized = [
            self.normalizer.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        encoded = [text.encode() for text in normalized]
        joined = b"".join(encoded)
        is_boundary = np.zeros(len(joined) + 1, bool)
        if not self.spans_words:
            is_space = np.frombuffer(joined, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[lengths_to_offsets([len(text) for text in encoded])] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )
        return words, [len(text) for text in normalized]

    def _matches(self, words: pa.ChunkedArray) -> np.ndarray:
        """Return the match id at each character, searching each distinct word only once."""
        encoded = words.dictionary_encode()
        distinct = encoded.chunks[-1].dictionary
        matches = np.concatenate(
            [
                self._search(distinct[part])
                for part in slice_by_bytes(distinct, SLICE_BYTES // 8)
            ]
        )
        lengths = pc.utf8_length(distinct).to_numpy()
        starts = lengths_to_offsets(lengths + 1)
        return np.concatenate(
            [
                matches[concat_ranges(starts[ids[part]], lengths[ids[part]])]
                for ids in (chunk.indices.to_numpy() for chunk in encoded.chunks)
                for part in slice_by_weight(lengths[ids], SLICE_BYTES // 8)
            ]
        )

    def _search(self, words: pa.Array) -> np.ndarray:
        rev_text = self.separator.join([*words.to_numpy(zero_copy_only=False), ""])[
            ::-1
        ]
        code_points = np.frombuffer(rev_text.encode("utf-32-le"), np.uint32)
        longest_matches = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        positions, matches = (
            np.fromiter(chain.from_iterable(self.automaton.iter(rev_text)), np.intp)
            .reshape(-1, 2)
            .T
        )
        np.maximum.at(longest_matches, positions, matches)
        return longest_matches[::-1].astype(np.min_scalar_type(len(self.unknown_bytes)))

    def _viterbi(
        self, matches: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count pieces for texts sorted by descending length, advancing all texts one character per step."""
        lookahead = len(self.scores)
        n_pieces = np.zeros(len(lengths), np.int64)
        best = np.full((lookahead, len(lengths)), -np.inf, np.float32)
        counts = np.zeros((lookahead, len(lengths)), np.int32)
        best[0], last_unknown_end = 0, np.full(len(lengths), -1)
        for offset in range(0, lengths[0], _STEPS_PER_BATCH):
            n_active = np.count_nonzero(lengths > offset)
            best = np.vstack(
                [
                    best[-lookahead:, :n_active],
                    np.full((_STEPS_PER_BATCH, n_active), -np.inf, np.float32),
                ]
            )
            counts = np.vstack(
                [
                    counts[-lookahead:, :n_active],
                    np.zeros((_STEPS_PER_BATCH, n_active), np.int32),
                ]
            )
            block = matches.take(
                starts[:n_active]
                + np.arange(offset, offset + _STEPS_PER_BATCH)[:, None],
                mode="clip",
            )
            scores = self.scores.take(block, axis=1)
            unknown_bytes = self.unknown_bytes.take(block)
            for step, has_unknown in enumerate(unknown_bytes.any(axis=1).tolist()):
                current = best[step]
                ahead = slice(step + 1, step + 1 + lookahead)
                best[step : ahead.stop] -= current * (
                    np.abs(current) > _RECENTER_THRESHOLD
                )
                candidate_scores = scores[:, step] + current
                best_ahead = best[ahead]
                counts_ahead = counts[ahead]
                is_better = candidate_scores > best_ahead
                np.maximum(best_ahead, candidate_scores, out=best_ahead)
                counts_ahead += is_better * (counts[step] + 1 - counts_ahead)
                if has_unknown:
                    unknown_lanes = np.flatnonzero(
                        is_better[0] & (unknown_bytes[step] > 0)
                    )
                    if self.has_bytes:
                        counts_ahead[0, unknown_lanes] += (
                            unknown_bytes[step, unknown_lanes] - 1
                        )
                    else:
                        counts_ahead[0, unknown_lanes] -= (
                            last_unknown_end[unknown_lanes] == offset + step
                        )
                        last_unknown_end[unknown_lanes] = offset + step + 1
            finished_lanes = np.flatnonzero(
                lengths[:n_active] <= offset + _STEPS_PER_BATCH
            )
            n_pieces[finished_lanes] = counts[
                lengths[finished_lanes] - offset, finished_lanes
            ]
        return n_pieces
