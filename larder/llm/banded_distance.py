"""Banded bit-parallel check of whether two strings are within a maximum Levenshtein distance.

Based on Hyyro, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
"""

from bisect import bisect_left


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the strings differ by at most ``max_edits`` code point insertions, deletions and substitutions.

    Only diagonals within ``max_edits`` of the main diagonal affect the result. Each is one bit in a column's delta
    vectors, so a column takes only a few integer operations. The distance is non-decreasing along the diagonal
    that ends in the last cell, which allows an early exit.
    """
    longer, shorter = sorted(_strip_common_affixes(left, right), key=len, reverse=True)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal_bit = 1 << max_edits + distance
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, character in enumerate(shorter):
        match_mask, row = 0, max(column - max_edits, 0)
        while (row := longer.find(character, row, column + max_edits + 1) + 1) > 0:
            match_mask |= 1 << row - 1 - column + max_edits
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in ("front", "back"):
        lengths = range(1, min(len(left), len(right)) + 1)
        prefix_length = bisect_left(
            lengths, True, key=lambda length, a=left, b=right: a[:length] != b[:length]
        )
        left, right = left[prefix_length:][::-1], right[prefix_length:][::-1]
    return left, right
