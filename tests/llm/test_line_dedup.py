import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.banded_distance import is_within_edit_distance
from larder.llm.line_dedup import LineDedupRule, remove_duplicate_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_exact", "n_near"]


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "x", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def deduplicate_lines_brute_force(
    rows: list[tuple], rule: LineDedupRule
) -> list[tuple]:
    def is_near_duplicate(line: str, earlier_line: str) -> bool:
        low_bits = max(len(earlier_line).bit_length() - 2, 0)
        max_edits = min(
            rule.max_edits,
            (len(earlier_line) >> low_bits << low_bits) // rule.segment_chars - 1,
        )
        return (
            abs(len(line) - len(earlier_line)) <= max_edits
            and distance(line, earlier_line) <= max_edits
        )

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen:
                n_exact += 1
            elif line.strip() and any(
                is_near_duplicate(line, earlier_line) for earlier_line in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        results.append(
            (doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return results


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(max_edits=4, segment_chars=3, block_rows=4)]
)
def test_line_deduplication_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(1)
    base_lines = [
        generate_text(rng, 40)[:length]
        for length in (1, 5, 12, 24, 31, 32, 33, 47, 48, 63, 64, 66, 95, 97)
    ] + ["", " "]
    rows = [
        (
            i,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
                for _ in range(6)
            ),
        )
        for i in range(50)
    ]
    expected = deduplicate_lines_brute_force(rows, rule)
    assert sum(row[3] for row in expected) > 20 and sum(row[4] for row in expected) > 20
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows), rule).select(RESULT_COLUMNS),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicate_text = rows[5][1]
    long_text = rows[-1][1]
    rows.append((9008, f"x{long_text[1:-1]}y"))
    expected_changes = {(9006, duplicate_text): ("", 1, 1, 0), rows[-1]: ("", 1, 0, 1)}
    expected = [
        (
            doc_id,
            *expected_changes.get(
                (doc_id, text),
                (text, 0 if text is None else text.count("\n") + 1, 0, 0),
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        remove_duplicate_lines(with_conflicting_columns(documents(spark, rows))).select(
            RESULT_COLUMNS
        ),
        expected,
    )
