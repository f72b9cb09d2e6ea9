import hashlib
import random

import pyarrow as pa
import pytest

from larder.llm.decontamination import find_benchmark_overlap, remove_benchmark_overlap
from larder.llm.inputs import read_corpus_table
from larder.llm.queries import measure_contamination
from larder.llm.window_sieve import build_bloom_filter, item_windows
from larder.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def decontaminate_brute_force(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300, 1])
def test_overlap_matches_brute_force_across_shard_sizes(
    spark, as_if_large, monkeypatch, shard_bytes
):
    monkeypatch.setattr("larder.llm.decontamination._LOT_BYTES", 2000)
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcdéÉ") + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(i % 25, make_text(rng.randint(3, 14))) for i in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (42, "12"),
        (43, items[0][1]),
        (None, make_text(4)),
        (44, "a a a a a a a a"),
    ]
    rows = (
        [(i, make_text(rng.randint(0, 150))) for i in range(150)]
        + [(200, "a " * 50)]
        + make_edge_case_rows()
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    overlap_df = find_benchmark_overlap(
        docs_df,
        literal_table(spark, items, ITEM_SCHEMA),
        window=5,
        shard_bytes=shard_bytes,
    )
    actual_df = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(actual_df, decontaminate_brute_force(rows, items, 5))


def test_drops_document_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark,
):
    passage = " ".join(f"w{i}" for i in range(15))
    benchmark_df = literal_table(
        spark, [(1, f"question {passage} answer")], ITEM_SCHEMA
    )
    twelve_words = passage[: passage.index(" w12")]
    rows = [
        (1, "é " * 285 + passage),
        (2, "é " * 285 + passage.upper() + ", end"),
        (3, twelve_words),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_benchmark_overlap(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(2, "é " * 285 + ", end"), (3, twelve_words), (4, None)],
    )
    longest_match_df = find_benchmark_overlap(docs_df, benchmark_df).select(
        "doc_id", "longest_match"
    )
    assert_same_rows(longest_match_df, [(1, 15), (2, 15), (3, 0), (4, 0)])


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1])
def test_longest_match_ignores_unmatched_items(spark, shard_bytes):
    benchmark_df = literal_table(spark, [(1, "c d"), (2, "a b c d e")], ITEM_SCHEMA)
    overlap_df = find_benchmark_overlap(
        documents(spark, [(1, "a b c d")]), benchmark_df, shard_bytes=shard_bytes
    )
    assert_same_rows(
        overlap_df.select("n_hit", "item_ids", "longest_match"), [(2, [1], 2)]
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs_df = documents(spark, make_edge_case_rows(10))
    assert_same_rows(
        remove_benchmark_overlap(docs_df, literal_table(spark, [], ITEM_SCHEMA)),
        docs_df,
    )


def test_job_matches_brute_force_on_sample_corpus(spark, medium_dir):
    rows = read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    items = read_corpus_table(spark, medium_dir, "benchmark").collect()
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in decontaminate_brute_force(rows, items, 13)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        measure_contamination(spark, medium_dir).drop("longest_match"), expected
    )


def test_sharding_collects_only_first_shard_to_driver_and_preserves_results(
    spark, monkeypatch
):
    rng = random.Random(3)
    items = [(f"q{i}", generate_text(rng, 40)) for i in range(300)]
    rows = [
        (
            i,
            f"é {items[i][1]} {items[-i][1]} {generate_text(rng, 50)} {items[2 * i][1]}",
        )
        for i in range(100)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(10))
    benchmark_df = literal_table(spark, items, "item_id string, text string")
    single_shard_df = find_benchmark_overlap(docs_df, benchmark_df)
    collected = []
    original_to_arrow = type(docs_df).toArrow

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    multi_shard_df = find_benchmark_overlap(docs_df, benchmark_df, shard_bytes=1000)
    assert (
        0 < sum(len(table) for table in collected if "text" in table.column_names) <= 6
    )
    assert sorted(map(repr, multi_shard_df.collect())) == sorted(
        map(repr, single_shard_df.collect())
    )


@pytest.mark.parametrize("further_text", [None, "never quoted"])
def test_extra_shards_without_matches_do_not_affect_results(spark, further_text):
    items = [(1, "12"), (2, further_text)]
    overlap_df = find_benchmark_overlap(
        documents(spark, make_edge_case_rows(10)),
        literal_table(spark, items, ITEM_SCHEMA),
        shard_bytes=1,
    )
    actual_df = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(
        actual_df, decontaminate_brute_force(make_edge_case_rows(10), items, 13)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(2)
    items = [generate_text(rng, 40) for _ in range(200)] + ["two words", ""]
    hashed_items = pa.table(item_windows(pa.array(items), 13)).to_pylist()
    windows = [
        (window, item["length"]) for item in hashed_items for window in item["windows"]
    ]
    bloom_filter = build_bloom_filter(
        literal_table(spark, windows, "window bigint, length int")
    )
    matching_texts = ["TWO words", "", f"so {' '.join(items[7].split()[-13:])}"]
    candidates = bloom_filter(
        pa.array(matching_texts + [generate_text(rng, 300) for _ in range(300)])
    )["windows"].to_pylist()
    assert candidates[:3] == [
        hashed_items[200]["windows"],
        [],
        hashed_items[7]["windows"][-1:],
    ]
    assert len(windows) == 200 * 28 + 1 and sum(map(len, candidates[3:])) <= 1
