"""Tests for querying and refreshing stored search indexes."""

import pyarrow.parquet as pq
import pytest

from larder.quality.validation import validate_stored
from larder.search import index, queries, terms
from larder.search.phrase import filter_by_phrase
from larder.sources.tables import read_requests, read_table
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.tables import make_arrow_table, make_edge_case_tables, table, write_tables


@pytest.fixture(scope="module")
def stored_index(spark, awkward_dir):
    return queries.index_food_trigrams(spark, awkward_dir)


@pytest.mark.parametrize(
    "phrase",
    ["abcd", "AAAAAA", "aaaaaaa", "οδος", "魚𩸽魚", "%_果", "chicken leg", "兩\n行"],
)
def test_indexed_search_matches_full_scan(spark, awkward_dir, stored_index, phrase):
    foods_df = read_table(spark, awkward_dir, "foods")
    indexed_df, scanned_df = (
        filter_by_phrase(foods_df, index.SEARCHED_FIELDS, phrase, idx)
        for idx in (stored_index, None)
    )
    assert_same_rows(indexed_df, scanned_df)


def test_non_adjacent_or_cross_field_trigrams_do_not_match(spark):
    foods = [
        {"id": 1, "name_zh": "abc bcd"},
        {"id": 2, "name_zh": "abc", "alias": "xbcd"},
        {"id": 3, "alias": "xABCD"},
    ]
    postings_df = index.food_index(table(spark, "foods", foods))
    assert_same_rows(index.match_phrase(postings_df, "abcd"), [(3,)])
    assert index.match_phrase(postings_df, "ab").isEmpty()


def test_bulk_search_supports_stored_index(spark, awkward_dir, stored_index):
    foods_df = read_table(spark, awkward_dir, "foods")
    requests_df = read_requests(spark, awkward_dir, "search")
    result_df = terms.foods_for_long_terms(foods_df, requests_df, stored_index)
    assert_matches_definition(result_df, "match_food_terms", awkward_dir)


def test_index_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    changes_df = queries.refresh_food_index(spark, awkward_dir, str(tmp_path))
    refreshed_df = index.index_by_code(spark, str(tmp_path)).read()
    columns, rows = run_sql_definition("build_foods", awkward_dir)
    new_foods_df = table(
        spark, "foods", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    assert_same_rows(
        refreshed_df, index.entries_by_code(index.texts_by_code(new_foods_df))
    )
    assert_same_rows(index.apply_index_changes(refreshed_df, changes_df), refreshed_df)


@pytest.mark.parametrize("fault", ["unfinished", "stale"])
def test_invalid_index_is_reported_and_ignored_by_search(spark, tmp_path, fault):
    rows = make_edge_case_tables(seed=1)
    release_dir = write_tables(
        tmp_path,
        **rows | {"foods": rows["foods"][:3], "nutrients": rows["nutrients"][:3]},
    )
    for name, source_table in index.INDEXES.items():
        if fault == "stale":
            index.index_release(spark, release_dir, name, release_dir)
            assert name in index.load_indexes(spark, release_dir)
        else:
            (tmp_path / f"{name}.parquet").mkdir()
            pq.write_table(
                make_arrow_table(name, []),
                tmp_path / f"{name}.parquet" / "part-0.parquet",
            )
        pq.write_table(
            make_arrow_table(source_table, rows[source_table]),
            tmp_path / f"{source_table}.parquet",
        )

    assert len(validate_stored(spark, release_dir).storage_faults) == 2
    for name in (
        "match_food_terms",
        "search_food_index",
        "answer_search_requests",
        "search_nutrients",
    ):
        assert assert_matches_definition(
            getattr(queries, name)(spark, release_dir), name, release_dir
        )
