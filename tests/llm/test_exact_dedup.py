import pytest

from larder.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from larder.llm.queries import group_exact_copies
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_job_matches_sql_definition(spark, medium_dir, tmp_path, as_if_large):
    rows = make_edge_case_rows() + [
        (1, "Same É"),
        (2, "sAME É"),
        (3, "same é"),
        (2, "same É"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for input_dir in (medium_dir, str(tmp_path)):
        assert_matches_definition(
            group_exact_copies(spark, input_dir), "group_exact_copies", input_dir
        )


def test_later_batches_are_deduplicated_against_persisted_index(spark, tmp_path):
    def ingest_batch(rows: list[tuple]) -> list:
        index = DigestIndex(
            spark.newSession(), str(tmp_path / "it's an index"), buckets=4
        )
        return (
            find_exact_duplicates(documents(index.spark, rows), index)
            .select(DECISION_COLUMNS)
            .collect()
        )

    assert_same_rows(
        ingest_batch([(1, "a"), (2, "A"), (3, "b")]),
        [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    )
    initial_files = set(tmp_path.rglob("part-*"))
    second_batch = [(7, "a"), (8, "c"), (9, "c")]
    expected = [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    assert_same_rows(ingest_batch(second_batch), expected)
    assert_same_rows(ingest_batch(second_batch), expected)
    assert initial_files and initial_files < set(tmp_path.rglob("part-*"))
    assert spark.read.parquet(str(tmp_path / "it's an index" / "digests")).count() == 3
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(tmp_path / "it's an index"), buckets=8)


def test_bucketed_join_does_not_shuffle_index(spark):
    index = DigestIndex(spark, buckets=4)
    with index.table() as table_name:
        incoming_df = (
            spark.range(5)
            .selectExpr("unhex(sha2(string(id), 256)) AS digest")
            .repartition(4, "digest")
        )
        unmatched_df = incoming_df.join(
            spark.table(table_name).hint("merge"), "digest", "left_anti"
        )
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_keeps_one_complete_row_per_text(spark):
    rows = [
        (1, "a", "en"),
        (2, "A", "de"),
        (2, "A", "de"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex(spark))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(2, "A", "de"), (None, "b", None), (3, None, None)],
    )
