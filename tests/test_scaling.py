"""Tests for query plan properties that cannot be verified from results on small datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha1, when

from larder.catalog.queries import (
    answer_food_questions,
    foods_in_category,
    high_protein_low_fat,
)
from larder.feed.cleaning import clean
from larder.feed.normalize import measurements
from larder.feed.queries import clean_feed
from larder.operators import substrings
from larder.operators.joins import measured, skew_join
from larder.plans.queries import search_from_sql
from larder.search.queries import CHICKEN_THIGH, index_food_trigrams
from larder.search.terms import foods_for_long_terms
from larder.sources.filesystem import REPLACED_FOLDER, OwnedFolder
from larder.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from larder.sources.tables import literal_table, read_requests, read_table, write_table


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, as_if_large, configure, final_plan
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, numPartitions=6).select(
        key, sha1(col("id").cast("string")).alias("payload")
    )
    counts_df = df.groupBy("key").count()

    def get_aggregation_plan(joined_df: DataFrame) -> str:
        return final_plan(
            joined_df.groupBy("key").agg(F.sum(length("payload") * col("count")))
        )

    assert "skew=true" not in get_aggregation_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(df, counts_df, ["key"]))


@pytest.mark.parametrize(
    ("size", "strategy"), [(10, "BroadcastHashJoin"), (200_000, "SortMergeJoin")]
)
def test_join_broadcasts_only_below_size_threshold(
    spark, configure, final_plan, size, strategy
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64KB"})
    assert strategy in final_plan(
        skew_join(spark.range(5), measured(spark.range(size)), ["id"])
    )


def test_cleaning_has_no_shuffle_or_python_udf(spark, small_dir, final_plan):
    plan = final_plan(clean_feed(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("step", [clean, measurements])
def test_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, small_dir, capsys, step
):
    """The JVM does not JIT-compile methods over 8,000 bytes, and cleaning is four times slower when interpreted."""
    step(read_table(spark, small_dir, "feed_records")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_nutrient_screen_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, final_plan
):
    plan = final_plan(high_protein_low_fat(spark, small_dir))
    assert "In(nutrient_id" in plan and "TakeOrderedAndProject" in plan
    assert "description" not in plan and "std_deviation" not in plan


def get_scan_filters(plan: str, table_name: str) -> list[str]:
    """Return the pushed-down filters for each file scan of the given table."""
    return [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "FileScan" in line and table_name in line
    ]


def test_point_lookups_push_key_filters_down_to_sorted_tables(
    spark, small_dir, final_plan
):
    plan = final_plan(answer_food_questions(spark, small_dir))
    scans = get_scan_filters(plan, "food_nutrients_by_food_id")
    assert scans and all(
        re.search(r"(EqualTo|In)\(food_id", filters) for filters in scans
    )
    assert not get_scan_filters(plan, "/food_nutrients.parquet")


def test_searches_push_trigram_filters_down_to_index(
    spark, small_dir, final_plan, monkeypatch
):
    # Disable materialization, which would hide upstream scans from the final plan.
    monkeypatch.setattr(substrings, "measured", lambda df: df)
    foods_df = read_table(spark, small_dir, "foods")
    requests_df = read_requests(spark, small_dir, "search")
    bulk_search_df = foods_for_long_terms(
        foods_df, requests_df, index_food_trigrams(spark, small_dir)
    )
    for search_df in (search_from_sql(spark, small_dir), bulk_search_df):
        scans = get_scan_filters(final_plan(search_df), "_trigrams.parquet")
        assert scans and all(
            re.search(r"(EqualTo|In)\(gram", filters) for filters in scans
        )


def test_bulk_search_without_index_scans_foods_once(spark, small_dir, final_plan):
    foods_df = read_table(spark, small_dir, "foods")
    requests_df = read_requests(spark, small_dir, "search")
    plan = final_plan(foods_for_long_terms(foods_df, requests_df))
    assert (
        len(get_scan_filters(plan, "/foods.parquet")) == 1
        and plan.count("ShuffleQueryStage") == 2
    )


def test_bulk_search_with_index_pushes_down_candidate_ids(
    spark, medium_dir, final_plan
):
    requests_df = literal_table(
        spark, [(1, CHICKEN_THIGH)], "request_id bigint, term string"
    )
    foods_df = read_table(spark, medium_dir, "foods")
    index_df = index_food_trigrams(spark, medium_dir)
    (filters,) = get_scan_filters(
        final_plan(foods_for_long_terms(foods_df, requests_df, index_df)),
        "/foods.parquet",
    )
    assert re.search(r"(EqualTo|In)\(id", filters)


def test_bulk_search_results_match_across_plans(spark, small_dir, configure):
    foods_df = read_table(spark, small_dir, "foods")
    requests_df = read_requests(spark, small_dir, "search")
    indexes = (None, index_food_trigrams(spark, small_dir))
    results = []
    for threshold in ("10MB", "-1"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        results += [
            sorted(foods_for_long_terms(foods_df, requests_df, index_df).collect())
            for index_df in indexes
        ]
    assert results[0] and results == [results[0]] * 4


def test_top_k_per_group_applies_limit_before_shuffle(spark, small_dir, final_plan):
    plan = final_plan(foods_in_category(spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_materialized_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file://"))
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer, df, files = IterationCheckpointer(), spark.range(3), []
    for _ in range(3):
        df = checkpointer.advance(df.withColumn("id", col("id") + 1))
        files.append(Path(df.inputFiles()[0].removeprefix("file://")))
    assert [file.exists() for file in files] == [False, False, True]
    assert sorted(row.id for row in df.collect()) == [3, 4, 5]


def test_write_table_can_overwrite_its_source_and_keeps_backup(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path), "numbers")
    assert (
        write_table(original_df.where("id > 0"), str(tmp_path), "numbers").count() == 2
    )
    (backup_dir,) = (tmp_path / REPLACED_FOLDER).iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
