"""Tests for applying corrections and their consistency with diffs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from larder.changes.corrections import (
    apply_changes,
    current_values,
    get_release_values,
    get_max_value_per_pair,
)
from larder.changes.diff import diff_values
from larder.changes.queries import apply_value_changes
from larder.feed.normalize import measurements
from larder.sources.release import open_release
from larder.sources.tables import read_table
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.tables import START, make_arrow_table, make_edge_case_tables, write_tables


def test_applying_diff_to_old_values_yields_new_values(spark, awkward_dir):
    old_df = get_release_values(open_release(spark, awkward_dir))
    new_df = get_max_value_per_pair(
        measurements(read_table(spark, awkward_dir, "feed_records"))
    )
    changes_df = diff_values(old_df, new_df).withColumns(
        {
            "op": when(col("change_type") == "removed", "delete").otherwise("upsert"),
            "value_per_100g": col("new_value"),
            "changed_at": lit(START),
            "change_id": lit(1),
        }
    )
    assert_same_rows(apply_changes(old_df, changes_df).drop("change_id"), new_df)


def test_changes_are_idempotent_and_invalid_changes_are_quarantined(
    spark, awkward_dir, tmp_path
):
    changes_df = read_table(spark, awkward_dir, "value_changes")
    current_df = apply_value_changes(spark, awkward_dir, str(tmp_path))
    assert_same_rows(apply_changes(current_df, changes_df), current_df)

    invalid_rows = spark.read.parquet(f"{tmp_path}/invalid_changes.parquet").collect()
    valid_rows = run_sql_definition("valid_changes", awkward_dir)[1]
    assert (
        len(invalid_rows) + len(valid_rows)
        == changes_df.select("change_id").distinct().count()
    )
    assert {row.reason for row in invalid_rows} >= {
        "op is neither upsert nor delete",
        "nutrient_name is null",
    }


def test_incremental_run_is_atomic_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    def get_buckets(files: set[str]) -> set[str]:
        return {Path(file).parent.name for file in files}

    rows = make_edge_case_tables(seed=1)
    output_dir = f"{tmp_path}/out"
    data_dir = write_tables(tmp_path / "in", **rows)
    initial_df = apply_value_changes(spark, data_dir, output_dir)
    initial_paths = set(Path(output_dir, "current_values").rglob("*"))
    assert set(apply_value_changes(spark, data_dir, output_dir).inputFiles()) == set(
        initial_df.inputFiles()
    )
    assert set(Path(output_dir, "current_values").rglob("*")) == initial_paths

    late_change = {
        "change_id": 10**6,
        "changed_at": START,
        "op": "upsert",
        "code": "Z",
        "nutrient_name": "鈉",
    }
    pq.write_table(
        make_arrow_table("value_changes", [*rows["value_changes"], late_change]),
        f"{data_dir}/value_changes.parquet",
    )
    for patch_target in (
        "larder.sources.patched.write_partitions",
        "larder.sources.partitions.Versions.publish",
    ):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(patch_target, inject_failure)
            apply_value_changes(spark, data_dir, output_dir)
        assert_same_rows(current_values(spark, output_dir).read(), initial_df)
    updated_df = apply_value_changes(spark, data_dir, output_dir)
    assert_matches_definition(updated_df, "apply_value_changes", data_dir)
    files = set(updated_df.inputFiles())
    assert (
        len(get_buckets(files - set(initial_df.inputFiles())))
        == 1
        < len(get_buckets(files))
    )

    pq.write_table(
        make_arrow_table("foods", rows["foods"][:20]), f"{data_dir}/foods.parquet"
    )
    assert_matches_definition(
        apply_value_changes(spark, data_dir, output_dir),
        "apply_value_changes",
        data_dir,
    )
