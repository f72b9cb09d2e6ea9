"""Tests that task count scales with the intake log while task size stays bounded. All test data is synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.changes.impact import compute_point_in_time_energy
from larder.diary.intake import daily_totals, get_valid_entries
from larder.diary.meals import sessionize_meals
from larder.operators import joins, sizing
from larder.streaming import diary as diary_streams
from larder.streaming import tables as stream_tables
from tests.comparison import assert_same_rows
from tests.tables import START, make_release, table

ROWS_PER_TASK = 100
USERS = range(800)
MIN_TASKS = 3 * len(USERS) // ROWS_PER_TASK
NOON = START.replace(hour=12, minute=0)


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, configure, monkeypatch) -> None:
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def soup(spark):
    return make_release(
        spark, [{"code": "soup", "amounts": {"熱量": 40.0, "鈉": 1000.0}}]
    )


@pytest.fixture
def lunches(spark) -> DataFrame:
    """Return an intake log with three soup entries per user, one minute apart, plus a duplicate of the first."""
    common_fields = {
        "food_code": "soup",
        "grams": 100.0,
        "received_at": NOON + timedelta(hours=1),
    }
    entries = [
        {
            "entry_id": 3 * user + minute,
            "user_id": user,
            "eaten_at": NOON + timedelta(minutes=minute),
            **common_fields,
        }
        for user in USERS
        for minute in (0, 1, 2, 0)
    ]
    return table(spark, "intake_log", entries)


@pytest.fixture
def inputs_of(monkeypatch):
    """Return a helper that spies on a module's function and captures the input DataFrame of each call."""

    def capture_inputs(module, func_name: str) -> list[DataFrame]:
        original_func = getattr(module, func_name)
        inputs = []

        def spy(rows, *args, **kwargs):
            inputs.append(rows)
            return original_func(rows, *args, **kwargs)

        monkeypatch.setattr(module, func_name, spy)
        return inputs

    return capture_inputs


@pytest.fixture
def plan_of(capsys):
    def explain(rows: DataFrame) -> str:
        rows.explain()
        return capsys.readouterr().out

    return explain


def largest_task(rows: DataFrame) -> int:
    return max(rows.rdd.glom().map(len).collect())


def count_shuffle_partitions(operator: str, plan: str) -> int:
    """Return the partition count of the shuffle feeding the most upstream occurrence of `operator` in the plan."""
    return int(
        re.search(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]",
            plan[plan.rindex(operator) :],
        )[1]
    )


@pytest.mark.parametrize(
    ("most_bytes", "strategy"),
    [(1_000_000, "ShuffledHashJoin"), (100, "SortMergeJoin")],
)
def test_lookup_uses_shuffled_hash_join_only_for_small_partitions(
    spark, monkeypatch, plan_of, most_bytes, strategy
):
    monkeypatch.setattr(joins, "_MOST_BYTES_TO_HASH", most_bytes)
    lookup_df = joins.prepare_lookup_side(
        spark.range(100).withColumn("double", col("id") * 2)
    )
    joined_df = joins.skew_join(spark.range(99, 101), lookup_df, ["id"], "left")
    assert strategy in plan_of(joined_df)
    assert_same_rows(joined_df, [(99, 198), (100, None)])


def test_sodium_alerts_have_bounded_task_size(
    soup, lunches, tmp_path, inputs_of, plan_of
):
    written_dfs = inputs_of(stream_tables, "write_partitions")
    ranked_dfs = inputs_of(diary_streams, "top_per_group")
    job = diary_streams.SodiumAlerts(soup, str(tmp_path))
    job.process(lunches, 0)

    assert_same_rows(
        job.result().select("entry_id", "sodium_so_far"),
        [(3 * user + 2, 3000.0) for user in USERS],
    )
    assert largest_task(written_dfs[0]) <= 2 * ROWS_PER_TASK
    assert largest_task(ranked_dfs[0]) <= ROWS_PER_TASK
    assert "ShuffledHashJoin" in plan_of(written_dfs[0])


def test_streaming_daily_totals_have_bounded_task_size(
    soup, lunches, tmp_path, inputs_of, plan_of
):
    written_dfs = inputs_of(stream_tables, "write_partitions")
    job = diary_streams.DailyTotals(soup, str(tmp_path))
    job.process(lunches, 0)

    entries_df, totals_df = written_dfs
    assert_same_rows(
        job.result().select("user_id", "entries", "energy"),
        [(user, 3, 120.0) for user in USERS],
    )
    assert count_shuffle_partitions("partial_sum", plan_of(totals_df)) >= MIN_TASKS
    assert largest_task(entries_df) <= 2 * ROWS_PER_TASK


def test_streaming_meal_sessionization_has_bounded_task_size(
    soup, lunches, tmp_path, inputs_of, plan_of
):
    materialized_dfs = inputs_of(diary_streams, "materialize")
    written_dfs = inputs_of(stream_tables, "write_partitions")
    job = diary_streams.MealSessions(soup, str(tmp_path))
    job.process(lunches, 0)

    assert_same_rows(
        job.result(),
        [(user, NOON, NOON + timedelta(minutes=2), 3, 300.0, 120.0) for user in USERS],
    )
    assert (
        count_shuffle_partitions("partial_sum", plan_of(materialized_dfs[0]))
        >= MIN_TASKS
    )
    assert max(map(largest_task, [*written_dfs, job.result()])) <= 2 * ROWS_PER_TASK


def test_entry_deduplication_has_bounded_task_size(lunches, plan_of):
    entries_df = get_valid_entries(lunches)
    assert count_shuffle_partitions("HashAggregate", plan_of(entries_df)) >= MIN_TASKS
    assert largest_task(entries_df) <= 2 * ROWS_PER_TASK
    assert_same_rows(
        entries_df.select("entry_id"),
        [(entry_id,) for entry_id in range(3 * len(USERS))],
    )


def test_meal_sessionization_has_bounded_task_size(soup, lunches):
    meals_df = sessionize_meals(soup, lunches)
    assert_same_rows(
        meals_df,
        [(user, NOON, NOON + timedelta(minutes=2), 3, 300.0, 120.0) for user in USERS],
    )
    assert largest_task(meals_df) <= ROWS_PER_TASK


def test_daily_totals_have_bounded_task_size(soup, lunches, plan_of):
    totals_df = daily_totals(soup, lunches)
    plan = plan_of(totals_df)
    assert count_shuffle_partitions("partial_sum", plan) >= MIN_TASKS
    assert "Sort" not in plan
    assert_same_rows(
        totals_df.select("user_id", "entries", "sodium"),
        [(user, 3, 3000.0) for user in USERS],
    )


def test_point_in_time_energy_has_bounded_task_size(spark, soup, lunches, plan_of):
    change = {
        "change_id": 1,
        "op": "upsert",
        "code": "soup",
        "nutrient_name": "熱量",
        "value_per_100g": 50.0,
    }
    timestamps = dict.fromkeys(
        ["changed_at", "received_at"], NOON + timedelta(minutes=2)
    )
    totals_df = compute_point_in_time_energy(
        soup, lunches, table(spark, "value_changes", [change | timestamps])
    )
    assert count_shuffle_partitions("partial_sum", plan_of(totals_df)) >= MIN_TASKS
    assert_same_rows(
        totals_df, [(user, NOON.date(), 120.0, 130.0, 1) for user in USERS]
    )
