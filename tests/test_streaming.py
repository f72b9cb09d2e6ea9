"""Tests that streaming jobs match their SQL definitions regardless of arrival order, batching and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from larder.cli import SUCCESS, main
from larder.diary.intake import daily_totals
from larder.feed.cleaning import clean
from larder.sources.filesystem import Location
from larder.sources.partitions import read_partitions
from larder.sources.release import open_release
from larder.sources.tables import literal_table
from larder.streaming.compliance import LabelCompliance
from larder.streaming.diary import DailyTotals, MealSessions, SodiumAlerts
from larder.streaming.ingest import CurrentValues, FileIngestion
from larder.streaming.job import StreamJob, stream_table
from larder.streaming.tables import UpsertTable
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.tables import (
    START,
    make_arrow_table,
    make_edge_case_tables,
    to_json_bytes,
    make_release,
    make_valid_feed,
    table,
    to_zip_bytes,
)


class FileStreamSource:
    """Test streaming source that appends one Parquet file per `deliver` call."""

    def __init__(self, folder: Path, name: str):
        self.folder, self.name = folder, name
        self.files = folder / f"{name}.parquet"
        self.files.mkdir()

    def deliver(self, rows: list[dict], job: StreamJob):
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, rows), self.files / f"{file_index}.parquet"
        )
        return job.catch_up(stream_table(job.spark, str(self.folder), self.name))


def inject_failure_before_commit(job: StreamJob, fail_at_batch: int = 0) -> StreamJob:
    """Patch the job to fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id >= fail_at_batch:
            raise RuntimeError("stopped by the test")

    job.process = process_then_fail
    return job


def entry(
    entry_id: int, offset_minutes: float, food_code: str = "soup", hours_late: float = 0
) -> dict:
    eaten_at = START + timedelta(minutes=offset_minutes)
    timestamps = {
        "eaten_at": eaten_at,
        "received_at": eaten_at + timedelta(hours=hours_late),
    }
    return {
        "entry_id": entry_id,
        "user_id": 1,
        "food_code": food_code,
        "grams": 100.0,
        **timestamps,
    }


@pytest.fixture
def soup(spark):
    foods = [
        {"code": "soup", "amounts": {"熱量": 40.0, "鈉": 1000.0}},
        {"code": "typo", "amounts": {"鈉": -5000.0}},
    ]
    return make_release(spark, foods)


@pytest.mark.parametrize(
    ("job", "source", "definition"),
    [
        (CurrentValues, "value_changes", "stream_value_changes"),
        (DailyTotals, "intake_log", "stream_daily_intake"),
        (SodiumAlerts, "intake_log", "stream_sodium_alerts"),
        (MealSessions, "intake_log", "stream_meal_sessions"),
        (LabelCompliance, "package_labels", "stream_label_compliance"),
    ],
)
def test_out_of_order_batches_apply_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, job, source, definition
):
    rows = make_edge_case_tables(seed=1)[source]
    file_source = FileStreamSource(tmp_path, source)

    def create_job() -> StreamJob:
        return job(open_release(spark, awkward_dir), f"{tmp_path}/job")

    file_source.deliver(rows[2::3], create_job())
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        file_source.deliver(rows[0::3], inject_failure_before_commit(create_job()))
    assert_matches_definition(
        file_source.deliver(rows[1::3], create_job()), definition, awkward_dir
    )


def test_ingestion_deduplicates_files_across_batches(spark, tmp_path):
    def make_files(contents: dict[str, bytes]) -> list[dict]:
        return [
            {"file_name": name, "landed_at": START, "content": content}
            for name, content in contents.items()
        ]

    def create_job() -> FileIngestion:
        return FileIngestion(spark, f"{tmp_path}/job")

    plain = to_json_bytes(make_valid_feed())
    zipped = to_zip_bytes({"a.json": plain})
    source = FileStreamSource(tmp_path, "feed_files")
    source.deliver(
        make_files(
            {"0.txt": plain, "a.json": plain, "b.json": plain, "misnamed.json": zipped}
        ),
        create_job(),
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        source.deliver(
            make_files({"c.zip": zipped, "d.json": plain}),
            inject_failure_before_commit(create_job()),
        )
    records_df = source.deliver(
        make_files({"e.zip": zipped, "misnamed.zip": plain}), create_job()
    )

    assert_same_rows(
        records_df, clean(table(spark, "feed_records", make_valid_feed() * 2))
    )
    expected_rejects = [
        ("0.txt", "unknown_type"),
        ("misnamed.json", "bad_json"),
        ("misnamed.zip", "bad_archive"),
    ]
    assert_same_rows(create_job().rejected.read().drop("reason"), expected_rejects)


def test_ingestion_includes_hidden_and_empty_files(spark, tmp_path):
    first, second = (to_json_bytes([record]) for record in make_valid_feed()[:2])
    (tmp_path / "landing").mkdir()
    job = FileIngestion(spark, f"{tmp_path}/job")
    for expected_count, new_files in [
        (1, {"_x.json": first, "empty.zip": b""}),
        (1, {}),
        (2, {".x.json": second}),
    ]:
        for name, content in new_files.items():
            (tmp_path / "landing" / name).write_bytes(content)
        assert main(["ingest", f"{tmp_path}/landing", f"{tmp_path}/job"]) == SUCCESS
        assert job.result().count() == expected_count
    assert_same_rows(
        job.rejected.read().select("file_name", "status"),
        [("empty.zip", "bad_archive")],
    )


def test_late_and_invalid_entries_are_quarantined(soup, tmp_path):
    job = DailyTotals(soup, f"{tmp_path}/job")
    entries = [
        entry(1, 0, hours_late=48),
        entry(2, 0, hours_late=48.001),
        entry(3, 0) | {"grams": None},
    ]
    totals_df = FileStreamSource(tmp_path, "intake_log").deliver(entries * 2, job)
    assert_same_rows(
        totals_df.select("entries", "late_entries", "energy"), [(1, 1, 40.0)]
    )
    assert_same_rows(
        job.set_aside.read().select("entry_id", "reason"),
        [(2, "late"), (3, "unusable")],
    )


def test_late_entries_update_and_retract_alert(soup, tmp_path):
    job = SodiumAlerts(soup, f"{tmp_path}/job")
    source = FileStreamSource(tmp_path, "intake_log")
    assert (
        source.deliver([entry(1, 10), entry(2, 20), entry(3, 30)], job).first().entry_id
        == 3
    )
    assert source.deliver([entry(4, 5)], job).first().entry_id == 2
    assert source.deliver([entry(5, 0, "typo")], job).isEmpty()


def test_late_entry_merges_meal_sessions_across_midnight(soup, tmp_path):
    job = MealSessions(soup, f"{tmp_path}/job")
    source = FileStreamSource(tmp_path, "intake_log")
    assert (
        source.deliver([entry(1, 90), entry(2, 150), entry(3, 180.01)], job).count()
        == 3
    )
    meals_df = source.deliver([entry(4, 120)], job).select(
        "started_at", "entries", "energy"
    )
    assert_same_rows(
        meals_df,
        [
            (START + timedelta(minutes=90), 3, 120.0),
            (START + timedelta(minutes=180.01), 1, 40.0),
        ],
    )


def test_upsert_table_handles_compaction_and_partial_writes(spark, tmp_path):
    schema = "key int, value int"
    upsert_table = UpsertTable(
        Location(spark, str(tmp_path)), schema, ["key"], lit("all"), merge_after=2
    )
    for batch_id in range(4):
        batch_df = literal_table(spark, [(batch_id, 0), (None, batch_id)], schema)
        upsert_table.upsert(
            batch_id,
            batch_df,
            removed=literal_table(spark, [(batch_id - 2, None)], schema),
        )
    (tmp_path / "batch_4").mkdir()
    (tmp_path / "batch_4" / "part-0.parquet").write_bytes(b"half")

    assert_same_rows(upsert_table.read(), [(2, 0), (3, 0), (None, 3)])
    assert_same_rows(upsert_table.read(before=3), [(1, 0), (2, 0), (None, 2)])
    upsert_table.upsert(4, literal_table(spark, [(2, 9)], schema))
    assert_same_rows(upsert_table.read(), [(2, 9), (3, 0), (None, 3)])
    assert len(upsert_table.read().inputFiles()) == 2
    superseded_dirs = [
        "batch_0",
        "batch_1",
        "batch_2",
        "batch_3",
        "merge_1_1",
        "merge_3_1",
    ]
    assert upsert_table.superseded() == [
        f"{tmp_path}/{name}" for name in superseded_dirs
    ]


def test_batch_io_does_not_grow_with_history(soup, tmp_path, monkeypatch):
    """Run 40 batches (two per day) with one restart. Each includes a three-day-late entry and a duplicate."""
    batches = [
        [entry(2 * n, 720 * n), entry(2 * n + 1, 720 * (n - 6), hours_late=72)]
        for n in range(40)
    ]
    source = FileStreamSource(tmp_path, "intake_log")
    file_counts = []
    for batch_id, rows in enumerate(batches):
        file = source.files / f"{batch_id}.parquet"
        pq.write_table(
            make_arrow_table("intake_log", rows + batches[batch_id // 2][:1]), file
        )
        os.utime(file, (batch_id, batch_id))

    def read_and_count_files(*args):
        df = read_partitions(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    def run_stream(fail_at_batch: int):
        job = DailyTotals(soup, f"{tmp_path}/job", late_after=timedelta(days=9))
        return inject_failure_before_commit(job, fail_at_batch).catch_up(
            stream_table(job.spark, str(tmp_path), "intake_log", 1)
        )

    monkeypatch.setattr("larder.streaming.tables.read_partitions", read_and_count_files)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(fail_at_batch=20)
    expected_df = daily_totals(
        soup, table(soup.spark, "intake_log", sum(batches, []))
    ).drop("unmatched_entries")
    assert_same_rows(run_stream(fail_at_batch=40).drop("late_entries"), expected_df)

    assert max(file_counts[:-1]) <= 4
    for batch_id in range(40):
        files = (tmp_path / "job").glob(f"*/batch_{batch_id}/**/part-*")
        assert sum(pq.read_metadata(file).num_rows for file in files) == 4
    assert not list((tmp_path / "job").glob("*/merge_*"))
