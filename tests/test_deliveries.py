"""Tests for reading delivered files. All files, including the corrupt ones, are synthetic."""

import hashlib
import io
import struct
import tracemalloc
from datetime import timedelta

import pytest

from larder.feed.queries import feed_file_manifest, read_feed_archives, read_feed_json
from larder.sources import unpack
from larder.sources.deliveries import file_manifest, unpack_files
from larder.sources.feeds import open_feed
from larder.sources.schemas import FEED_KEYS
from tests.comparison import assert_same_rows
from tests.tables import (
    START,
    to_json_bytes,
    make_feed_record,
    table,
    write_tables,
    to_zip_bytes,
)

RECORDS = [
    make_feed_record(name_zh=' "米"\n\N{LINE SEPARATOR}𩸽 ', alias=""),
    make_feed_record(),
    make_feed_record(),
]
JSON_ARRAY = to_json_bytes(RECORDS)
JSON_LINES = to_json_bytes(RECORDS, lines=True)


def with_out_of_range_offset(archive: bytes) -> bytes:
    """Give the only member, ``a.json``, a ZIP64 offset that exceeds the maximum file position."""
    entry_offset = archive.index(b"PK\x01\x02")
    eocd_offset = archive.index(b"PK\x05\x06")
    corrupted = bytearray(
        archive[:eocd_offset]
        + struct.pack("<HHQ", 1, 8, 2**64 - 1)
        + archive[eocd_offset:]
    )
    struct.pack_into("<H", corrupted, entry_offset + 30, 12)
    struct.pack_into("<I", corrupted, entry_offset + 42, 0xFFFFFFFF)
    struct.pack_into("<I", corrupted, eocd_offset + 24, eocd_offset + 12 - entry_offset)
    return bytes(corrupted)


READABLE_FILES = {
    "compact.json": JSON_ARRAY,
    "indented.json": to_json_bytes(RECORDS, indent=2, ensure_ascii=False),
    "signed.json": "\N{BYTE ORDER MARK}".encode() + JSON_ARRAY,
    "lines.json": b"\r\n" + JSON_LINES.replace(b"\n", b"\r\n  \r\n"),
    "several.zip": to_zip_bytes(
        {"b.json": b"broken", "A/a.json": b"[]", "A.txt": b"", "a.json": JSON_LINES}
    ),
}
REJECTED_FILES = {
    "cut.json": (JSON_ARRAY[:-3], "bad_json"),
    "one bad line.json": (JSON_LINES + b"\n{", "bad_json"),
    "trailing.json": (JSON_ARRAY + b"[]", "bad_json"),
    "two on a line.json": (b"{}{}", "bad_json"),
    "scalar.json": (b"[{}, 1]", "bad_json"),
    "nan.json": (b'[{"a": NaN}]', "bad_json"),
    "latin.json": (b'[{"a": "\xe9"}]', "bad_json"),
    "deep.json": (b"[" * 200_000, "bad_json"),
    "upper.JSON": (JSON_ARRAY, "unknown_type"),
    "cut.zip": (to_zip_bytes({"a.json": JSON_ARRAY})[:-30], "bad_archive"),
    "flipped.zip": (
        to_zip_bytes({"a.json": JSON_ARRAY}).replace(b"a.json", b"a.json\xff", 1),
        "bad_archive",
    ),
    "offset.zip": (
        with_out_of_range_offset(to_zip_bytes({"a.json": JSON_ARRAY})),
        "bad_archive",
    ),
    "comma.json": (b"[{},]", "bad_json"),
    "nothing.zip": (b"", "bad_archive"),
    "nested.zip": (to_zip_bytes({"inner/a.json": JSON_ARRAY}), "no_json"),
    "bad member.zip": (
        to_zip_bytes({"a.json": b"{", "b.json": JSON_ARRAY}),
        "bad_json",
    ),
}


def make_feed_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_name": name, "landed_at": START, "content": content}
        for name, content in contents.items()
    ]


@pytest.fixture(scope="module")
def files_dir(spark, tmp_path_factory):
    contents = {
        **READABLE_FILES,
        **{name: content for name, (content, _) in REJECTED_FILES.items()},
        "empty.json": b"",
    }
    return write_tables(
        tmp_path_factory.mktemp("files"), feed_files=make_feed_file_rows(contents)
    )


def test_json_records_are_read_unchanged_in_any_layout(spark, files_dir, tmp_path):
    expected = [
        (name, *record.values())
        for name in READABLE_FILES
        if name.endswith(".json")
        for record in RECORDS
    ]
    assert_same_rows(read_feed_json(spark, files_dir, tmp_path), expected)

    rejected = spark.read.parquet(f"{tmp_path}/rejected_files.parquet").collect()
    assert {row.file_name for row in rejected} == {
        name for name in REJECTED_FILES if name.endswith(".json")
    }
    assert all(row.reason for row in rejected)


def test_archive_is_read_from_first_top_level_json_member(spark, files_dir):
    expected = [("several.zip", "a.json", *record.values()) for record in RECORDS]
    assert_same_rows(read_feed_archives(spark, files_dir), expected)


def test_manifest_reports_status_per_file(spark, files_dir):
    expected = [
        ("empty.json", "ok", 0),
        *((name, "ok", len(RECORDS)) for name in READABLE_FILES),
    ]
    expected += [(name, status, None) for name, (_, status) in REJECTED_FILES.items()]
    assert_same_rows(
        feed_file_manifest(spark, files_dir).select(
            "file_name", "status", "record_count"
        ),
        expected,
    )


def test_duplicates_reference_earliest_file_with_name_as_tiebreaker(spark):
    files = make_feed_file_rows(
        dict.fromkeys(["a.json", "b.json", "c.zip"], JSON_ARRAY)
    )
    files[0]["landed_at"] += timedelta(seconds=1)
    manifest_df = file_manifest(table(spark, "feed_files", files))
    size_and_hash = (len(JSON_ARRAY), hashlib.sha256(JSON_ARRAY).hexdigest())
    assert_same_rows(
        manifest_df.select("file_name", "copy_of", "size_bytes", "sha256"),
        [
            ("a.json", "b.json", *size_and_hash),
            ("b.json", None, *size_and_hash),
            ("c.zip", "b.json", *size_and_hash),
        ],
    )


def test_unpack_handles_unquoted_values_extra_keys_and_lone_surrogates(spark):
    content = '{"樣本數": 12, "標準差": 1.50, "other": [1], "廢棄率": true, "俗名": "a\\ud800b"}'.encode()
    row = unpack_files(
        table(spark, "feed_files", make_feed_file_rows({"a.json": content}))
    ).records.first()
    assert (row.sample_count, row.std_deviation, row.waste_rate, row.code) == (
        "12",
        "1.50",
        "true",
        None,
    )
    assert row.alias == "a\N{REPLACEMENT CHARACTER}b"


def test_file_larger_than_one_batch_is_fully_read(spark):
    content = to_json_bytes([{"code": str(i)} for i in range(25_000)])
    records_df = unpack_files(
        table(spark, "feed_files", make_feed_file_rows({"large.json": content}))
    ).records
    assert records_df.count() == records_df.select("code").distinct().count() == 25_000


def test_open_feed_reads_directories_and_files_from_disk(spark, tmp_path):
    landing_dir = tmp_path / "landing 區"
    (landing_dir / "lab").mkdir(parents=True)
    (landing_dir / "lab" / "a.zip").write_bytes(READABLE_FILES["several.zip"])
    (landing_dir / "b.json").write_bytes(JSON_LINES)

    record_counts_df = (
        open_feed(spark, str(landing_dir), "files").records.groupBy("file_name").count()
    )
    assert_same_rows(record_counts_df, [("lab/a.zip", 3), ("b.json", 3)])
    for feed_format in ("files", "json-lines"):
        records_df = open_feed(spark, str(landing_dir / "b.json"), feed_format).records
        assert_same_rows(
            records_df.select(*FEED_KEYS), [record.values() for record in RECORDS]
        )
    with pytest.raises(FileNotFoundError):
        open_feed(spark, str(tmp_path / "absent"), "records")


def test_every_landed_file_is_read_or_rejected_regardless_of_name_or_size(
    spark, tmp_path
):
    contents = {
        "_lab7.json": JSON_ARRAY,
        ".b.json": JSON_ARRAY,
        "_in/50%#?.json": JSON_ARRAY,
        "empty.json": b"",
        **READABLE_FILES,
    }
    (tmp_path / "_in").mkdir()
    for name, content in (
        contents | {name: content for name, (content, _) in REJECTED_FILES.items()}
    ).items():
        (tmp_path / name).write_bytes(content)
    feed = open_feed(spark, str(tmp_path), "files")
    expected = [(name, "ok") for name in contents] + [
        (name, status) for name, (_, status) in REJECTED_FILES.items()
    ]
    assert_same_rows(feed.delivery.statuses.select("file_name", "status"), expected)
    assert feed.records.count() == len(RECORDS) * (len(contents) - 1)


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_parsing_is_independent_of_block_boundaries(monkeypatch, block_bytes):
    def parse(name: str, content: bytes) -> tuple:
        *records, (metadata, _) = unpack._parse_file(
            name, io.BytesIO(content), with_records=True
        )
        return metadata["status"], records if metadata["status"] == "ok" else None

    contents = READABLE_FILES | {
        name: content[:5000] for name, (content, _) in REJECTED_FILES.items()
    }
    contents["values.json"] = (
        b'[{"a": -1.5e+10, "b": null, "c": [true, false], "d": "\\ud867\\ude3d"}, {}]'
    )
    expected = [parse(*file) for file in contents.items()]
    monkeypatch.setattr(unpack, "_BLOCK_BYTES", block_bytes)
    assert [parse(*file) for file in contents.items()] == expected


@pytest.mark.parametrize("lines", [False, True])
def test_large_archive_member_is_streamed_with_bounded_memory(lines):
    content = to_json_bytes(
        [make_feed_record(description="x" * 2000)] * 20_000, lines=lines
    )
    archive = io.BytesIO(to_zip_bytes({"a.json": content}))
    tracemalloc.start()
    row_count = sum(1 for _ in unpack._parse_file("a.zip", archive, with_records=True))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 20_001 and peak_bytes < len(content) / 5
