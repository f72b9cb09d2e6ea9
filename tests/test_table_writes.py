"""Tests for atomic table overwrites, with a failure injected at each step."""

import pytest

from larder.sources.derived import fingerprint
from larder.sources.filesystem import Location
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import literal_table, read_table, write_table


@pytest.mark.parametrize(("moves_done", "visible"), [(0, "old"), (1, "new")])
def test_interrupted_overwrite_leaves_complete_table_readable(
    spark, tmp_path, monkeypatch, moves_done, visible
):
    output_dir = str(tmp_path)
    allowed_renames = iter(range(moves_done))
    original_rename = Location.rename

    def write_category(name: str) -> None:
        write_table(
            literal_table(spark, [(1, name)], SCHEMAS["categories"]),
            output_dir,
            "categories",
        )

    def read_category_names() -> list[str]:
        return [
            row.name for row in read_table(spark, output_dir, "categories").collect()
        ]

    def rename_or_fail(source: Location, target: Location) -> None:
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(source, target)

    write_category("old")
    old_fingerprint = fingerprint(spark, output_dir, "categories")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", rename_or_fail)
        write_category("new")
    assert read_category_names() == [visible]
    assert (fingerprint(spark, output_dir, "categories") == old_fingerprint) == (
        visible == "old"
    )
    write_category("rerun")
    assert read_category_names() == ["rerun"]


def test_read_table_ignores_incomplete_staging_directory(spark, tmp_path):
    (tmp_path / "categories.parquet.new-1").mkdir()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "categories")
