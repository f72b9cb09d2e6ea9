"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from larder.definitions import definition


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql_definition(
    name: str, data_dir: Path | str
) -> tuple[list[str], list[tuple]]:
    """Run a SQL definition in DuckDB against the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = conn.sql(definition(name))
        return list(result.columns), result.fetchall()


def assert_matches_definition(
    result_df: DataFrame, name: str, data_dir: Path | str
) -> int:
    """Assert that ``result_df`` matches the SQL definition's output and return the number of rows compared."""
    columns, rows = run_sql_definition(name, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(result_df, rows)
    return len(rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def get_value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [get_value_key(value) for value in row]
