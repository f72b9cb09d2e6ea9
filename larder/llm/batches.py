"""Applies vectorized Python functions to a text column in slices of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

_RESULT_COL = "_batch_result"


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Return valid UTF-8, replacing null with an empty string and each invalid byte sequence with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def with_arrow_columns(
    df: DataFrame,
    function: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to the ``inputs`` as Arrow arrays.

    The first input must be non-null text. Only the inputs are serialized to Python; other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slice(columns: list[pa.Array]) -> pa.Array:
        results = function(*columns)
        return pa.StructArray.from_arrays(
            [pa.array(results[f.name], f.type) for f in fields], fields=fields
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            process_slice([column[row_slice] for column in columns])
            for row_slice in slice_by_bytes(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.struct(fields))])

    # Mark the UDF nondeterministic so filters on its output are not pushed down, which would evaluate it twice.
    batch_udf = arrow_udf(process_batch, result_type).asNondeterministic()
    with_result = df.withColumn(_RESULT_COL, batch_udf(*inputs))
    return with_result.withColumns(
        {name: col(_RESULT_COL)[name] for name in result_type.names}
    ).drop(_RESULT_COL)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of the array totaling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of items totaling at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
