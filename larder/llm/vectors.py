"""Sums the fixed-size vectors that tasks compute during model training."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def vector_batch(values: np.ndarray) -> pa.RecordBatch:
    """Convert a vector to the record batch format that functions passed to ``sum_vectors`` must yield."""
    return pa.record_batch(
        {
            "position": np.arange(values.size, dtype=np.int32),
            "value": values.ravel().astype(float),
        }
    )


def sum_vectors(df: DataFrame, compute_vectors: BatchFunction) -> np.ndarray:
    """Sum the vectors that ``compute_vectors`` yields across partitions. Return an empty array if there are none.

    Spark aggregates by position, so the driver collects only one vector regardless of the number of tasks.
    """
    sums = (
        df.mapInArrow(compute_vectors, "position int, value double")
        .groupBy("position")
        .agg(F.sum("value"))
    )
    positions, values = (column.to_numpy() for column in sums.toArrow().columns)
    return values[np.argsort(positions)]
