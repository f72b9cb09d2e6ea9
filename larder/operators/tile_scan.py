"""Evaluate all box queries that overlap one tile of points, for ``search_boxes``.

Points are never compared with boxes directly. Each limit takes two binary searches in the sorted values of its axis,
and the points in range are the difference of two bitsets. A box's limits are then intersected 64 points at a time.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_tile(points: pa.Table, boxes: pa.Table, k: int, schema: pa.Schema) -> pa.Table:
    """Return the point count and the ids and values of the top ``k`` points for each non-empty box."""
    if not points.num_rows or not boxes.num_rows:
        return schema.empty_table()
    points = points.sort_by([("value", "descending"), ("id", "ascending")])
    point_idx, point_axes, values, _ = _flatten_struct_lists(points["coordinates"])
    box_idx, limit_axes, low, high = _flatten_struct_lists(boxes["limits"])
    bitsets = np.full((len(boxes), -(-len(points) // 64)), ~np.uint64(0))
    for axis in np.unique(limit_axes):
        limit_idx = np.flatnonzero(limit_axes == axis)
        has_value = point_axes == axis
        bounded_boxes, box_starts = np.unique(box_idx[limit_idx], return_index=True)
        tightest_bounds = np.maximum.reduceat(
            low[limit_idx], box_starts
        ), np.minimum.reduceat(high[limit_idx], box_starts)
        bitsets[bounded_boxes] &= _range_bitsets(
            point_idx[has_value], values[has_value], *tightest_bounds, bitsets.shape[1]
        )

    counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
    matched_boxes = np.flatnonzero(counts)
    top_points = (
        points.select(["id", "value"])
        .take(_first_set_bits(bitsets[matched_boxes], k))
        .combine_chunks()
    )
    offsets = np.concatenate([[0], np.cumsum(np.minimum(counts[matched_boxes], k))])
    list_columns = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in top_points.columns
    ]
    group = pa.repeat(points["group"][0], len(matched_boxes))
    return pa.table(
        [boxes["box"].take(matched_boxes), group, counts[matched_boxes], *list_columns],
        schema=schema,
    )


def _flatten_struct_lists(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into the parent row indices followed by one array per struct field."""
    list_column = list_column.combine_chunks()
    return [
        column.to_numpy()
        for column in (
            list_column.value_parent_indices(),
            *list_column.flatten().flatten(),
        )
    ]


def _range_bitsets(
    point_idx: np.ndarray,
    values: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    word_count: int,
) -> np.ndarray:
    """Return, for each pair of bounds, a bitset of the points whose value is strictly between them."""
    order = np.argsort(values)
    point_idx = point_idx[order]
    values = values[order]
    ranks = np.concatenate(
        [np.searchsorted(values, low, "right"), np.searchsorted(values, high, "left")]
    )
    splits, split_idx = np.unique(ranks, return_inverse=True)
    prefix_bitsets = np.zeros((len(splits) + 1, word_count), np.uint64)
    next_split = np.searchsorted(splits, np.arange(len(point_idx)), "right")
    np.bitwise_or.at(
        prefix_bitsets,
        (next_split, point_idx // 64),
        np.uint64(1) << (point_idx % 64).astype(np.uint64),
    )
    np.bitwise_or.accumulate(prefix_bitsets, axis=0, out=prefix_bitsets)
    return (
        prefix_bitsets[split_idx[len(low) :]] & ~prefix_bitsets[split_idx[: len(low)]]
    )


def _first_set_bits(bitsets: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of up to the first ``k`` set bits of each row, concatenated in row order."""
    popcounts = np.bitwise_count(bitsets)
    prefix_counts = np.cumsum(popcounts, axis=1, dtype=np.int32) - popcounts
    row_idx, word_idx = np.nonzero((popcounts > 0) & (prefix_counts < k))
    bits = np.unpackbits(
        bitsets[row_idx, word_idx].view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    selected, bit_idx = np.nonzero(
        bits
        & (
            prefix_counts[row_idx, word_idx, None]
            + np.cumsum(bits, axis=1, dtype=np.int32)
            <= k
        )
    )
    return word_idx[selected] * 64 + bit_idx
