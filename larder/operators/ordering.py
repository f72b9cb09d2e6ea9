"""Window functions over groups that are too large for one task.

A standard window processes each group in a single task, or the whole table if it is unpartitioned. Here
the rows are range-partitioned into evenly sized slices regardless of group boundaries, then materialized
so that later passes and task retries see the same slices. Windows run within each slice, and only one
summary value per slice is exchanged between them.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from larder.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedFunction(NamedTuple):
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "id"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The ``order_by`` ordering should have no ties."""
    sliced = _sorted_slices(rows, order_by)
    # Safe to collect: one row per shuffle partition.
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_POSITION), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE] + 1 if slice_stats else 1)
    next_number = 1
    for slice_id, first_position, row_count in slice_stats:
        offsets[slice_id] = next_number - first_position
        next_number += row_count
    row_number = col(_POSITION) + get(lit(offsets), col(_SLICE))
    return sliced.withColumn(output_col, row_number).drop(_SLICE, _POSITION)


def sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_slices: int | None = None,
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per function, equivalent to a window over ``PARTITION BY keys ORDER BY order_by``.

    ``num_slices`` sets the number of partitions. If omitted, the session configuration determines it.
    """
    sliced = _sorted_slices(rows, [*keys, *order_by], num_slices)
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = {name: f"_carried_{name}" for name in functions}
    carry_keys = {key: f"_carried_to_{key}" for key in (_SLICE, *keys)}
    carry_values = (
        sliced.groupBy(_SLICE, *keys)
        .agg(
            *(
                function.slice_summary.alias(name)
                for name, function in functions.items()
            )
        )
        .select(
            *(col(key).alias(alias) for key, alias in carry_keys.items()),
            *(
                function.from_other_slices(col(name), cross_slice_window).alias(
                    carry_cols[name]
                )
                for name, function in functions.items()
            ),
        )
        .where(" OR ".join(f"{column} IS NOT NULL" for column in carry_cols.values()))
    )
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in carry_keys.items()
    ]
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(_POSITION)
    results = {
        name: function.combine(
            function.within_slice(slice_window), col(carry_cols[name])
        )
        for name, function in functions.items()
    }
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    joined = sliced.join(broadcast(carry_values), join_condition, "left")
    if num_slices:
        joined = joined.repartition(num_slices, _SLICE, *keys)
    return joined.select(
        *rows.columns, *(result.alias(name) for name, result in results.items())
    )


def running_sum(column: str) -> SlicedFunction:
    """Compute the cumulative sum of a non-null column, up to and including the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.sum(column).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        slice_summary=F.sum(column),
        from_other_slices=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def group_sum(column: str) -> SlicedFunction:
    """Sum a column over the current row's entire group."""

    def sum_across_slices(total: Column, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(*_FULL_FRAME)
        return when(count("*").over(full_window) > 1, F.sum(total).over(full_window))

    return SlicedFunction(
        within_slice=lambda window: F.sum(column).over(
            window.rowsBetween(*_FULL_FRAME)
        ),
        slice_summary=F.sum(column),
        from_other_slices=sum_across_slices,
        combine=lambda local, carry: coalesce(carry, local),
    )


def last_non_null(column: str) -> SlicedFunction:
    """Forward-fill a column with its last non-null value, up to and including the current row."""
    return SlicedFunction(
        within_slice=lambda window: F.last(column, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        slice_summary=max_by(column, when(col(column).isNotNull(), col(_POSITION))),
        from_other_slices=lambda last, window: F.last(last, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=coalesce,
    )


def next_value(column: str) -> SlicedFunction:
    """Get the value from the group's next row (``lead``). The column may be null only in a group's first row."""
    return SlicedFunction(
        within_slice=lambda window: lead(column).over(window),
        slice_summary=min_by(column, _POSITION),
        from_other_slices=lambda first, window: lead(first).over(window),
        combine=coalesce,
    )


def _sorted_slices(
    rows: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    index_cols = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    partitioned = (
        rows.repartitionByRange(num_slices, *order_by)
        if num_slices
        else rows.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(index_cols)
    )
