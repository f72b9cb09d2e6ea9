"""Range queries over many numeric ranges that avoid a full range join with the points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    stack,
    when,
)

from larder.operators.joins import skew_join, repartition_for_fanout
from larder.operators.ordering import running_sum, sliced_window
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

# Tie-break order for events with the same value, which makes both range bounds inclusive.
_LOW_END, _POINT, _HIGH_END = -1, 0, 1


def bottom_k_in_ranges(
    points: DataFrame, ranges: DataFrame, key: str, k: int
) -> DataFrame:
    """Add a sorted ``items`` array with the ``k`` smallest ``item`` structs in each inclusive range.

    A range contains the points with the same key whose ``value`` is between ``low`` and ``high``. None of
    these columns may be null. Ranges that contain no points are dropped.

    The range endpoints split the value axis into slots. Slots are merged into aligned blocks of size 1, 2, 4, ...
    and each block keeps its ``k`` smallest items, as in a segment tree. Any range is the union of at most two
    blocks of each size, so it reads a logarithmic number of rows even if it contains every point.
    """
    range_columns = ranges.columns
    item_fields = points.schema["item"].dataType.names
    order_by = [f"item.{field}" for field in item_fields]
    points, ranges = _assign_slots(points, ranges, key)
    ranges = materialize(ranges)
    max_width = ranges.agg(F.max(col("end_slot") - col("first_slot"))).first()[0] or 1
    block_sizes = explode(
        lit([2**level for level in range(max_width.bit_length())])
    ).alias("size")

    slot_items = repartition_for_fanout(
        top_per_group(points.select("slot", "item"), ["slot"], order_by, k), "slot"
    )
    blocks = slot_items.select("slot", "item", block_sizes).withColumn(
        "block", expr("slot div size")
    )
    block_items = top_per_group(blocks, ["size", "block"], order_by, k).select(
        "size", "block", "item"
    )
    range_blocks = (
        repartition_for_fanout(ranges, *range_columns)
        .select("*", block_sizes)
        .withColumn("block", explode(_covering_blocks()))
    )
    candidates = skew_join(
        range_blocks.dropna(subset="block"),
        block_items.hint("merge"),
        ["size", "block"],
    )
    smallest_items = F.slice(sort_array(collect_list("item")), 1, k)
    return candidates.groupBy(*range_columns).agg(smallest_items.alias("items"))


def _assign_slots(
    points: DataFrame, ranges: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign slot numbers so that a point is in a range if and only if ``first_slot <= slot < end_slot``."""
    endpoints = stack(lit(2), col("low"), lit(_LOW_END), col("high"), lit(_HIGH_END))
    events = (
        points.select(key, "value", lit(_POINT).alias("kind"))
        .unionByName(ranges.select(key, endpoints.alias("value", "kind")))
        .distinct()
        .withColumn("cuts", (col("kind") != _POINT).cast("int"))
    )
    events = materialize(
        sliced_window(events, [], [key, "value", "kind"], slot=running_sum("cuts"))
    )

    def with_slot(
        df: DataFrame, kind: int, value_column: str, slot_column: str
    ) -> DataFrame:
        slots = (
            events.where(col("kind") == kind)
            .select(key, "value", "slot")
            .toDF(key, value_column, slot_column)
        )
        return skew_join(df, slots, [key, value_column])

    ranges = with_slot(
        with_slot(ranges, _LOW_END, "low", "first_slot"), _HIGH_END, "high", "end_slot"
    )
    return with_slot(points, _POINT, "value", "slot"), ranges.where(
        col("first_slot") < col("end_slot")
    )


def _covering_blocks() -> Column:
    """Return the blocks of a given size that are contained in the range but whose parent block is not."""
    first_block = expr("(first_slot + size - 1) div size")
    end_block = expr("end_slot div size")
    return when(
        first_block < end_block,
        array(
            when(first_block % 2 == 1, first_block),
            when(end_block % 2 == 1, end_block - 1),
        ),
    )
