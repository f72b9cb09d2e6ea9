"""Batched range queries: count the points in each box and find the top k on the box's first axis.

A *layout* is a copy of the points, sorted for one set of axes and split into equal-sized tiles. Multi-axis layouts
are Z-ordered by rank, so that each tile is compact on every axis (Qi, Tao, Chang and Zhang, 2018). Each tile, and
each run of tiles, has a summary: its bounding box, point count and top-k points. A query uses the summaries that its
box fully contains and scans only the boundary tiles: two for one axis, and about the square root of the tile count
for two axes.

A set of axes gets its own layout once at least ``tile_size`` boxes use it. For fewer boxes, scanning every
overlapping tile in the layout of their first axis is cheaper than building another copy.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    get,
    getbit,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators.joins import skew_join, repartition_for_fanout
from larder.operators.ordering import group_sum, number_rows, running_sum, sliced_window
from larder.operators.ranking import top_per_group
from larder.operators.tile_scan import scan_tile
from larder.sources.scratch import materialize

_TILE = ("layout", "group", "tile")
_TILE_RESULT = (
    "box bigint, group bigint, count bigint, id array<bigint>, value array<double>"
)
_RANK_BITS = 20


def search_boxes(
    coordinates: DataFrame,
    boxes: DataFrame,
    k: int,
    tile_size: int = 16_384,
    fan_out: int = 32,
) -> DataFrame:
    """Return the top ``k`` points (``place``, ``id``, ``value``) and total ``count`` per ``box`` and ``group``.

    ``coordinates`` has a point's ``id``, its ``group``, and its ``value`` on a bigint ``axis``; a point may lack axes.
    ``boxes`` has a unique ``box`` and its ``limits``, a non-empty array of ``axis``, ``low`` and ``high``.
    Limits are exclusive, and ties are broken by lowest id. Each UDF call receives at most ``tile_size``
    points and about as many boxes.
    """
    boxes = materialize(_with_layouts(boxes.select("box", "limits"), tile_size))
    max_axes = boxes.agg(F.max(size("layout"))).first()[0] or 1
    tiles = _build_tiles(
        coordinates, boxes.select("layout").distinct(), max_axes, tile_size
    )
    summaries, probes = _traverse_levels(
        boxes, _build_summary_levels(tiles, max_axes, k, fan_out), fan_out
    )
    partial_results = materialize(
        reduce(DataFrame.unionByName, summaries, _scan(tiles, probes, k, tile_size))
    )
    candidates = partial_results.select(
        "box", "group", inline(arrays_zip("id", "value"))
    )
    counts = partial_results.groupBy("box", "group").agg(F.sum("count").alias("count"))
    return top_per_group(candidates, ["box", "group"], [desc("value"), "id"], k).join(
        counts, ["box", "group"]
    )


def _with_layouts(boxes: DataFrame, tile_size: int) -> DataFrame:
    """Assign each box a ``layout``, identified by an array of axes that starts with the box's first axis."""
    first_axis = F.slice("limits.axis", 1, 1)
    with_axes = boxes.withColumn(
        "axes", concat(first_axis, sort_array(array_except("limits.axis", first_axis)))
    )
    with_counts = skew_join(with_axes, with_axes.groupBy("axes").count(), ["axes"])
    layout = when(col("count") < tile_size, first_axis).otherwise(col("axes"))
    return with_counts.select("box", "limits", layout.alias("layout"))


def _build_tiles(
    coordinates: DataFrame, layouts: DataFrame, max_axes: int, tile_size: int
) -> DataFrame:
    """Assign each point, with all its ``coordinates``, to a tile in every layout for which it has all axes."""
    scaled_rank = lit(0)
    if max_axes > 1:
        counts = {"through": running_sum("one"), "total": group_sum("one")}
        coordinates = sliced_window(
            coordinates.withColumn("one", lit(1)), ["axis"], ["value", "id"], **counts
        )
        scaled_rank = floor((col("through") - 1) / col("total") * 2**_RANK_BITS)
    points = coordinates.groupBy("id", "group").agg(
        collect_list(struct("axis", "value", scaled_rank.alias("share"))).alias(
            "coordinates"
        )
    )
    by_axis = map_from_arrays("coordinates.axis", "coordinates")
    layout_points = (
        skew_join(
            points.select("*", inline("coordinates")),
            layouts.withColumn("axis", col("layout")[0]),
            ["axis"],
        )
        .where(size(array_except("layout", "coordinates.axis")) == 0)
        .withColumn("position", transform("layout", lambda axis: by_axis[axis]))
    )
    bits = transform(
        sequence(lit(_RANK_BITS - 1), lit(0)),
        lambda bit: transform(
            "position.share", lambda axis_rank: getbit(axis_rank, bit)
        ),
    )
    with_z_order = layout_points.withColumn(
        "curve", when(size("layout") > 1, flatten(bits))
    )
    ranked = number_rows(
        with_z_order, ["layout", "group", "curve", desc("value"), "id"], "rank"
    )
    return ranked.withColumn("tile", floor(col("rank") / tile_size))


def _build_summary_levels(
    tiles: DataFrame, max_axes: int, k: int, fan_out: int
) -> list[DataFrame]:
    """Build the levels of the summary tree, coarsest first. Each ``tile`` covers ``fan_out`` child tiles."""

    def merge_summaries(children: DataFrame) -> DataFrame:
        return materialize(
            children.groupBy(*_TILE).agg(
                array(*(F.min(get("lowest", axis)) for axis in range(max_axes))).alias(
                    "lowest"
                ),
                array(*(F.max(get("highest", axis)) for axis in range(max_axes))).alias(
                    "highest"
                ),
                F.sum("count").alias("count"),
                F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best"),
            )
        )

    singleton = array(struct((-col("value")).alias("depth"), "id"))
    point = col("position.value")
    levels = [
        merge_summaries(
            tiles.withColumns(
                {"lowest": point, "highest": point, "count": lit(1), "best": singleton}
            )
        )
    ]
    last_tile = levels[0].agg(F.max("tile")).first()[0] or 0
    while last_tile := last_tile // fan_out:
        levels.append(
            merge_summaries(levels[-1].withColumn("tile", expr(f"tile DIV {fan_out}")))
        )
    return levels[::-1]


def _traverse_levels(
    boxes: DataFrame, levels: list[DataFrame], fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each box's fully contained summaries at every level, and the boundary tiles left to scan."""

    def get_bound(column: str, limit: Column) -> Column:
        """Return the tile's bound on the limit's axis, or null if the layout lacks that axis."""
        return get(column, array_position("layout", limit.axis).cast("int") - 1)

    def is_disjoint(limit: Column) -> Column:
        return (
            (limit.low >= get_bound("highest", limit))
            | (limit.high <= get_bound("lowest", limit))
        ).eqNullSafe(True)

    def contains_tile(limit: Column) -> Column:
        return (
            (limit.low < get_bound("lowest", limit))
            & (limit.high > get_bound("highest", limit))
        ).eqNullSafe(True)

    summaries = []
    probes = repartition_for_fanout(boxes, "box")
    for depth, level in enumerate(levels):
        join_keys = ["layout", "group", "parent"] if depth else ["layout"]
        tiles = level.withColumn("parent", expr(f"tile DIV {fan_out}"))
        overlaps = skew_join(
            probes.withColumnRenamed("tile", "parent"), tiles, join_keys
        ).where(~exists("limits", is_disjoint))
        overlaps = materialize(
            overlaps.withColumn("is_inside", forall("limits", contains_tile)).drop(
                "lowest", "highest"
            )
        )
        values = transform("best.depth", lambda negated: -negated).alias("value")
        summaries.append(
            overlaps.where("is_inside").select(
                "box", "group", "count", "best.id", values
            )
        )
        probes = overlaps.where("NOT is_inside").select(*_TILE, "box", "limits")
    return summaries, probes


def _scan(tiles: DataFrame, probes: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Scan the boundary tiles, salting the boxes into buckets and replicating each tile once per bucket."""
    schema = to_arrow_schema(StructType.fromDDL(_TILE_RESULT))

    def scan_bucket(points: pa.Table, boxes: pa.Table) -> pa.Table:
        return scan_tile(points, boxes, k, schema)

    bucket_counts = probes.groupBy(*_TILE).agg(
        ceil(count("*") / tile_size).alias("lots")
    )
    all_salts = explode(sequence(lit(0), col("lots") - 1))
    box_salt = pmod(xxhash64("box"), col("lots"))
    sides = (
        skew_join(tiles, bucket_counts, _TILE).select(
            *_TILE, all_salts.alias("lot"), "id", "value", "coordinates"
        ),
        skew_join(probes, bucket_counts, _TILE).select(
            *_TILE, box_salt.alias("lot"), "box", "limits"
        ),
    )
    tile_groups, probe_groups = (
        repartition_for_fanout(side, *_TILE, "lot").groupBy(*_TILE, "lot")
        for side in sides
    )
    return tile_groups.cogroup(probe_groups).applyInArrow(scan_bucket, _TILE_RESULT)
