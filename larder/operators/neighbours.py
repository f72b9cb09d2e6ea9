"""Exact k-nearest-neighbour search for every row, in one or three dimensions.

Rows with identical coordinates are deduplicated into one point, which keeps only its k + 1 lowest ids,
since no other id can be selected as a neighbour. Neighbours are computed per point and joined back to
the rows, so a position shared by a third of all rows costs no more than any other.

Results have ``id``, ``place`` (1-based rank by distance, then id), ``other_id`` and ``distance``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    conv,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from larder.functions.numbers import (
    COMPARISON_DECIMALS,
    sum_columns,
    round_for_comparison,
)
from larder.operators.joins import skew_join, repartition_for_fanout
from larder.operators.ordering import number_rows
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

_CURVE_BITS = 20
# Number of points per window partition along the Z-order curve.
_STRETCH = 4096
# Tolerance so that floating-point error does not exclude a neighbour at exactly the search radius.
_RADIUS_SLACK = 1e-9
# Distances are rounded to the bucket width. Searching two extra buckets covers all ties at that precision.
_TIE_STEPS = 2


def nearest_on_line(df: DataFrame, key: str, k: int, max_distance: float) -> DataFrame:
    """Find the nearest neighbours by ``value`` within each key, also returning ``value`` and ``other_value``.

    Values are bucketed and the non-empty buckets ranked, so each point searches only a few buckets on either side.
    """
    position_cols = [key, "value"]
    df = materialize(df.select("id", *position_cols))
    points = materialize(
        _group_by_position(df, position_cols, k).withColumn(
            "step", rint(col("value") * 10**COMPARISON_DECIMALS)
        )
    )
    buckets = number_rows(points.select(key, "step").distinct(), [key, "step"], "rank")
    points = points.join(buckets, [key, "step"]).select(*position_cols, "rank", "ids")
    max_offset = k + _TIE_STEPS
    candidates = (
        repartition_for_fanout(points.drop("ids"), "rank")
        .withColumn(
            "other_rank",
            explode(sequence(col("rank") - max_offset, col("rank") + max_offset)),
        )
        .join(
            points.toDF(key, "other_value", "other_rank", "ids").hint("merge"),
            [key, "other_rank"],
        )
        .withColumn(
            "distance", round_for_comparison(F.abs(col("value") - col("other_value")))
        )
        .where(col("distance") <= max_distance)
    )
    return _assign_neighbours(df, candidates, position_cols, k, "other_value").drop(key)


def nearest_in_space(
    df: DataFrame, axes: Sequence[str], k: int, extent: float
) -> DataFrame:
    """Find the nearest neighbours by Euclidean distance over three axes with values between 0 and ``extent``.

    Adjacent points on a Z-order curve give each point a search radius guaranteed to contain k others.
    That radius is then searched on a grid with a matching cell width, so that few points are scanned
    in both dense and sparse regions.
    """
    df = materialize(df.select("id", *axes))
    points = _group_by_position(df, axes, k).withColumn("curve", _z_order(axes, extent))
    points = number_rows(points, ["curve", *axes], "rank").select("rank", *axes, "ids")
    other_points = points.toDF("other_rank", *(f"other_{axis}" for axis in axes), "ids")
    distance = sqrt(
        sum_columns(F.pow(col(axis) - col(f"other_{axis}"), 2) for axis in axes)
    )

    queries = materialize(
        _with_radius(points, axes, k).withColumn(
            "width", F.pow(2.0, ceil(log2("radius")))
        )
    )
    # Safe to collect: widths are powers of two between the tolerance and the extent, a few dozen at most.
    widths = [row.width for row in queries.select("width").distinct().collect()] or [
        extent
    ]

    width, radius = col("width"), col("radius")
    probes = repartition_for_fanout(queries, *axes)
    grid_index = repartition_for_fanout(other_points, "other_rank").withColumn(
        "width", explode(lit(widths))
    )
    for axis in axes:
        cell_range = sequence(
            floor((col(axis) - radius) / width), floor((col(axis) + radius) / width)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cell_range))
        grid_index = grid_index.withColumn(
            f"cell_{axis}", floor(col(f"other_{axis}") / width)
        )
    candidates = (
        skew_join(
            probes,
            grid_index.hint("merge"),
            ["width", *(f"cell_{axis}" for axis in axes)],
        )
        .withColumn("distance", distance)
        .where(col("distance") <= radius)
    )
    return _assign_neighbours(df, candidates, axes, k).drop(*axes)


def _group_by_position(
    df: DataFrame, position_cols: Sequence[str], k: int
) -> DataFrame:
    lowest_ids = top_per_group(df, position_cols, ["id"], k + 1)
    return lowest_ids.groupBy(*position_cols).agg(collect_list("id").alias("ids"))


def _with_radius(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Compute each point's search radius: the distance to the k-th nearest point in its Z-order window.

    Windows are partitioned into fixed-size chunks, with the remainder merged into the last chunk.
    """
    chunk = least(
        floor(col("rank") / _STRETCH), lit(max(points.count() // _STRETCH - 1, 0))
    )
    window = Window.partitionBy("stretch").orderBy("rank").rowsBetween(-3 * k, 3 * k)
    sq_dists = transform(
        "around",
        lambda other: sum_columns(F.pow(col(axis) - other[axis], 2) for axis in axes),
    )
    radius = sqrt(array_max(F.slice(sort_array(sq_dists), 1, k + 1))) + _RADIUS_SLACK
    return (
        points.withColumn("stretch", chunk)
        .withColumn("around", collect_list(struct(*axes)).over(window))
        .select(*axes, radius.alias("radius"))
    )


def _z_order(axes: Sequence[str], extent: float) -> Column:
    """Interleave the bits of three coordinates. Parsing binary digits as octal spaces them three bits apart."""
    cells = (floor(col(axis) / extent * (2**_CURVE_BITS - 1)) for axis in axes)
    return sum_columns(
        conv(F.bin(cell), 8, 10).cast("long") * 2**shift
        for shift, cell in enumerate(cells)
    )


def _assign_neighbours(
    df: DataFrame,
    candidates: DataFrame,
    position_cols: Sequence[str],
    k: int,
    *extra_cols: str,
) -> DataFrame:
    """Keep the k + 1 nearest candidates per point, then assign each row the k nearest, excluding itself."""
    candidates = candidates.select(
        *position_cols, "distance", explode("ids").alias("other_id"), *extra_cols
    )
    top_candidates = (
        top_per_group(candidates, position_cols, ["distance", "other_id"], k + 1)
        .groupBy(*position_cols)
        .agg(
            sort_array(collect_list(struct("distance", "other_id", *extra_cols))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda other: other["other_id"] != col("id")), 1, k
    )
    return (
        skew_join(df, top_candidates, position_cols)
        .select(
            "id", *position_cols, posexplode(neighbours).alias("index", "neighbour")
        )
        .select("id", *position_cols, (col("index") + 1).alias("place"), "neighbour.*")
    )
