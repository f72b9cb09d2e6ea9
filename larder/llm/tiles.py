"""Compares texts within each bucket without materializing a row per pair or limiting a bucket to one task.

A bucket's *probes* are compared with its *members*. Both sides are hash-partitioned into blocks of bounded size,
and each pair of blocks forms a *tile* that any task can process. A small bucket is a single tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from larder.llm.batches import SLICE_BYTES, slice_by_weight
from larder.llm.rows import checkpoint_rows
from larder.operators.joins import skew_join, repartition_for_fanout

TileFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop nearly all single-row buckets in one shuffle. Rows that share a ``bucket`` are always kept.

    Range partitioning on all columns spreads a large bucket over many tasks. Rows at a batch boundary are kept
    because the adjacent batch may contain the same bucket.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            same_as_previous = np.concatenate(
                [[True], buckets[1:] == buckets[:-1], [True]]
            )
            yield batch.filter(same_as_previous[:-1] | same_as_previous[1:])

    other_cols = entries.drop("bucket").columns
    sorted_entries = entries.repartitionByRange(
        "bucket", *other_cols
    ).sortWithinPartitions("bucket")
    return sorted_entries.mapInArrow(drop_singletons, entries.schema)


def map_tiles(
    entries: DataFrame,
    texts: DataFrame,
    compare: TileFunction,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every probe-member pair in each bucket exactly once.

    ``entries`` has ``bucket``, ``node``, ``bytes`` (text size), ``is_probe`` and ``is_member``; ``texts`` has one
    row per ``node`` with its ``text``. ``compare`` receives the joined rows of a few complete tiles, and the row
    offsets of those tiles. A block has about ``block_rows`` rows, or fewer if the texts are long.
    """
    entries = checkpoint_rows(entries)
    block_fraction = least(
        greatest(col("bytes") / SLICE_BYTES, lit(1 / block_rows)), lit(1.0)
    )

    def n_blocks(role_col: str) -> Column:
        # Decimal sums are order-independent, so a retried task computes the same grid shape.
        return ceil(
            F.sum(when(col(role_col), block_fraction.cast("decimal(8,7)")))
        ).cast("bigint")

    grids = entries.groupBy("bucket").agg(
        n_blocks("is_probe").alias("height"), n_blocks("is_member").alias("width")
    )
    height = col("height")
    width = col("width")
    zero = lit(0).cast("bigint")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    probe_tiles = when(col("is_probe"), sequence(row * width, row * width + width - 1))
    member_tiles = when(col("is_member"), sequence(column, height * width - 1, width))
    tiles = array_union(
        *(coalesce(ids, array_repeat(zero, 0)) for ids in (probe_tiles, member_tiles))
    )
    roles = {
        "is_probe": col("is_probe") & (expr("tile DIV width") == row),
        "is_member": col("is_member") & (col("tile") % width == column),
    }
    tiled = (
        skew_join(entries, grids.dropna(), ["bucket"])
        .withColumn("tile", explode(tiles))
        .withColumns(roles)
    )
    joined = skew_join(tiled.drop("height", "width", "bytes"), texts, ["node"])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
            )
            for part in slice_by_weight(tile_bytes, SLICE_BYTES):
                start = offsets[part.start]
                stop = offsets[part.stop]
                yield compare(
                    batch[start:stop], offsets[part.start : part.stop + 1] - start
                )

    return (
        repartition_for_fanout(joined, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(compare_tiles, schema)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, yielding each batch with its tile offsets."""
    pending = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([pending, batch]) if pending else batch
        buckets = batch["bucket"].to_numpy()
        tiles = batch["tile"].to_numpy()
        starts = np.flatnonzero(
            np.concatenate(
                [[True], (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])]
            )
        )
        pending = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    if pending:
        yield pending, np.array([0, len(pending)])
