"""Connected components, by alternating large-star and small-star steps.

Follows Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014. The edge count never grows, and a path converges in a number of iterations logarithmic in
its length. Each task also runs union-find on its local edges, which eliminates most of those iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from larder.operators.joins import skew_join
from larder.operators.union_find import shorten_links
from larder.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``; the minimum node itself is omitted.

    ``edges`` must have two non-null bigint columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges = _orient_edges(edges)
    checkpointer = IterationCheckpointer()
    while True:
        edges = checkpointer.advance(
            edges.mapInArrow(shorten_links, "node bigint, parent bigint")
        )
        if _has_converged(edges):
            return edges.distinct().toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher ``node`` to the lower ``parent``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return oriented.where(col("node") != col("parent")).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = skew_join(
        edges, _min_parents(edges).toDF("parent", "lowest"), ["parent"], "left"
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return _orient_edges(
        skew_join(edges, _min_parents(edges), ["node"]).select(
            child.alias("moved"), "lowest"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    assignments = edges.unionByName(edges.select(col("parent").alias("node"), "parent"))
    return (
        assignments.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .where("torn")
        .isEmpty()
    )
