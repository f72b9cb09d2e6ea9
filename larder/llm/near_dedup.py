"""Clusters near-duplicate documents with ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts that share a band are candidates, and are connected by an edge if their
exact probability Jaccard similarity meets the threshold. Each connected component is a duplicate class.

A large cluster of near duplicates has too many candidate pairs to verify, but only needs enough edges to stay
connected. Each text is therefore first compared only with the most central text it shares a band with. All
candidate pairs still in different components are then compared as well, so no connection is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from larder.llm.batches import with_arrow_columns, lengths_to_offsets, to_valid_utf8
from larder.llm.probminhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    compute_similarity_upper_bounds,
    build_weighted_shingles,
)
from larder.llm.rows import (
    freeing_shuffles,
    select_documents,
    checkpoint_rows,
    text_digest,
)
from larder.llm.tiles import drop_singleton_buckets, map_tiles
from larder.operators.components import connected_components
from larder.operators.joins import skew_join
from larder.sources.scratch import IterationCheckpointer

# Tolerances for rounding error in the float32 upper bounds and the exact similarity sums.
_UPPER_BOUND_TOLERANCE = 1e-3
_EXACT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_width) ** bands. With the defaults, this
    false negative rate is 3 in a million at the threshold, and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    block_rows: int = 512

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        shingles = build_weighted_shingles(texts, self.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingles, self.bands * self.band_width), self.bands
        )
        has_words = np.diff(shingles.bounds) > 0
        return {
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(has_words * self.bands), band_keys[has_words].ravel()
            )
        }

    def verify(self, tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        shingles = build_weighted_shingles(tiles["text"], self.shingle_words)
        is_probe, is_member, component_ids = (
            tiles[name].to_numpy(zero_copy_only=False, writable=True)
            for name in ("is_probe", "is_member", "component")
        )
        edges = [
            edge
            for tile in (slice(*bounds) for bounds in pairwise(offsets))
            for edge in self._links(
                shingles,
                tile,
                np.flatnonzero(is_probe[tile]),
                np.flatnonzero(is_member[tile]),
                component_ids[tile],
            )
        ]
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    def _links(
        self,
        shingles: Shingles,
        tile: slice,
        probes: np.ndarray,
        members: np.ndarray,
        component_ids: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the similar pairs in a tile, as edges between their components."""
        may_match = (
            compute_similarity_upper_bounds(shingles, tile, probes, members)
            >= self.threshold - _UPPER_BOUND_TOLERANCE
        )
        for probe, is_candidate in zip(probes, may_match, strict=True):
            for member in members[
                is_candidate & (component_ids[members] != component_ids[probe])
            ]:
                src = component_ids[probe]
                dst = component_ids[member]
                if src == dst:
                    continue
                similarity = probability_jaccard(
                    shingles, tile.start + probe, tile.start + member
                )
                if similarity >= self.threshold - _EXACT_TOLERANCE:
                    component_ids[component_ids == src] = dst
                    yield src, dst


def find_near_duplicates(
    docs: DataFrame, rule: NearDedupRule = NearDedupRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` (row count), ``kept`` and ``text_digest``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A text with no words is
    grouped only with its exact duplicates. The class id is the minimum ``doc_id`` in the class, or null if all its
    ids are null. Exactly one row per class is kept, and it has that id.
    """
    sketches = checkpoint_rows(
        with_arrow_columns(
            docs.select("doc_id", "text"),
            rule.sketch,
            "buckets array<bigint>",
            to_valid_utf8(),
        ).select(
            "doc_id",
            text_digest().alias("text_digest"),
            zeroifnull(octet_length("text")).alias("bytes"),
            "buckets",
            monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", "text_digest", "row"
    )
    distinct_texts = checkpoint_rows(
        sketches.groupBy("text_digest", "bytes", "buckets")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("node", col("first.row"))
    )
    components = _find_duplicate_components(docs, distinct_texts, rule)

    labelled = _with_component(
        distinct_texts.select("node", "text_digest", "first", "copies"), components
    )
    classes = labelled.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    class_by_digest = skew_join(
        labelled.select("text_digest", "component"), classes, ["component"]
    )
    return skew_join(sketches, class_by_digest, ["text_digest"]).select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_digest",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupRule = NearDedupRule()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return select_documents(docs, find_near_duplicates(docs, rule).where("kept"))


def _find_duplicate_components(
    docs: DataFrame, distinct_texts: DataFrame, rule: NearDedupRule
) -> DataFrame:
    entries = checkpoint_rows(
        drop_singleton_buckets(
            distinct_texts.select(explode("buckets").alias("bucket"), "node", "bytes")
        )
    )
    candidate_keys = distinct_texts.join(entries, "node", "left_semi").select(
        "node", "first.doc_id", "text_digest"
    )
    texts = checkpoint_rows(
        select_documents(docs.select("doc_id", "text"), candidate_keys, "node").select(
            "node", to_valid_utf8().alias("text")
        )
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return checkpoint_rows(
            map_tiles(
                candidates,
                texts,
                rule.verify,
                "one bigint, other bigint",
                rule.block_rows,
            )
        )

    initial_components = _resolve_roots(verify_candidates(_pair_with_centres(entries)))
    # These edges connect whole components, so there are few of them.
    merged_components = connected_components(
        verify_candidates(_pair_across_components(entries, initial_components))
    )
    return checkpoint_rows(
        _follow_pointers(initial_components, merged_components)
        .select("node", "component")
        .union(merged_components)
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Find roots by pointer jumping, halving paths each iteration. Each node has one edge, to a more central node."""
    checkpointer = IterationCheckpointer()
    while True:
        pointers = edges.toDF("node", "component")
        with freeing_shuffles(edges.sparkSession):
            updated = checkpointer.advance(_follow_pointers(pointers, pointers))
        edges = updated.select("node", "component")
        if updated.where("further IS NOT NULL").isEmpty():
            return edges


def _follow_pointers(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    joined = skew_join(
        pointers, parents.toDF("component", "further"), ["component"], "left"
    )
    return joined.withColumn("component", coalesce("further", "component"))


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each text, as a probe, with its most central candidate: the one with the most band collisions."""
    collision_counts = entries.groupBy("bucket").agg((count("*") - 1).alias("others"))
    grouped_by_node = skew_join(entries, collision_counts, ["bucket"]).groupBy(
        "node", "bytes"
    )
    centrality = grouped_by_node.agg(
        F.sum("others").alias("reach"), collect_list("bucket").alias("buckets")
    )
    bucket_centres = (
        centrality.select(
            explode("buckets").alias("bucket"),
            struct("reach", "node", "bytes").alias("centre"),
        )
        .groupBy("bucket")
        .agg(F.max("centre").alias("centre"))
    )
    node_centres = (
        skew_join(entries, bucket_centres, ["bucket"])
        .groupBy("node", "bytes")
        .agg(F.max("centre").alias("centre"))
    )
    pair = array(struct("node", "bytes"), struct("centre.node", "centre.bytes"))
    endpoints = node_centres.where("node != centre.node").select(
        col("centre.node").alias("bucket"), inline(pair)
    )
    is_centre = col("node") == col("bucket")
    return endpoints.distinct().withColumns(
        {"is_probe": ~is_centre, "is_member": is_centre, "component": col("node")}
    )


def _pair_across_components(entries: DataFrame, components: DataFrame) -> DataFrame:
    """In multi-component buckets, mark texts outside the largest component as probes against the full bucket."""
    labelled = _with_component(entries, components)
    multi_component_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("texts"))
        .groupBy("bucket")
        .agg(
            F.max(struct("texts", "component"))["component"].alias("largest"),
            count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    role_cols = {"is_probe": col("component") != col("largest"), "is_member": lit(True)}
    return (
        skew_join(labelled, multi_component_buckets, ["bucket"])
        .withColumns(role_cols)
        .drop("largest", "parts")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
