"""Deduplicates lines across the corpus, removing exact and near duplicates of earlier lines.

The edit-distance join follows Li, Deng, Wang and Feng, "Pass-Join", 2011. A line that allows k edits is indexed by
k + 1 disjoint segments. At least one segment survives the edits with only a small shift, so a similar line can find
it by probing with a few of its own substrings. Lines of similar length use the same segment positions, measured
alternately from the start and the end, so one set of probes covers all those lengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from larder.llm.banded_distance import is_within_edit_distance
from larder.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    to_valid_utf8,
)
from larder.llm.rows import checkpoint_rows
from larder.llm.tiles import drop_singleton_buckets, map_tiles
from larder.llm.words import mix64
from larder.operators.joins import measured, skew_join
from larder.operators.ordering import number_rows

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_PAIRS_PER_BATCH = 1 << 20
_DOCUMENT_COL = "_line_document"
_REMOVED_COL = "_line_removed"


@dataclass(frozen=True)
class LineDedupRule:
    """Edit-distance thresholds for treating a line as a duplicate of an earlier one.

    The earlier line's length is rounded down to a *band*: 32, 48, 64, 96, 128 and so on. A band allows as many edits
    as keep each segment at least ``segment_chars`` long, up to ``max_edits``. The defaults allow none below 32 code
    points, one from 32, two from 48 and three from 64, so short lines are only deduplicated on an exact match.
    """

    max_edits: int = 3
    segment_chars: int = 16
    block_rows: int = 2048

    def edits(self, band: Column) -> Column:
        return greatest(
            least(floor(band / self.segment_chars) - 1, lit(self.max_edits)), lit(0)
        ).cast("int")

    def entries(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the ``bucket`` of each probe substring of ``text``, with ``is_segment`` marking indexed segments."""
        length = col("length")
        band = col("band")
        edits = col("edits")
        width = col("width")
        nearby_bands = [
            _round_to_length_band(length + delta)
            for delta in range(-self.max_edits, self.max_edits + 1)
        ]
        is_own_band = band == _round_to_length_band(length)
        banded = (
            lines.select(*passthrough_cols, "text", F.length("text").alias("length"))
            .withColumn("band", explode(array_distinct(array(*nearby_bands))))
            .withColumn("edits", self.edits(band))
            .where(is_own_band | (edits > 0))
            .withColumn(
                "width",
                when(edits > 0, expr("band DIV (edits + 1)"))
                .otherwise(length)
                .cast("int"),
            )
        )
        probes = [
            struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
            for segment in range(self.max_edits + 1)
            for shift in range(-(segment // 2), segment // 2 + 1)
        ]
        segment, shift = col("segment"), col("shift")
        edge_offset = shiftright(segment, 1) * width + shift
        start = when(segment % 2 == 0, edge_offset).otherwise(
            length - edge_offset - width
        )
        bucket = xxhash64(band, segment, substr("text", start + 1, width))
        return (
            banded.select("*", inline(array(*probes)))
            .where(segment <= edits)
            .select(
                bucket.alias("bucket"),
                (is_own_band & (shift == 0)).alias("is_segment"),
                *passthrough_cols
            )
        )

    def verify(self, tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        """Return the probes within the allowed edit distance of an earlier member of their tile."""
        node_ids = tiles["node"].to_numpy()
        edits = tiles["edits"].to_numpy()
        texts = tiles["text"].to_pylist()
        lengths = pc.utf8_length(tiles["text"]).to_numpy()
        parities = _compute_bigram_parities(texts, lengths)
        probes, members = (
            np.flatnonzero(tiles[flag_col].to_numpy(False))
            for flag_col in ("is_probe", "is_member")
        )
        tile_idx = np.searchsorted(offsets, probes, "right") - 1
        member_offsets = np.searchsorted(members, offsets)
        first_member = member_offsets[tile_idx]
        n_members = np.diff(member_offsets)[tile_idx]
        duplicates = set()
        for chunk in slice_by_weight(n_members, _PAIRS_PER_BATCH):
            probe_idx = np.repeat(probes[chunk], n_members[chunk])
            member_idx = members[concat_ranges(first_member[chunk], n_members[chunk])]
            is_candidate = (
                np.bitwise_count(parities[probe_idx] ^ parities[member_idx])
                <= 4 * edits[member_idx]
            )
            probe_idx = probe_idx[is_candidate]
            member_idx = member_idx[is_candidate]
            is_candidate = (node_ids[member_idx] < node_ids[probe_idx]) & (
                abs(lengths[probe_idx] - lengths[member_idx]) <= edits[member_idx]
            )
            for probe, member in zip(
                probe_idx[is_candidate].tolist(),
                member_idx[is_candidate].tolist(),
                strict=True,
            ):
                if node_ids[probe] not in duplicates and is_within_edit_distance(
                    texts[probe], texts[member], int(edits[member])
                ):
                    duplicates.add(node_ids[probe])
        return pa.record_batch({"node": pa.array(duplicates, pa.int64())})


def remove_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``n_exact`` and ``n_near``.

    Lines are split on line feeds and ordered by ``doc_id``, nulls first, then by position. A line is an *exact*
    duplicate if it equals an earlier line, and otherwise a *near* duplicate if an earlier line is within the rule's
    edit distance, even if that line is itself removed. Blank lines are kept. A null text stays null and has no lines.

    Rows with the same id and text are treated as one document and get the same result. Different texts with the
    same id are ordered by hash.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("variant")).alias(_DOCUMENT_COL)
    candidates = checkpoint_rows(
        _find_candidate_lines(docs.select(doc_key, "text"), rule)
    )
    position = struct(_DOCUMENT_COL, "line")
    first_occurrences = number_rows(
        checkpoint_rows(candidates.groupBy("text").agg(F.min(position).alias("first"))),
        ["first"],
        "node",
    )

    near_duplicates = _find_near_duplicate_lines(first_occurrences, rule).withColumn(
        "is_near", lit(True)
    )
    line, is_near = col("line"), col("is_near")
    flagged = first_occurrences.join(near_duplicates, "node", "left").select(
        "first.*", is_near.isNotNull().alias("is_near")
    )
    line_numbers = struct(
        collect_set(line).alias("all"), collect_set(when(is_near, line)).alias("near")
    )
    removed_by_doc = (
        candidates.select(_DOCUMENT_COL, "line")
        .join(flagged, [_DOCUMENT_COL, "line"], "left")
        .where(is_near.isNull() | is_near)
        .groupBy(_DOCUMENT_COL)
        .agg(line_numbers.alias(_REMOVED_COL))
    )

    lines = col("_lines")
    removed = col(_REMOVED_COL)
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed["all"]
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda idx: get(lines, idx)), "\n"
    )
    n_lines, n_removed, n_near = (
        zeroifnull(array_size(x)).cast("bigint")
        for x in (lines, removed["all"], removed["near"])
    )
    output_cols = {
        "text": when(removed.isNull(), col("text")).otherwise(deduplicated_text),
        "n_lines": n_lines,
        "n_exact": n_removed - n_near,
        "n_near": n_near,
    }
    joined = skew_join(
        docs.withColumn(_DOCUMENT_COL, doc_key),
        measured(removed_by_doc),
        [_DOCUMENT_COL],
        "left",
    )
    return (
        joined.withColumn("_lines", split("text", "\n"))
        .withColumns(output_cols)
        .drop(_DOCUMENT_COL, _REMOVED_COL, "_lines")
    )


def _find_candidate_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return lines that share a bucket, plus a few false positives. Only hashes are shuffled to find them."""
    tagged = docs.withColumn("tag", xxhash64(_DOCUMENT_COL))
    lines = tagged.select(
        "tag", posexplode(split(to_valid_utf8(), "\n")).alias("line", "text")
    )
    entries = checkpoint_rows(
        rule.entries(lines.where(col("text").rlike(_NOT_BLANK)), "tag", "line").drop(
            "is_segment"
        )
    )
    candidate_indices = checkpoint_rows(
        drop_singleton_buckets(entries)
        .groupBy("tag")
        .agg(collect_set("line").alias("wanted"))
    )
    candidate_docs = skew_join(tagged, measured(candidate_indices), ["tag"]).withColumn(
        "lines", split(to_valid_utf8(), "\n")
    )
    candidate_lines = transform(
        "wanted",
        lambda line: struct(line.alias("line"), get("lines", line).alias("text")),
    )
    return candidate_docs.select(_DOCUMENT_COL, inline_outer(candidate_lines))


def _find_near_duplicate_lines(lines: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``node`` of each distinct line within the allowed edit distance of a lower-numbered line.

    A single match is enough, so large buckets are first searched in random blocks. That resolves most lines in a
    large group of near duplicates, and only the unmatched lines are then compared with the full bucket.
    """
    node = col("node")
    is_segment = col("is_segment")
    texts = lines.select(
        "node",
        "text",
        rule.edits(_round_to_length_band(F.length("text"))).alias("edits"),
    )
    entries = rule.entries(
        lines.withColumn("bytes", octet_length("text")), "node", "bytes"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(when(is_segment, node)).alias("first"),
        F.max(node).alias("last"),
        ceil(count("*") / rule.block_rows).alias("blocks"),
    )
    candidates = checkpoint_rows(
        skew_join(entries, bucket_stats.where("first < last"), ["bucket"]).select(
            "bucket",
            "node",
            "bytes",
            "blocks",
            (node > col("first")).alias("is_probe"),
            (is_segment & (node < col("last"))).alias("is_member"),
        )
    )

    def verify_candidates(df: DataFrame) -> DataFrame:
        return map_tiles(
            df.drop("blocks"), texts, rule.verify, "node bigint", rule.block_rows
        ).distinct()

    block_key = xxhash64("bucket", pmod(xxhash64("bucket", "node"), col("blocks")))
    block_matches = checkpoint_rows(
        verify_candidates(candidates.withColumn("bucket", block_key))
    )
    large_buckets = candidates.where("blocks > 1").join(
        block_matches.withColumn("settled", lit(True)), "node", "left"
    )
    remaining_candidates = large_buckets.withColumn(
        "is_probe", col("is_probe") & col("settled").isNull()
    ).drop("settled")
    return block_matches.union(checkpoint_rows(verify_candidates(remaining_candidates)))


def _round_to_length_band(length: Column) -> Column:
    """Round the length down by clearing all but its two most significant bits."""
    n_low_bits = greatest(floor(log2(greatest(length, lit(1)) + 0.5)) - 1, lit(0)).cast(
        "int"
    )
    return call_function(
        "shiftleft", call_function("shiftright", length, n_low_bits), n_low_bits
    )


def _compute_bigram_parities(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint per text. Each character bigram flips one bit, so an edit changes at most four."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    bits = np.uint64(1) << (
        mix64(code_points[:-1] << np.uint64(32) | code_points[1:]) >> np.uint64(58)
    )
    return np.bitwise_xor.reduceat(bits, lengths_to_offsets(lengths + 1)[:-1])
