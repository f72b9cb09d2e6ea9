"""Finds the passages that training documents share with benchmark items, and takes them out.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case. Documents
stream through a suffix automaton of the items where they lie. A benchmark too large for one automaton is dealt
into shards of bounded size, of which only the first travels with the tasks. One more scan sifts out the few texts
that quote a further shard, and a join on window hashes sends each of them to just those shards, however many there are.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.batches import with_arrow_columns, slice_by_bytes, to_valid_utf8
from larder.llm.rows import checkpoint_rows, text_digest
from larder.llm.suffix_automaton import SuffixAutomaton
from larder.llm.window_sieve import build_bloom_filter, item_windows
from larder.llm.words import NOT_ALPHANUMERIC, Words, code_point_offsets, split_words
from larder.operators.joins import measured, skew_join, repartition_for_fanout
from larder.operators.ordering import running_sum, sliced_window

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: int, end: int>>"
)
_DIGEST_COL = "_overlap_digest"
_PRIOR_OVERLAP_COL = "_overlap_so_far"
# The bytes of text that one automaton of a further shard is built for.
_LOT_BYTES = 32 << 20


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Add what each document shares with the ``item_id`` and ``text`` rows of the benchmark.

    A word is *hit* if it lies in an occurrence of ``window`` consecutive words of an item, or of the whole of a
    shorter item. The columns are ``n_words``, ``n_hit``, ``hit_spans`` (the maximal runs of hit words, by word
    and by code point, ends exclusive), ``item_ids``, ``longest_match`` (in words, among the hits) and
    ``contaminated``: some words are hit, and at least ``max_percent`` of all.

    An item without words matches nothing. One without an id hits words like any other, but is not listed.
    """
    found = f"hit_spans {_SPANS_TYPE}, item_ids array<{dict(benchmark.dtypes)['item_id']}>, longest_match bigint"
    items = _assign_shards(benchmark, shard_bytes)
    further_items = items.where("shard > 0")
    so_far = docs.withColumn(_PRIOR_OVERLAP_COL, lit(None).cast(f"struct<{found}>"))
    if not further_items.isEmpty():
        earlier = measured(
            _find_hits_per_text(
                _route_texts_to_shards(docs, further_items, window),
                further_items,
                window,
                found,
            )
        )
        so_far = skew_join(
            docs.withColumn(_DIGEST_COL, text_digest()), earlier, [_DIGEST_COL], "left"
        ).drop(_DIGEST_COL)
    first_shard = _ShardScanner(items.where("shard = 0").toArrow(), window)
    scanned = with_arrow_columns(
        so_far,
        first_shard,
        f"n_words bigint, {found}",
        to_valid_utf8(),
        _PRIOR_OVERLAP_COL,
    ).drop(_PRIOR_OVERLAP_COL)
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda n, span: n + span.end_word - span.first_word,
    )
    contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= max_percent * col("n_words")
    )
    return scanned.withColumn("n_hit", n_hit).withColumn("contaminated", contaminated)


def remove_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, **limits: int
) -> DataFrame:
    """Drop the contaminated documents, and cut the hit spans out of the others; the columns stay as they are.

    ``limits`` are those of ``find_benchmark_overlap``. A document without hits is returned unchanged.
    """
    found = find_benchmark_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, **limits
    )
    starts = array_prepend(col("hit_spans.end"), 0)
    ends = array_append(col("hit_spans.start"), length("text"))
    between = zip_with(
        starts, ends, lambda start, end: substr("text", start + 1, end - start)
    )
    text = when(col("n_hit") > 0, array_join(between, "")).otherwise(col("text"))
    return (
        found.where(~col("contaminated"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _assign_shards(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    """The items with their ``shard``, counted from 0. A shard holds at most ``shard_bytes`` and one item more."""
    items = benchmark.select("item_id", to_valid_utf8().alias("text")).withColumn(
        "bytes", octet_length("text") + 1
    )
    summed = sliced_window(items, [], ["item_id", "text"], through=running_sum("bytes"))
    return checkpoint_rows(
        summed.select(
            "item_id",
            "text",
            expr(f"(through - bytes) DIV {shard_bytes}").alias("shard"),
        )
    )


def _route_texts_to_shards(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Each distinct ``text`` and its digest, once for every ``shard`` with which it shares the hash of a window."""

    def each_window(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, explode(array_distinct("windows")).alias("window"))

    hashed = with_arrow_columns(
        items,
        partial(item_windows, window=window),
        "windows array<bigint>, length int",
        "text",
    )
    windows = checkpoint_rows(each_window(hashed, "shard", "length").distinct())
    sifted = with_arrow_columns(
        docs.select("text"),
        build_bloom_filter(windows),
        "windows array<bigint>",
        to_valid_utf8(),
    )
    passed = sifted.where(size("windows") > 0)
    suspects = checkpoint_rows(
        passed.select(
            text_digest().alias(_DIGEST_COL), to_valid_utf8().alias("text"), "windows"
        ).distinct()
    )
    routes = (
        skew_join(each_window(suspects, _DIGEST_COL), windows, ["window"])
        .select(_DIGEST_COL, "shard")
        .distinct()
    )
    return checkpoint_rows(routes).join(suspects.drop("windows"), _DIGEST_COL)


def _find_hits_per_text(
    routed: DataFrame, items: DataFrame, window: int, found: str
) -> DataFrame:
    """Stream the texts through their shards' automata. A much-quoted shard is copied for every lot of its texts."""
    result = StructType.fromDDL(f"{_DIGEST_COL} binary, {found}")
    schema = to_arrow_schema(result)

    def scan(shard: pa.Table, lot: pa.Table) -> pa.Table:
        scanner = _ShardScanner(shard, window)
        texts = lot["text"].combine_chunks()
        parts = (
            pa.table(
                {
                    _DIGEST_COL: lot[_DIGEST_COL][part],
                    **scanner(texts[part], pa.nulls(len(texts[part]))),
                },
                schema,
            )
            for part in slice_by_bytes(texts)
        )
        return pa.concat_tables([schema.empty_table(), *parts])

    lots = measured(
        routed.groupBy("shard").agg(
            ceil(F.sum(octet_length("text")) / _LOT_BYTES).alias("lots")
        )
    )
    every_lot = explode(sequence(lit(0), col("lots") - 1))
    own_lot = pmod(xxhash64(_DIGEST_COL), col("lots"))
    sides = (
        skew_join(items, lots, ["shard"]).select(
            "shard", every_lot.alias("lot"), "item_id", "text"
        ),
        skew_join(routed, lots, ["shard"]).select(
            "shard", own_lot.alias("lot"), _DIGEST_COL, "text"
        ),
    )
    shards, texts = (
        repartition_for_fanout(side, "shard", "lot").groupBy("shard", "lot")
        for side in sides
    )
    hits = struct(
        *(
            flatten(collect_set(column)).alias(column)
            for column in ("hit_spans", "item_ids")
        ),
        F.max("longest_match").alias("longest_match"),
    )
    return (
        shards.cogroup(texts)
        .applyInArrow(scan, result)
        .groupBy(_DIGEST_COL)
        .agg(hits.alias(_PRIOR_OVERLAP_COL))
    )


class _ShardScanner:
    """Matches texts against one shard. It travels as plain items, and each task builds the automaton once."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.items = [
            encoded.indices[first:stop].to_pylist()
            for first, stop in pairwise(words.bounds)
        ]
        self.window = window
        self.shortest_window = min(
            [window, *(len(item) for item in self.items if item)]
        )

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(self.items, self.window)

    def __call__(self, texts: pa.Array, earlier: pa.Array) -> dict[str, list]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        hits = [_HitAccumulator(**(so_far or {})) for so_far in earlier.to_pylist()]
        for text, first_word, run in self._runs_of_known_words(words):
            holders = {}
            for start, end, matched, items in self.automaton.occurrences(run):
                # A match shorter than a window may reach beyond the hit, into words of an item that is not hit.
                hits[text].add(
                    first_word + start,
                    first_word + end,
                    matched if matched >= self.window else end - start,
                )
                holders[id(items)] = items
            hits[text].item_ids.update(
                self.item_ids[item] for items in holders.values() for item in items
            )
        return {
            "n_words": np.diff(words.bounds),
            "hit_spans": [
                _add_span_offsets(hit.merged_spans(), words, texts, text)
                for text, hit in enumerate(hits)
            ],
            "item_ids": [sorted(hit.item_ids - {None}) for hit in hits],
            "longest_match": [hit.longest_match for hit in hits],
        }

    def _runs_of_known_words(
        self, words: Words
    ) -> Iterator[tuple[int, int, list[int]]]:
        """A word of no item resets the automaton, so only runs between such words that can hold a window matter."""
        ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        unknown = np.flatnonzero(ids < 0)
        starts = np.sort(np.concatenate([words.bounds[:-1], unknown + 1]))
        ends = np.sort(np.concatenate([words.bounds[1:], unknown]))
        long_enough = ends - starts >= self.shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        texts = np.searchsorted(words.bounds, starts, "right") - 1
        for text, start, end in zip(
            texts.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            yield text, start - int(words.bounds[text]), ids[start:end].tolist()


class _HitAccumulator:
    """What has been found in one text so far."""

    def __init__(
        self, hit_spans: list[dict] = (), item_ids: list = (), longest_match: int = 0
    ):
        self.spans = [(span["first_word"], span["end_word"]) for span in hit_spans]
        self.item_ids = set(item_ids)
        self.longest_match = longest_match

    def add(self, start: int, end: int, matched: int) -> None:
        self.spans.append((start, end))
        self.longest_match = max(self.longest_match, matched)

    def merged_spans(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


def _add_span_offsets(
    spans: list[list[int]], words: Words, texts: pa.Array, text: int
) -> list[tuple[int, ...]]:
    if not spans:
        return []
    places = code_point_offsets(
        texts[text].as_py().encode(), [words.byte_span(text, *span) for span in spans]
    )
    return [(*span, *place) for span, place in zip(spans, places.tolist(), strict=True)]
