"""Formats conversations as training windows that fit a token budget without splitting turns.

Window boundaries come from prefix sums of per-turn token counts. To support any conversation length, long
conversations are first split into bounded sections using the same prefix sums computed over range partitions.
Each section receives a copy of the system turn and of the history that its first window needs.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.batches import with_arrow_columns, to_valid_utf8
from larder.llm.chat_template import ROLE_DELIMITERS, BOS_TOKEN, render_turn
from larder.llm.rows import checkpoint_rows
from larder.operators.joins import measured, skew_join
from larder.operators.ordering import running_sum, sliced_window

# Pre-tokenization pattern for byte-level BPE vocabularies in the rank file format.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Values of the purpose column, which records why a turn is in a section. Also the sort order within a section.
_AS_SYSTEM, _AS_HISTORY, _AS_OWN = range(3)
_WINDOWS_PER_BATCH = 512
_WINDOW_SCHEMA = (
    "section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>, "
    "n_tokens bigint, n_repeated int, n_new int"
)


class RankFileTokenizer:
    """Counts tokens using a byte-level BPE vocabulary loaded from the contents of a rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


class _Turn(NamedTuple):
    conv_id: Any
    section: int
    purpose: int
    role: str
    rendered: str
    tokens: int


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for a window: at most ``tokens`` in total, including up to ``history_tokens`` of preceding turns.

    Windows do not cross section boundaries, which fall at multiples of ``section_tokens``. If ``learn_to_stop`` is
    set, loss spans also include the closing delimiter of each assistant turn.
    """

    tokens: int = 2048
    history_tokens: int = 512
    section_tokens: int = 1 << 17
    learn_to_stop: bool = False

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens <= self.section_tokens:
            raise ValueError(
                "the history must be shorter than a window, and a window no longer than a section"
            )

    def windows(self, turns: list[_Turn], bos_tokens: int) -> Iterator[dict]:
        """Greedily pack a section's own turns into windows, ending each on an assistant turn where possible."""
        has_system = turns[0].role == "system" and (
            turns[0].section == 0 or turns[0].purpose == _AS_SYSTEM
        )
        if has_system and bos_tokens + turns[0].tokens >= self.tokens:
            has_system, turns = False, [
                turn for turn in turns if turn.purpose != _AS_SYSTEM
            ]
        system_turns, turns = turns[:has_system], turns[has_system:]
        available_tokens = (
            self.tokens - bos_tokens - sum(turn.tokens for turn in system_turns)
        )
        token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
        start, part = sum(turn.purpose == _AS_HISTORY for turn in turns), 0
        system_is_new = has_system and system_turns[0].purpose == _AS_OWN
        while start < len(turns) or system_is_new:
            min_stop = min(start + 1, len(turns))
            min_offset = max(
                token_offsets[start] - self.history_tokens,
                token_offsets[min_stop] - available_tokens,
            )
            history_start = bisect_left(token_offsets, min_offset, hi=start)
            stop = max(
                bisect_right(
                    token_offsets, token_offsets[history_start] + available_tokens
                )
                - 1,
                min_stop,
            )
            if stop < len(turns):
                stop = next(
                    (
                        end
                        for end in range(stop, start, -1)
                        if turns[end - 1].role == "assistant"
                    ),
                    stop,
                )
            yield self._window(
                system_turns + turns[history_start:stop],
                stop - start + system_is_new,
                part,
                bos_tokens,
            )
            start, part, system_is_new = stop, part + 1, False

    def _window(
        self, turns: list[_Turn], n_new: int, part: int, bos_tokens: int
    ) -> dict:
        opening_len, closing_len = map(len, ROLE_DELIMITERS["assistant"])
        char_offsets = list(
            accumulate((len(turn.rendered) for turn in turns), initial=len(BOS_TOKEN))
        )
        target_indices = [
            i
            for i in range(len(turns) - n_new, len(turns))
            if turns[i].role == "assistant"
        ]
        masked_len = 0 if self.learn_to_stop else closing_len
        return {
            "conv_id": turns[0].conv_id,
            "section": turns[0].section,
            "part": part,
            "text": BOS_TOKEN + "".join(turn.rendered for turn in turns),
            "loss_spans": [
                (char_offsets[i] + opening_len, char_offsets[i + 1] - masked_len)
                for i in target_indices
            ],
            "n_tokens": bos_tokens + sum(turn.tokens for turn in turns),
            "n_repeated": len(turns) - n_new,
            "n_new": n_new,
        }


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[str], int],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into windows, sequenced by ``section`` and ``part``.

    A window's ``text`` contains ``n_repeated`` context turns, starting with the conversation's initial system turn,
    followed by ``n_new`` new turns. Every turn is new in exactly one window. ``loss_spans`` holds the code point
    offsets of the new assistant turns' text, so repeated responses are masked. ``n_tokens`` sums the turns' token
    counts, with each turn tokenized separately. An oversized turn is kept intact in a window that exceeds the budget.
    A system turn that fills a window by itself is emitted once, since repeating it would put every window over budget.

    ``is_long`` marks conversations whose size in bytes exceeds ``budget.section_tokens``. The windows of any other
    conversation are contiguous and ordered in one output partition, so they can be read in sequence without a shuffle.

    Null texts and roles are treated as empty strings, and rows with a null id form one conversation. Turns are
    ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as separate turns.
    ``count_tokens`` must not return more than the text's length in UTF-8 bytes.
    """
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    # Call a copy so that the tokenizer's lazily loaded state is not serialized with the tasks.
    bos_tokens = copy(count_tokens)(BOS_TOKEN)

    def iter_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turn]:
        for batch in batches:
            for *metadata, rendered, tokens in zip(
                *batch.to_pydict().values(), strict=True
            ):
                yield _Turn(
                    *metadata,
                    rendered,
                    count_tokens(rendered) if tokens is None else tokens,
                )

    def iter_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            iter_turns(batches), lambda turn: (turn.conv_id, turn.section)
        )
        windows = (
            window
            for _, section in sections
            for window in budget.windows(list(section), bos_tokens)
        )
        while chunk := list(islice(windows, _WINDOWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def build_windows(sections: DataFrame, is_long: bool) -> DataFrame:
        return (
            sections.repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", "section", "purpose", *_turn_order())
            .withColumn("rendered", _render_turn_column())
            .select(*_Turn._fields)
            .mapInArrow(iter_window_batches, schema)
            .withColumn("is_long", lit(is_long))
        )

    # Wrap the id in an array to make the join key null-safe.
    join_key = array("conv_id").alias("key")
    keyed_turns = turns.select(
        join_key,
        "conv_id",
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8().alias("text"),
    )
    sizes = keyed_turns.groupBy("key").agg(
        F.sum(octet_length(_render_turn_column())).alias("bytes")
    )
    long_keys = measured(
        sizes.where(col("bytes") > budget.section_tokens).select("key")
    )
    # Short conversations have at most section_tokens bytes, so they fit in section 0 without being tokenized first.
    short_defaults = {
        "section": lit(0),
        "purpose": lit(_AS_OWN),
        "tokens": lit(None).cast("bigint"),
    }
    short_conversations = skew_join(
        keyed_turns, long_keys, ["key"], "left_anti"
    ).withColumns(short_defaults)
    long_conversations = _assign_sections(
        skew_join(keyed_turns, long_keys, ["key"], "left_semi"), count_tokens, budget
    )
    return build_windows(short_conversations, is_long=False).union(
        build_windows(long_conversations, is_long=True)
    )


def _turn_order() -> list:
    return [col("turn").asc_nulls_last(), "role", "text"]


def _render_turn_column() -> Column:
    return render_turn(col("role"), col("text"))


def _assign_sections(
    turns: DataFrame, count_tokens: Callable[[str], int], budget: WindowBudget
) -> DataFrame:
    """Add ``tokens`` and ``section`` to each turn, and replicate it to the sections that need it as context."""

    def count_batch_tokens(texts: pa.Array) -> dict[str, Iterator[int]]:
        return {"tokens": map(count_tokens, texts.to_pylist())}

    with_token_counts = checkpoint_rows(
        with_arrow_columns(
            turns, count_batch_tokens, "tokens bigint", _render_turn_column()
        )
    )
    section = col("section")
    token_offset = col("through") - col("tokens")
    with_prefix_sums = sliced_window(
        with_token_counts, ["key"], _turn_order(), through=running_sum("tokens")
    )
    section_turns = with_prefix_sums.withColumn(
        "section", expr(f"(through - tokens) DIV {budget.section_tokens}")
    )
    is_system_prompt = (token_offset == 0) & (col("role") == "system")
    history_turns = section_turns.where(
        ~is_system_prompt
        & (
            token_offset
            >= (section + 1) * budget.section_tokens - budget.history_tokens
        )
    )
    later_sections = (
        section_turns.where(section > 0).select("key", "section").distinct()
    )
    parts = [
        (section_turns, _AS_OWN),
        (history_turns.withColumn("section", section + 1), _AS_HISTORY),
        (
            skew_join(
                later_sections,
                section_turns.where(is_system_prompt).drop("section"),
                ["key"],
            ),
            _AS_SYSTEM,
        ),
    ]
    columns = [*turns.columns, "tokens", "section"]
    return reduce(
        DataFrame.union,
        (df.select(*columns, lit(purpose).alias("purpose")) for df, purpose in parts),
    )
