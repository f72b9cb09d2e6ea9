"""All conversations in this file are synthetic test data."""

import random
from itertools import groupby

import pytest

from larder.llm.chat_template import CONTROL_STRINGS, parse_turns, unescape
from larder.llm.chat_windows import (
    RankFileTokenizer,
    WindowBudget,
    format_conversations,
)
from larder.llm.inputs import read_tokenizer
from larder.llm.rows import checkpoint_rows
from larder.sources.tables import literal_table
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_windows_by_conversation(
    spark, rows: list[tuple], budget: WindowBudget, count_tokens=len
) -> dict:
    turns_df = with_conflicting_columns(
        literal_table(spark, rows, TURN_SCHEMA).repartition(3)
    )
    windows = (
        format_conversations(turns_df, count_tokens, budget)
        .sort("conv_id", "section", "part")
        .collect()
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(windows, lambda window: window.conv_id)
    }


def extract_new_turns(windows: list) -> list[tuple[str, str]]:
    return [
        turn
        for window in windows
        for turn in list(parse_turns(window.text))[window.n_repeated :]
    ]


def extract_loss_targets(windows: list) -> list[str]:
    return [
        window.text[span.start : span.end]
        for window in windows
        for span in window.loss_spans
    ]


def test_windows_match_hand_computed_example(spark):
    turns = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    windows = collect_windows_by_conversation(
        spark, rows, WindowBudget(60, 12, learn_to_stop=True)
    )[1]
    assert [(window.text, window.n_repeated, window.n_new) for window in windows] == [
        ("<s>[SYS]S[/SYS][INST]q1[/INST][RESP]a1</s>", 0, 3),
        ("<s>[SYS]S[/SYS][RESP]a1</s>[INST]q2[/INST][RESP]a2</s>", 2, 2),
    ]
    assert extract_loss_targets(windows) == ["a1</s>", "a2</s>"]


@pytest.mark.parametrize("section_tokens", [1 << 17, 400])
def test_adversarial_conversations_round_trip_within_token_budget(
    spark, as_if_large, section_tokens
):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "😀",
        "\n",
        " word",
    ]
    roles = ["user", "assistant", "assistant", "to[TEXT]ol"]
    conversations = {
        conv_id: [("system", "Be brief.")] * (conv_id % 2)
        + [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 0, 300, 300, 7, 12])
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    windows_by_conv = collect_windows_by_conversation(
        spark, rows, WindowBudget(220, 70, section_tokens)
    )
    for conv_id, turns in conversations.items():
        windows, system_turns = windows_by_conv[conv_id], turns[: conv_id % 2]
        assert extract_new_turns(windows) == turns
        assert list(map(unescape, extract_loss_targets(windows))) == [
            text for role, text in turns if role == "assistant"
        ]
        assert not any(
            control in target
            for target in extract_loss_targets(windows)
            for control in CONTROL_STRINGS
        )
        assert all(window.n_tokens == len(window.text) <= 220 for window in windows)
        turn_offset = windows[0].n_new
        for window in windows[1:]:
            history = turns[
                turn_offset - window.n_repeated + len(system_turns) : turn_offset
            ]
            assert (
                list(parse_turns(window.text))[: window.n_repeated]
                == system_turns + history
            )
            turn_offset += window.n_new
    assert any(
        window.n_repeated > 1 and (window.part == 0) == (section_tokens == 400)
        for window in windows_by_conv[3]
    )


def test_short_conversations_are_ordered_with_single_shuffle(spark, capsys):
    lengths = {**dict.fromkeys(range(20), 12), 20: 100}
    rows = [
        (conv_id, turn, "user", f"q{turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    turns_df = checkpoint_rows(
        literal_table(
            spark, random.Random(1).sample(rows, len(rows)), TURN_SCHEMA
        ).repartition(3)
    )
    short_df = format_conversations(turns_df, len, WindowBudget(60, 12, 400)).where(
        "NOT is_long"
    )
    groups = [
        (conv_id, list(group))
        for conv_id, group in groupby(short_df.collect(), lambda window: window.conv_id)
    ]
    assert sorted(conv_id for conv_id, _ in groups) == list(range(20))
    assert all(
        len(group) > 1
        and extract_new_turns(group) == [("user", f"q{turn}") for turn in range(12)]
        for _, group in groups
    )
    short_df.explain()
    assert (
        capsys.readouterr()
        .out.partition("== Initial Plan ==")[0]
        .count("ShuffleQueryStage")
        == 1
    )


def test_handles_null_duplicate_and_oversized_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 5, None, None),
        (None, 7, "user", "b"),
        (None, 7, "user", "a"),
    ]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "x"),
        (2, 1, "assistant", long_text),
        (2, 2, "assistant", None),
    ]
    tokenizer = RankFileTokenizer(read_tokenizer("byte_bpe_50k.tiktoken"))
    windows_by_conv = collect_windows_by_conversation(
        spark, rows, WindowBudget(), tokenizer
    )
    assert extract_new_turns(windows_by_conv[None]) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert extract_new_turns(windows_by_conv[2]) == [
        ("user", "x"),
        ("user", "x"),
        ("assistant", long_text),
        ("assistant", ""),
    ]
    assert [window.n_tokens > 2048 for window in windows_by_conv[2]] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("section_tokens", [1 << 17, 400])
def test_oversized_system_turn_is_not_repeated(spark, section_tokens):
    turns = [("system", "rule " * 70), *[("user", "q"), ("assistant", "a")] * 40]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    first, *rest = collect_windows_by_conversation(
        spark, rows, WindowBudget(60, 14, section_tokens)
    )[1]
    assert (
        extract_new_turns([first]) == turns[:1] and extract_new_turns(rest) == turns[1:]
    )
    assert extract_loss_targets(rest) == ["a"] * 40 and all(
        window.n_tokens <= 60 for window in rest
    )


def test_empty_input_produces_no_windows(spark):
    assert collect_windows_by_conversation(spark, [], WindowBudget()) == {}
