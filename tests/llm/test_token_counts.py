import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from larder.llm.inputs import read_corpus_table, read_tokenizer
from larder.llm.queries import count_tokens
from larder.llm.token_counts import count_pieces
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

# Appended to a model file, these protobuf fields override its type with "unigram".
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


def build_unigram_model(scores: dict[str, float], symbols: list[str] = ()) -> bytes:
    """Serialize a SentencePiece model with the given pieces and user-defined symbols, without byte fallback."""

    def encode_first_field(content: bytes) -> bytes:
        return b"\x0a" + bytes([len(content)]) + content

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_first_field(
            encode_first_field(piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )

    pieces = [encode_piece(*scored_piece, NORMAL) for scored_piece in scores.items()]
    pieces += [encode_piece(symbol, 0, USER_DEFINED) for symbol in symbols]
    return b"".join([encode_piece("<unk>", 0, UNKNOWN), *pieces, UNIGRAM_TRAINER_SPEC])


def assert_counts_match_encoder(rows: list, model: bytes) -> None:
    encoder = SentencePieceProcessor(model_proto=model + UNIGRAM_TRAINER_SPEC)
    assert rows and [row.n_pieces for row in rows] == [
        len(encoder.encode(row.text or "")) for row in rows
    ]


@pytest.mark.parametrize("alphabet", ["abé", "ab▁"])
@pytest.mark.parametrize(
    "draw_score", [lambda rng: -rng.randint(1, 4), lambda rng: -rng.uniform(3, 14)]
)
def test_counts_match_encoder_with_ties_and_unknown_characters(
    spark, alphabet, draw_score
):
    rng = random.Random(1)
    pieces = [
        "▁",
        "▁a",
        "a",
        "zb",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(60)),
    ]
    model = build_unigram_model({piece: draw_score(rng) for piece in pieces})
    lengths = [*range(130), 60_000]
    rows = [
        (i, "".join(rng.choices("aaabbbéé  z😀", k=length)))
        for i, length in enumerate(lengths)
    ] + make_edge_case_rows(100)
    assert_counts_match_encoder(
        count_pieces(documents(spark, rows), model).collect(), model
    )


@pytest.mark.parametrize("worst_score", [-0.6, -14])
def test_counts_match_encoder_with_overlapping_user_defined_symbols(spark, worst_score):
    rng = random.Random(2)
    pieces = list(
        dict.fromkeys(
            [
                "▁",
                "a",
                *("".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(50)),
            ]
        )
    )
    model = build_unigram_model(
        {piece: rng.uniform(worst_score, 0) for piece in pieces[:-12]}, pieces[-12:]
    )
    rows = [
        (i, "".join(rng.choices("aabbé  z", k=length)))
        for i, length in enumerate([*range(200), 60_000])
    ]
    assert_counts_match_encoder(
        count_pieces(documents(spark, rows), model).collect(), model
    )


def test_tie_break_prefers_longer_last_piece(spark):
    model = build_unigram_model(
        {"▁": -1, "a": -1, "b": -1, "c": -1, "▁ab": -3, "bc": -2}
    )
    assert count_pieces(documents(spark, [(1, "abc")]), model).first().n_pieces == 3


def test_unknown_characters_fall_back_to_bytes(spark):
    model = read_tokenizer("piece_bpe_32k.model")
    counts_df = count_pieces(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert_counts_match_encoder(counts_df.collect(), model)


def test_count_tokens_matches_encoder_on_sample_corpus(spark, medium_dir):
    counts_df = count_tokens(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir), "doc_id"
    )
    assert_counts_match_encoder(
        counts_df.collect(), read_tokenizer("piece_bpe_32k.model")
    )
