"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import html
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from larder.llm import decoding
from larder.llm.decompression import inflate
from larder.llm.inputs import read_corpus_table
from larder.llm.queries import scan_secrets
from larder.llm.secret_scan import find_secrets
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
PLAINTEXT_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_plaintext_secrets(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAINTEXT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def scan_texts(spark, texts: list[str], **limits) -> list[list]:
    return [
        row.secrets
        for row in find_secrets(documents(spark, enumerate(texts)), **limits)
        .sort("doc_id")
        .collect()
    ]


def base64_encode(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def unicode_escape(text: str) -> str:
    return "".join(f"\\u{ord(character):04x}" for character in text)


def zipped(data: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in {"first.txt": b"nothing", "second.txt": data}.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def bare_deflate(data: bytes) -> bytes:
    return zlib.compress(data)[2:-4]


def checked_zstandard(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(data)


CHECKSUM_COMPRESSORS = (
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    checked_zstandard,
)


def test_plaintext_findings_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "é😀",
        " ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x.y",
        "%41",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=150))) for i in range(200)
    ] + make_edge_case_rows()
    results = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [
            tuple(secret)[:3] for secret in row.secrets if not secret.layers
        ] == find_plaintext_secrets(row.text)
    assert {
        secret.kind for row in results for secret in row.secrets
    } == PLAINTEXT_PATTERNS.keys()


def test_encoded_secret_span_covers_source_characters(spark):
    # Use enough text that no compression format stores the secret verbatim.
    payload = f"{generate_text(random.Random(1), 200)} {FAKE_AWS_ACCESS_KEY}".encode()
    cases = [
        (percent_encode(FAKE_AWS_ACCESS_KEY), ["url"]),
        ("AKIA%4D" + FAKE_AWS_ACCESS_KEY[5:], ["url"]),
        (quote(percent_encode(FAKE_AWS_ACCESS_KEY)), ["url", "url"]),
        (unicode_escape(FAKE_AWS_ACCESS_KEY).replace("\\", "%"), ["url"]),
        (unicode_escape(FAKE_AWS_ACCESS_KEY), ["unicode"]),
        (json.dumps(unicode_escape(FAKE_AWS_ACCESS_KEY))[1:-1], ["unicode", "unicode"]),
        ("".join(chr(ord(c) + 0xFEE0) for c in FAKE_AWS_ACCESS_KEY), ["unicode"]),
        ("\N{ZERO WIDTH SPACE}".join(FAKE_AWS_ACCESS_KEY), ["unicode"]),
        ("".join(f"&#{ord(c)};" for c in FAKE_AWS_ACCESS_KEY), ["unicode"]),
        (base64_encode(FAKE_AWS_ACCESS_KEY), ["base64"]),
        *(
            (base64_encode(FAKE_AWS_ACCESS_KEY.encode(encoding)), ["base64", "unicode"])
            for encoding in ("utf-16-le", "utf-16-be")
        ),
        (
            base64_encode(
                base64_encode(
                    base64_encode(
                        base64_encode(base64_encode(base64_encode(FAKE_AWS_ACCESS_KEY)))
                    )
                )
            ),
            ["base64"] * 6,
        ),
        *(
            (base64_encode(compress(payload)), ["base64", "compressed"])
            for compress in (*CHECKSUM_COMPRESSORS, bare_deflate, zipped)
        ),
        (
            percent_encode(
                base64_encode(
                    gzip.compress(
                        base64_encode(percent_encode(FAKE_AWS_ACCESS_KEY)).encode()
                    )
                )
            ),
            ["url", "base64", "compressed", "base64", "url"],
        ),
    ]
    results = scan_texts(spark, [f"é😀 {encoded} é" for encoded, _ in cases])
    for (encoded, layers), secrets in zip(cases, results, strict=True):
        assert [tuple(secret) for secret in secrets] == [
            ("access", 3, 3 + len(encoded), layers)
        ]


def test_finds_form_encoded_and_html_escaped_assignments(spark):
    assignment = 'password = "made+Up/Value123'
    cases = [
        (quote_plus(assignment), ["url"]),
        (html.escape(assignment), ["unicode"]),
        (html.escape(html.escape(assignment)), ["unicode", "unicode"]),
    ]
    results = scan_texts(spark, [f"é&x; {encoded} &unknown;" for encoded, _ in cases])
    for (encoded, layers), secrets in zip(cases, results, strict=True):
        assert [tuple(secret) for secret in secrets] == [
            ("assign", 5, 5 + len(encoded), layers)
        ]


def test_decodes_base64_across_json_escaped_line_breaks(spark):
    (secrets,) = scan_texts(
        spark,
        [
            json.dumps(
                base64.encodebytes(
                    f"{'.' * 45}{FAKE_AWS_ACCESS_KEY}{'.' * 60}".encode()
                ).decode()
            )
        ],
    )
    assert [tuple(secret) for secret in secrets] == [
        ("access", 61, 90, ["unicode", "base64"])
    ]


def test_decoded_layers_map_to_valid_source_offsets_for_mixed_escapes():
    rng = random.Random(4)
    fragments = [
        "\\",
        "u0041",
        "n",
        "%",
        "25",
        "5C",
        "+",
        "&",
        "amp;",
        "#37;",
        "％",
        "\N{SOFT HYPHEN}",
        "é",
        FAKE_AWS_ACCESS_KEY,
    ]
    for _ in range(500):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 40))).encode()
        for layer, is_complete in decoding.decode_layers(text, 1 << 20):
            (start, end), _ = layer.trace(
                *sorted(rng.sample(range(len(layer.data) + 1), 2))
            )
            assert is_complete and 0 <= start < end <= len(text)


def test_inflate_reads_zip_without_central_directory_and_respects_size_limit():
    archive = zipped(bytes(1_000_000))
    assert (
        inflate(archive[: archive.index(b"PK\x01\x02")], 2_000_000)
        == b"nothing\n" + bytes(1_000_000) + b"\n"
    )
    assert all(len(inflate(archive[:end], 1000)) <= 1000 for end in range(len(archive)))
    assert inflate(archive, 8) == b"nothing\n"


def test_large_attachment_is_not_flagged_as_decompression_bomb(spark):
    assert scan_texts(
        spark, [base64_encode(random.Random(1).randbytes(3_000_000))], spare_bytes=0
    ) == [[]]


def test_decodes_line_wrapped_and_prefixed_base64(spark):
    payload = "." * 45 + FAKE_AWS_ACCESS_KEY + "." * 60
    wrapped, prefixed = scan_texts(
        spark,
        [
            base64.encodebytes(payload.encode()).decode(),
            "path/" + base64_encode(payload),
        ],
    )
    assert [tuple(secret) for secret in wrapped] == [("access", 60, 88, ["base64"])]
    assert [tuple(secret) for secret in prefixed] == [("access", 65, 92, ["base64"])]


def test_decompression_bomb_is_reported_without_masking_plaintext_secrets(spark):
    bomb = base64_encode(gzip.compress(bytes(5_000_000)))
    (secrets,) = scan_texts(spark, [f"{bomb} {FAKE_AWS_ACCESS_KEY}"], spare_bytes=1000)
    assert ("opaque", 0, len(bomb)) in [tuple(secret)[:3] for secret in secrets]
    assert secrets[-1].kind == "access"


def test_decoding_terminates_when_layer_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(decoding, "inflate", lambda data, max_bytes: data)
    layers = list(
        decoding.decode_layers(base64_encode(FAKE_AWS_ACCESS_KEY).encode(), 1 << 20)
    )
    assert len(layers) == 5 and all(is_complete for _, is_complete in layers)


@pytest.mark.parametrize("header", [b"\x1f\x8b\x08", b"BZh", b"\xfd7zXZ\x00"])
def test_corrupt_streams_are_not_decompressed(header):
    corrupted = header + bytes(range(40))
    assert all(
        layer.decoder != "compressed"
        for layer, _ in decoding.decode_layers(
            base64_encode(corrupted).encode(), 1 << 20
        )
    )


@pytest.mark.parametrize("compress", CHECKSUM_COMPRESSORS)
def test_inflate_recovers_payload_with_corrupt_or_truncated_trailer(compress):
    payload = FAKE_AWS_ACCESS_KEY.center(200).encode()
    compressed = compress(payload)
    # Deliberately corrupt the stream trailer.
    corrupted = compressed[:-3] + bytes(byte ^ 0xFF for byte in compressed[-3:])
    assert inflate(corrupted, 1000) == inflate(compressed[:-3], 1000) == payload
    assert inflate(compressed + corrupted, 1000) == payload * 2


@pytest.mark.parametrize("compress", [*CHECKSUM_COMPRESSORS, bare_deflate])
def test_inflate_truncates_only_at_size_limit(compress):
    payload = bytes(1_000_000)
    assert inflate(compress(payload), 1000) == payload[:1000]
    assert inflate(compress(payload), 2_000_000) == payload


def test_random_base64_produces_no_false_positives(spark):
    rng = random.Random(1)
    assert not any(
        scan_texts(
            spark,
            [base64_encode(rng.randbytes(rng.randrange(17, 400))) for _ in range(3000)],
        )
    )


def test_scan_secrets_reports_counts_and_digests(spark, medium_dir):
    expected = []
    for row in read_corpus_table(spark, medium_dir).collect():
        secrets = find_plaintext_secrets(row.text)
        serialized_spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets) for kind in PLAINTEXT_PATTERNS
        ]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_same_rows(
        scan_secrets(spark, medium_dir).drop("spans", "n_encoded"), expected
    )
