"""Detects credentials in text, including inside nested URL, Unicode, base64 and compression layers."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.batches import with_arrow_columns, to_valid_utf8
from larder.llm.decoding import decode_layers
from larder.llm.words import code_point_offsets, utf8_bytes

# A value assigned to a credential-like name, a cloud access key id, a long hexadecimal string, and an encoded
# payload that exceeds the decoded size limit. Spans with the same start are sorted in this order.
SECRET_KINDS = ("assign", "access", "hex", "opaque")

_ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")

_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"


def find_secrets(
    docs: DataFrame, spare_bytes: int = 16 << 20, max_expansion: int = 16
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and encoding ``layers`` of each finding.

    Offsets are in code points of the original text, and the end is exclusive. An assignment spans its name and
    value. A finding in decoded text spans the characters that encode it, or the entire payload if compressed.
    Plaintext findings have no layers. Null and empty texts have no findings.

    The total size of a text's layers is limited to ``spare_bytes`` plus ``max_expansion`` times the text size.
    Content over the limit is reported as ``opaque`` and never treated as clean.
    """

    def scan(texts: pa.Array) -> dict[str, list]:
        return {
            "secrets": [
                _scan_text(text, spare_bytes + max_expansion * len(text))
                for text in utf8_bytes(texts)
            ]
        }

    return with_arrow_columns(docs, scan, _SCHEMA, to_valid_utf8())


def _scan_text(text: bytes, max_bytes: int) -> list[tuple[str, int, int, list[str]]]:
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer, is_complete in decode_layers(text, max_bytes):
        for kind, span in (
            _matches(layer.data) if is_complete else [("opaque", (0, len(layer.data)))]
        ):
            (start, end), decoders = layer.trace(*span)
            findings.setdefault((start, SECRET_KINDS.index(kind), end), decoders)
    if not findings:
        return []
    sorted_keys = sorted(findings)
    spans = code_point_offsets(
        text, [(start, end) for start, _, end in sorted_keys]
    ).tolist()
    return [
        (SECRET_KINDS[key[1]], *span, findings[key])
        for key, span in zip(sorted_keys, spans, strict=True)
    ]


def _matches(data: bytes) -> Iterator[tuple[str, tuple[int, int]]]:
    if b"=" in data or b":" in data:
        assignments = _ASSIGNMENT.finditer(data.lower())
        yield from (
            ("assign", match.span())
            for match in assignments
            if len(match[2]) >= _MIN_VALUE_LENGTH
        )
    yield from (("access", match.span()) for match in _ACCESS_KEY.finditer(data))
    yield from (("hex", match.span()) for match in _HEX.finditer(data))
