"""Recursively decodes nested text encodings and maps decoded bytes back to their source offsets."""

import base64
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.entities import html5

import numpy as np
import xxhash

from larder.llm.decompression import inflate

Span = tuple[int, int]

# 18 bytes is the minimum secret length with one character escaped.
_ESCAPED_RUN = re.compile(rb"[ -~]{18}")
_PERCENT_ESCAPE = re.compile(rb"%(?:(?P<byte>[0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4}))")
_FORM_ESCAPE = re.compile(_PERCENT_ESCAPE.pattern + rb"|(?P<short>\+)")
_PLUS_BESIDE_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}(?:\+|(?<=\+...))")
_BACKSLASH_ESCAPE = re.compile(
    rb"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2})|u\{([0-9A-Fa-f]{1,6})\}|(?P<short>[\"'/\\nr]))"
)
_SHORT_ESCAPES = {b"+": b" ", b"n": b"\n", b"r": b"\r"}
_CHARACTER_REFERENCE = re.compile(
    rb"&(?:#[xX]([0-9A-Fa-f]{1,6});|#(?P<decimal>[0-9]{1,7});|(?P<name>[A-Za-z]{2,8};))"
)
# UTF-8 sequences for full-width ASCII, ideographic and no-break spaces, the soft hyphen, and zero-width characters.
_LOOKALIKE = re.compile(
    rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe3\x80\x80|\xc2[\xa0\xad]"
    rb"|\xe2\x80[\x8b-\x8f]|\xe2\x81\xa0|\xef\xbb\xbf"
)
# 22 base64 characters encode 16 bytes, the minimum secret length.
_BASE64_RUN = re.compile(rb"[A-Za-z0-9+/_-]{22,}={0,2}")
_WRAPPED_BASE64 = re.compile(
    rb"(?:(?:[A-Za-z0-9+/]{76}|[A-Za-z0-9+/]{64})\r?\n)+[A-Za-z0-9+/]+={0,2}"
)
_FROM_URL_ALPHABET = bytes.maketrans(b"-_", b"+/")
_ASCII_IN_UTF16 = re.compile(rb"\x00(?:[ -~]\x00){14}")


@dataclass(frozen=True)
class Layer:
    """The output of applying ``decoder`` to ``parent``, with a mapping from its spans to the parent's spans."""

    data: bytes
    parent: "Layer | None" = None
    decoder: str = ""
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original text and the decoders applied, outermost first."""
        layer, decoders = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            decoders.append(layer.decoder)
            layer = layer.parent
        return (start, end), decoders[::-1]


def decode_layers(text: bytes, max_bytes: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, is_complete)`` for the original text and every layer decoded from it.

    Layers are added to the worklist until nothing more can be decoded. They are deduplicated by content and source
    span, which breaks cycles and merges the results of commuting decoders. Once the total decoded size exceeds
    ``max_bytes`` (e.g. for a decompression bomb), new layers are yielded as incomplete and not decoded further.
    """
    worklist = [Layer(text)]
    seen = {(xxhash.xxh3_128_digest(text), (0, len(text)))}
    while worklist:
        layer = worklist.pop()
        yield layer, True
        for child in _decode_child_layers(layer, max(max_bytes, 0) + 1):
            dedup_key = (
                xxhash.xxh3_128_digest(child.data),
                child.trace(0, len(child.data))[0],
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            max_bytes -= len(child.data)
            if max_bytes < 0:
                yield child, False
            else:
                worklist.append(child)


def _decode_child_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    if _ESCAPED_RUN.search(layer.data):
        yield from _unescape_layer(layer, "url", _PERCENT_ESCAPE, _decode_escape)
        # "+" means a space in form encoding but is literal elsewhere, so try both interpretations.
        if _PLUS_BESIDE_ESCAPE.search(layer.data):
            yield from _unescape_layer(layer, "url", _FORM_ESCAPE, _decode_escape)
        yield from _unescape_layer(layer, "unicode", _BACKSLASH_ESCAPE, _decode_escape)
        yield from _unescape_layer(
            layer, "unicode", _CHARACTER_REFERENCE, _decode_escape
        )
    if _is_non_ascii_text(layer.data):
        yield from _unescape_layer(layer, "unicode", _LOOKALIKE, _normalize_lookalike)
    yield from _find_base64_layers(layer)
    if _ASCII_IN_UTF16.search(layer.data):
        yield from (_decode_utf16(layer, offset) for offset in range(2))
    if layer.parent and (decompressed := inflate(layer.data, max_bytes)):
        yield Layer(
            decompressed, layer, "compressed", lambda start, end: (0, len(layer.data))
        )


def _decode_escape(escape: re.Match) -> bytes:
    kind = escape.lastgroup
    content = escape[escape.lastindex]
    if kind == "byte":
        return bytes([int(content, 16)])
    if kind == "short":
        return _SHORT_ESCAPES.get(content, content)
    if kind == "name":
        return html5.get(content.decode(), "").encode() or escape[0]
    code_point = int(content, 10 if kind == "decimal" else 16)
    return chr(min(code_point, 0x10FFFF)).encode(errors="replace")


def _normalize_lookalike(lookalike: re.Match) -> bytes:
    return unicodedata.normalize("NFKC", lookalike[0].decode()).encode(
        "ascii", "ignore"
    )


def _is_non_ascii_text(data: bytes) -> bool:
    try:
        return not data.decode().isascii()
    except UnicodeDecodeError:
        return False


def _unescape_layer(
    layer: Layer, name: str, pattern: re.Pattern, decode: Callable[[re.Match], bytes]
) -> Iterator[Layer]:
    """Unescape the entire layer, since a secret may be only partially escaped."""
    decoded = bytearray()
    source_spans = [(0, 0)]
    decoded_spans = [(0, 0)]
    for escape in pattern.finditer(layer.data):
        decoded += layer.data[source_spans[-1][1] : escape.start()]
        start = len(decoded)
        decoded += decode(escape)
        source_spans.append(escape.span())
        decoded_spans.append((start, len(decoded)))

    def get_source_span(position: int) -> Span:
        idx = bisect_right(decoded_spans, position, key=lambda span: span[0]) - 1
        offset = position - decoded_spans[idx][1]
        return (
            source_spans[idx]
            if offset < 0
            else (source_spans[idx][1] + offset, source_spans[idx][1] + offset + 1)
        )

    if decoded:
        data = bytes(decoded + layer.data[source_spans[-1][1] :])
        yield Layer(
            data,
            layer,
            name,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decode_utf16(layer: Layer, offset: int) -> Layer:
    """Decode each UTF-16LE code unit to one byte. An ``offset`` of 1 reads big-endian ASCII as little-endian."""
    size = len(layer.data)
    code_units = np.frombuffer(
        layer.data + b"\x00", "<u2", (size + 1 - offset) // 2, offset
    )
    data = code_units.clip(max=0xFF).astype(np.uint8).tobytes()
    return Layer(
        data,
        layer,
        "unicode",
        lambda start, end: (2 * start, min(2 * end + offset, size)),
    )


def _find_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since unrelated base64 characters may precede the payload."""
    wrapped_end = 0
    for run in _BASE64_RUN.finditer(layer.data):
        for offset in range(4):
            yield _decode_base64(layer, run.start() + offset, run.end())
        if run.start() >= wrapped_end and (
            block := _WRAPPED_BASE64.match(layer.data, run.start())
        ):
            wrapped_end = block.end()
            yield _decode_base64(layer, *block.span())


def _decode_base64(layer: Layer, run_start: int, run_end: int) -> Layer:
    encoded = layer.data[run_start:run_end].translate(_FROM_URL_ALPHABET, b"=\r\n")
    data = base64.b64decode(encoded[: len(encoded) - (len(encoded) % 4 == 1)] + b"==")
    line_breaks = re.finditer(rb"[\r\n]", layer.data[run_start:run_end])
    chars_before_break = [
        line_break.start() - i for i, line_break in enumerate(line_breaks)
    ]

    def get_offset(char_idx: int) -> int:
        return run_start + char_idx + bisect_right(chars_before_break, char_idx)

    def to_parent(start: int, end: int) -> Span:
        return get_offset(start * 4 // 3), (
            run_end if end == len(data) else get_offset((end * 4 - 1) // 3) + 1
        )

    return Layer(data, layer, "base64", to_parent)
