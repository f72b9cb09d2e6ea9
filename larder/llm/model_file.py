"""Parses SentencePiece model metadata that the tokenizer API does not expose."""

import io
from collections.abc import Iterator

# Protobuf field numbers, the user-defined piece type, and the byte sizes of the fixed-width wire types.
_PIECES_FIELD = 1
_TYPE_FIELD = 3
_USER_DEFINED = 4
_FIXED_BYTES = {1: 8, 5: 4}


def read_user_defined_ids(model_proto: bytes) -> set[int]:
    """Return the ids of the pieces declared as user-defined symbols."""
    pieces = (
        dict(_fields(value))
        for field_number, value in _fields(model_proto)
        if field_number == _PIECES_FIELD
    )
    return {
        piece_id
        for piece_id, fields in enumerate(pieces)
        if fields.get(_TYPE_FIELD) == _USER_DEFINED
    }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while tag := _read_varint(stream):
        field_number, wire_type = divmod(tag, 8)
        yield field_number, (
            stream.read(_FIXED_BYTES.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _read_varint(stream: io.BytesIO) -> int:
    """Decode a little-endian base-128 varint, returning 0 at the end of the stream."""
    has_more, payload = divmod(int.from_bytes(stream.read(1), "little"), 128)
    return payload + 128 * _read_varint(stream) if has_more else payload
