"""Parses delivered files into feed records, holding only one batch in memory at a time. Runs on executors.

Spark cannot read ZIP archives or JSON with the all-or-nothing semantics that ingestion needs: a truncated
file must not be partially loaded. Each file's status is therefore emitted last, after its records.
"""

import codecs
import io
import json
import re
import sys
import zipfile
from collections import deque
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from larder.sources.files import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A (file metadata, JSON record) pair.
Row = tuple[dict, dict]

_NOT_SPACE = re.compile(r"[^ \t\r\n]")
_ROWS_PER_BATCH = 10_000
_BLOCK_BYTES = 1 << 20
# A keyword, number or escape split across blocks causes a decode error at most this far from the buffer's end.
_MAX_TOKEN_LENGTH = 16


class RejectedFile(Exception):
    """Raised to reject an entire file. Its arguments are a status code and a human-readable reason."""


def unpack_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, keys: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Parse each (file name, bytes or path) into one row per record with a null status, then a file status row.

    ``keys`` maps output columns to JSON keys. If it is empty, only the status rows are produced.
    """
    rows = []
    for batch in batches:
        for name, source in zip(*batch.columns, strict=True):
            with (
                open_file(source.as_py())
                if "path" in batch.schema.names
                else io.BytesIO(source.as_py())
            ) as file:
                for row in _parse_file(name.as_py(), file, with_records=bool(keys)):
                    rows.append(row)
                    if len(rows) == _ROWS_PER_BATCH:
                        yield _to_record_batch(rows, schema, keys)
                        rows = []
    if rows:
        yield _to_record_batch(rows, schema, keys)


def _parse_file(file_name: str, file: BinaryIO, with_records: bool) -> Iterator[Row]:
    metadata = {"file_name": file_name}
    record_count = 0
    try:
        if not file_name.endswith((".zip", ".json")):
            raise RejectedFile(
                "unknown_type", "the name ends in neither .json nor .zip"
            )
        for record in _parse_json_objects(
            _read_zip_member_blocks(file, metadata)
            if file_name.endswith(".zip")
            else _blocks(file)
        ):
            record_count += 1
            if with_records:
                yield metadata, record
    except RejectedFile as rejection:
        status, reason = rejection.args
        yield {**metadata, "status": status, "reason": reason}, {}
    else:
        yield {**metadata, "status": "ok", "record_count": record_count}, {}


def _blocks(file: BinaryIO) -> Iterator[bytes]:
    return iter(partial(file.read, _BLOCK_BYTES), b"")


def _read_zip_member_blocks(file: BinaryIO, metadata: dict) -> Iterator[bytes]:
    """Yield blocks of the first top-level JSON member in name order, and record its name in ``metadata``."""
    try:
        with zipfile.ZipFile(file) as archive:
            names = [
                name
                for name in archive.namelist()
                if name.endswith(".json") and "/" not in name
            ]
            if names:
                metadata["member_name"] = min(names)
                with archive.open(min(names)) as member:
                    yield from _blocks(member)
    # Corrupt headers can raise almost any exception, from OverflowError to NotImplementedError.
    except Exception as error:
        raise RejectedFile("bad_archive", str(error) or type(error).__name__) from error
    if not names:
        raise RejectedFile("no_json", "the archive has no top-level .json member")


def _parse_json_objects(blocks: Iterator[bytes]) -> Iterator[dict]:
    """Yield the objects of a JSON array or JSON Lines input. Numbers are preserved verbatim as strings."""
    reader = _JsonStreamReader(blocks)
    try:
        for value in (
            reader.array_items() if reader.peek() == "[" else reader.line_values()
        ):
            if not isinstance(value, dict):
                raise ValueError("a record is not a JSON object")
            yield value
    except (ValueError, RecursionError) as error:
        # Drain the input: a ZIP checksum is only verified at the end, and a mismatch is the likelier root cause.
        deque(blocks, maxlen=0)
        raise RejectedFile("bad_json", getattr(error, "msg", str(error))) from error


class _JsonStreamReader:
    """Decodes JSON one value at a time from a buffer that is refilled as needed."""

    def __init__(self, blocks: Iterator[bytes]):
        self._pieces = codecs.iterdecode(blocks, "utf-8")
        self._decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
        self._buffer = ""
        self._at = 0
        self._is_start = True

    def peek(self) -> str:
        """Skip whitespace and return the next character, or an empty string at the end of the input."""
        while not (match := _NOT_SPACE.search(self._buffer, self._at)):
            self._at = len(self._buffer)
            if not self._refill():
                return ""
        self._at = match.start()
        return match[0]

    def array_items(self) -> Iterator[object]:
        separator = self._take("[")
        if self.peek() == "]":
            separator = self._take("]")
        while separator != "]":
            yield self._value()
            separator = self._take(",", "]")
        if self.peek():
            raise ValueError("there is more after the array")

    def line_values(self) -> Iterator[object]:
        while self.peek():
            while (end := self._buffer.find("\n", self._at)) < 0 and self._refill():
                continue
            start, self._at = self._at, len(self._buffer) if end < 0 else end
            yield self._decoder.decode(self._buffer[start : self._at])

    def _take(self, *expected: str) -> str:
        if (character := self.peek()) not in expected:
            raise ValueError(f"expected {' or '.join(expected)} in the array")
        self._at += 1
        return character

    def _value(self) -> object:
        while True:
            self.peek()
            try:
                value, self._at = self._decoder.raw_decode(self._buffer, self._at)
                return value
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.msg.startswith("Unterminated")
                    or error.pos > len(self._buffer) - _MAX_TOKEN_LENGTH
                )
                if not (maybe_truncated and self._refill()):
                    raise

    def _refill(self) -> bool:
        chunk = next(self._pieces, "")
        has_bom = self._is_start and chunk.startswith("\N{BYTE ORDER MARK}")
        self._buffer, self._at, self._is_start = (
            self._buffer[self._at :] + chunk,
            int(has_bom),
            False,
        )
        return bool(chunk)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


def _to_record_batch(
    rows: list[Row], schema: pa.Schema, keys: Mapping[str, str]
) -> pa.RecordBatch:
    metadata, records = zip(*rows, strict=True)
    metadata_type = pa.struct([field for field in schema if field.name not in keys])
    record_type = pa.struct([(key, pa.string()) for key in keys.values()])
    try:
        fields = pa.array(records, record_type)
    except (pa.ArrowException, UnicodeEncodeError):
        fields = pa.array(
            [
                {key: _as_text(value) for key, value in record.items()}
                for record in records
            ],
            record_type,
        )
    return pa.RecordBatch.from_arrays(
        [*pa.array(metadata, metadata_type).flatten(), *fields.flatten()], schema=schema
    )


def _as_text(value: object) -> str | None:
    """Convert a value to text, with non-strings as JSON. Lone surrogates, invalid in UTF-8, become U+FFFD."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
