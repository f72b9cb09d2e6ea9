"""Best-effort decompression of untrusted data, with a limit on output size."""

import bz2
import io
import lzma
import re
import struct
import zlib
from contextlib import suppress

import zstandard

# Magic bytes for each format.
_GZIP_OR_ZLIB_HEADER = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_BZIP2_HEADER = b"BZh"
_XZ_HEADER = b"\xfd7zXZ\x00"
_ZSTANDARD_HEADER = b"\x28\xb5\x2f\xfd"
_ZIP_HEADER = b"PK\x03\x04"
# Local file header of a deflated member, up to the file name length and extra field length.
_ZIP_MEMBER = re.compile(_ZIP_HEADER + rb".{4}\x08\x00.{16}(?=.{4})", re.DOTALL)

_DECOMPRESSION_ERRORS = (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError)
_MAX_WINDOW_BYTES = 128 << 20


def inflate(data: bytes, max_bytes: int) -> bytes:
    """Decompress up to ``max_bytes`` of output from gzip, zlib, bzip2, xz, Zstandard, ZIP or raw deflate data.

    Unrecognized input returns empty bytes. Output decoded before a checksum error or truncation is still returned.
    """
    if data.startswith(_ZSTANDARD_HEADER):
        return _decompress_zstandard(data, max_bytes)
    if data.startswith(_ZIP_HEADER):
        return _decompress_zip(data, max_bytes)
    output = bytearray()
    while (remaining := max_bytes - len(output)) and (
        decompressor := _create_decompressor(data)
    ):
        try:
            output += decompressor.decompress(data, remaining)
        except _DECOMPRESSION_ERRORS:
            output += _decompress_until_error(data, remaining)
            break
        data = decompressor.unused_data
    return bytes(output) or _decompress_raw_deflate(data, max_bytes)


def _create_decompressor(data: bytes):
    if _GZIP_OR_ZLIB_HEADER.match(data):
        return zlib.decompressobj(zlib.MAX_WBITS | 32)
    if data.startswith(_BZIP2_HEADER):
        return bz2.BZ2Decompressor()
    if data.startswith(_XZ_HEADER):
        return lzma.LZMADecompressor(memlimit=_MAX_WINDOW_BYTES)
    return None


def _decompress_until_error(data: bytes, max_bytes: int) -> bytes:
    """Recover partial output by decompressing one byte at a time, since a failed call discards all its output."""
    decompressor = _create_decompressor(data)
    source = io.BytesIO(data)
    output = bytearray()
    with suppress(*_DECOMPRESSION_ERRORS):
        while (remaining := max_bytes - len(output)) and (byte := source.read(1)):
            output += decompressor.decompress(byte, remaining)
    return bytes(output)


def _decompress_zstandard(data: bytes, max_bytes: int) -> bytes:
    decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
    reader = decompressor.stream_reader(
        io.BytesIO(data), read_size=1, read_across_frames=True
    )
    output = bytearray()
    with suppress(*_DECOMPRESSION_ERRORS):
        while block := reader.read1(
            min(max_bytes - len(output), zstandard.BLOCKSIZE_MAX)
        ):
            output += block
    return bytes(output)


def _decompress_zip(data: bytes, max_bytes: int) -> bytes:
    """Extract deflated members, each followed by a newline. Ignores the central directory, which may be missing."""
    output = bytearray()
    for member in _ZIP_MEMBER.split(data)[1:]:
        if (remaining := max_bytes - len(output)) <= 0:
            break
        start = 4 + sum(struct.unpack_from("<HH", member))
        with suppress(*_DECOMPRESSION_ERRORS):
            output += (
                zlib.decompressobj(-zlib.MAX_WBITS).decompress(
                    member[start:], remaining
                )
                + b"\n"
            )
    return bytes(output[:max_bytes])


def _decompress_raw_deflate(data: bytes, max_bytes: int) -> bytes:
    """Decompress raw deflate data. With no header to check, the stream must end with the input or reach the limit."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    with suppress(*_DECOMPRESSION_ERRORS):
        output = decompressor.decompress(data, max_bytes)
        if (decompressor.eof and not decompressor.unused_data) or len(
            output
        ) == max_bytes:
            return output
    return b""
