"""Serialize and parse individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 8_192


class InvalidRecordError(Exception):
    """Raised when the bytes at an offset are not a complete, valid record."""


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    header = "\r\n".join(
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    record = b"".join([VERSIONS[0], header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def skip_record(file: BinaryIO, file_size: int, compressed: bool) -> None:
    """Advance past the record at the current offset without loading it into memory."""
    if compressed:
        for _ in _decompress_member(file):
            pass
    else:
        _, content_length = _read_header(file, file_size)
        file.seek(content_length, io.SEEK_CUR)
        _read_record_terminator(file)


def read_records(
    file: BinaryIO, file_size: int, compressed: bool
) -> list[tuple[dict[str, str], bytes]]:
    """Return (fields, block) for the record at the current offset, or for every record in that gzip member."""
    if not compressed:
        fields, content_length = _read_header(file, file_size)
        block = file.read(content_length)
        _read_record_terminator(file)
        return [(fields, block)]
    data = b"".join(_decompress_member(file))
    member, records = io.BytesIO(data), []
    while member.tell() < len(data):
        records += read_records(member, len(data), compressed=False)
    return records


def split_block(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP head (None for non-HTTP blocks) and its payload."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_head, _, payload = block.partition(BLANK_LINE)
    return http_head.decode("latin-1"), payload


def _read_header(file: BinaryIO, file_size: int) -> tuple[dict[str, str], int]:
    """Return the header fields and content length. Names are lower-cased and repeated fields are comma-joined."""
    if file.read(len(VERSIONS[0])) not in VERSIONS:
        raise InvalidRecordError
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecordError
        name = name.strip().lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    try:
        content_length = int(fields["content-length"])
    except (KeyError, ValueError):
        raise InvalidRecordError from None
    if not 0 <= content_length <= file_size - file.tell():
        raise InvalidRecordError
    return fields, content_length


def _read_record_terminator(file: BinaryIO) -> None:
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError


def _decompress_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current offset, leaving the file at the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (data := file.read1(_READ_BYTES)):
            raise InvalidRecordError
        try:
            yield decompressor.decompress(data)
        except zlib.error:
            raise InvalidRecordError from None
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
