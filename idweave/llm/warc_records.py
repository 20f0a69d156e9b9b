"""Encode and parse individual WARC (ISO 28500) records, stored uncompressed or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping

VERSION_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_HEADER_LINES = re.compile(rb"WARC/1\.\d\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*")
_INITIAL_READ_BYTES = 4096
_MAX_INFLATE_CHUNK_BYTES = 64 << 10

# Reads the (offset, length) byte range of a file, returning fewer bytes at EOF.
RangeReader = Callable[[int, int], bytes]


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Header values must not contain line breaks."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            BLANK_LINE,
        ]
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header, skipping its first line. Names are lowercased, and duplicates keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def parse_uncompressed_record(
    read: RangeReader, offset: int
) -> tuple[dict[str, str], int, int] | None:
    """Return (fields, block start, record end), or ``None`` if no well-formed record starts at ``offset``."""
    read_size = _INITIAL_READ_BYTES
    while True:
        data = read(offset, read_size)
        header_match = _HEADER_LINES.match(data)
        if (
            not header_match
            or len(data) < read_size
            or b"\n" in data[header_match.end() :]
        ):
            break
        read_size *= 4
    if not header_match or not data.startswith(b"\r\n", header_match.end()):
        return None
    fields = parse_fields(header_match.group())
    block_start = offset + header_match.end() + 2
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = block_start + int(fields["content-length"])
    is_terminated = read(block_end, len(BLANK_LINE)) == BLANK_LINE
    return (fields, block_start, block_end + len(BLANK_LINE)) if is_terminated else None


def read_gzip_member(
    read: RangeReader, offset: int, chunks: list[bytes] | None = None
) -> int | None:
    """Return the end offset of the gzip member at ``offset``, or ``None`` if it is corrupt or not WARC data.

    Decompressed bytes are appended to ``chunks``, if given.
    """
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    read_size = _INITIAL_READ_BYTES
    while not decompressor.eof:
        data = read(offset, read_size)
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error:
            return None
        prefix += decompressed[: len(VERSION_MAGIC) - len(prefix)]
        if not data or not VERSION_MAGIC.startswith(prefix):
            return None
        if chunks is not None:
            chunks.append(decompressed)
        offset = offset + len(data)
        read_size = min(2 * read_size, _MAX_INFLATE_CHUNK_BYTES)
    return offset - len(decompressor.unused_data) if prefix == VERSION_MAGIC else None


def find_next_record_offset(
    read: RangeReader, offset: int, is_gzip: bool
) -> int | None:
    """Return the offset of the next record, or ``None`` if no valid record starts at ``offset``."""
    if is_gzip:
        return read_gzip_member(read, offset)
    record = parse_uncompressed_record(read, offset)
    return record and record[2]


def iter_records(
    read: RangeReader, offset: int, end: int, is_gzip: bool
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield (offset, fields, block) for each record from ``offset`` to ``end``. Both must be record boundaries."""
    while offset < end:
        if is_gzip:
            chunks: list[bytes] = []
            next_offset = read_gzip_member(read, offset, chunks)
            member = b"".join(chunks)
            for _, fields, block in iter_records(
                make_bytes_reader(member), 0, len(member), is_gzip=False
            ):
                yield offset, fields, block
        elif record := parse_uncompressed_record(read, offset):
            fields, block_start, next_offset = record
            yield offset, fields, read(
                block_start, next_offset - len(BLANK_LINE) - block_start
            )
        else:
            raise ValueError("an intact gzip member holds a malformed record")
        offset = next_offset


def make_bytes_reader(data: bytes) -> RangeReader:
    """Return a range reader over an in-memory buffer."""
    return lambda offset, length: data[offset : offset + length]


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a block into HTTP headers and payload. A non-HTTP block is returned entirely as payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    header, _, payload = block.partition(BLANK_LINE)
    return parse_fields(header), payload
