"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record with its byte offset and compressed size. Header names are lowercase."""

    offset: int
    size: int
    headers: dict[str, str]
    block: bytes


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a start line, headers and body in the message format shared by WARC and HTTP."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a WARC record. The result always ends with a zero byte."""
    record = format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block
    )
    member = zlib.compress(record + _BLANK_LINE, level, _GZIP_WINDOW)
    # A gzip member ends with the high byte of its uncompressed size, so only records of 16 MiB or
    # more need an empty member appended to end in zero.
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def unpack_records(archive: memoryview) -> Iterator[Record]:
    """Yield the records in an archive. Raise ``ValueError`` if it is corrupt or truncated."""
    position = 0
    while position < len(archive):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        parts = []
        while not decompressor.eof:
            if not (chunk := archive[position : position + _READ_BYTES]):
                raise ValueError(f"the record at offset {offset} is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as exc:
                raise ValueError(f"the record at offset {offset} is damaged") from exc
            position += len(chunk) - len(decompressor.unused_data)
        if record := b"".join(parts):
            headers, body = parse_message(record)
            length = len(body) - len(_BLANK_LINE)
            if not record.startswith(b"WARC/") or headers.get("content-length") != str(
                length
            ):
                raise ValueError(
                    f"the gzip member at offset {offset} is not one WARC record"
                )
            yield Record(offset, position - offset, headers, body[:length])
