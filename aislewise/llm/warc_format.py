"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHUNKED_FIELD = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked", re.IGNORECASE | re.MULTILINE
)
MAX_BLOCK_BYTES = (1 << 31) - 1


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names. ``intact`` is false if the record is truncated or corrupt."""

    fields: dict[str, str]
    block: bytes
    intact: bool = True

    def number(self, name: str) -> int | None:
        """Parse a field as a 64-bit integer, returning ``None`` if it is missing or invalid."""
        value = self.fields.get(name, "")
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )


def serialise_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(header.encode() + block + CRLF + CRLF, level=1, wbits=31)


def parse_records(content: bytes | memoryview) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped file. On corrupt input, yield a record with ``intact=False`` and stop."""
    stream = io.BytesIO(content)
    if bytes(content[:2]) == GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version in filter(bytes.strip, stream):
            record = WarcRecord(
                _parse_fields(stream) if version.startswith(b"WARC/") else {},
                b"",
                False,
            )
            length = record.number("content-length")
            if length is not None and 0 <= length <= MAX_BLOCK_BYTES:
                block = stream.read(length)
                record = WarcRecord(record.fields, block, len(block) == length)
            yield record
            if not record.intact:
                return
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield WarcRecord({}, b"", False)


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return RESPONSE_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunk framing removed, or ``None`` if the framing is malformed."""
    headers, separator, body = message.partition(CRLF + CRLF)
    if not CHUNKED_FIELD.search(headers):
        return body if separator else None
    chunks, offset = [], 0
    while line := CHUNK_LINE.match(body, offset):
        end = line.end() + int(line[1], 16)
        if end == line.end():
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[line.end() : end])
        offset = end + len(CRLF)
    return None


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields
