"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n"
    b"\r\n"
)
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_MAX_LINE_BYTES = 2**24
_BYTES_PER_READ = 2**24


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, _CRLF, _CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records one at a time as ``(headers, block)``, with lower-cased header names.

    Raises:
        ValueError: On the first malformed or truncated record.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with a WARC version")
        headers: dict[str, str] = {}
        name = ""
        while (
            field := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}".strip()
            else:
                name, _, value = field.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        yield headers, _read_block(stream, int(headers.get("content-length", -1)))


def parse_header_number(value: str) -> int:
    """Parse a header value as an integer.

    Raises:
        ValueError: If the value is not a signed 64-bit integer.
    """
    if not -(2**63) <= (number := int(value)) < 2**63:
        raise ValueError(f"A header's number is out of range: {value}")
    return number


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for ``payload`` using chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([_RESPONSE_HEAD, *encoded_chunks, b"0\r\n\r\n"])


def response_payload(block: bytes) -> bytes | None:
    """Return the de-chunked body of an HTTP response, or None if its framing is malformed.

    Non-HTTP blocks are returned unchanged. Content encodings such as gzip are not decoded.
    """
    if not block.startswith(b"HTTP/"):
        return block
    if not (separator := _END_OF_HEAD.search(block)):
        return None
    if not _IS_CHUNKED.search(block, 0, separator.start()):
        return block[separator.end() :]
    chunks, pos = [], separator.end()
    while size_line := _CHUNK_SIZE.match(block, pos):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if block[end : end + 2] != _CRLF:
            break
        chunks.append(block[start:end])
        pos = end + 2
    return None


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes incrementally, so a corrupt length cannot cause a huge allocation."""
    parts = []
    while length > 0 and (part := stream.read(min(length, _BYTES_PER_READ))):
        parts.append(part)
        length -= len(part)
    if length:
        raise ValueError("A record is cut off")
    return b"".join(parts)
