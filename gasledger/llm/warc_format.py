"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.I | re.M)
_LENGTH = re.compile("[0-9]{1,19}")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed or truncated."""


def record_id(name: str) -> str:
    """Return a deterministic record ID for ``name``, so retried tasks write identical output."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP 200 response with the payload in chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n"
    ) % b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def parse_http_body(message: bytes) -> tuple[bytes, bytes]:
    """Return the decoded HTTP body, without chunked framing or trailers, and the raw body."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise CorruptArchiveError("the HTTP headers do not end")
    if not _CHUNKED.search(headers):
        return body, body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks), body
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        pos = end + 2
    raise CorruptArchiveError("the chunks do not have their stated sizes")


def has_digest_mismatch(content: bytes, expected_digest: str | None) -> bool:
    """Return whether ``content`` fails to match a hex or Base32 ``algorithm:value`` digest.

    Returns ``False`` if the digest is missing or uses an unsupported algorithm or encoding.
    """
    label, _, expected = (expected_digest or "").lower().rstrip("=").partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return any(
        len(actual) == len(expected) and actual != expected
        for actual in encoded_digests
    )


def record(headers: Mapping[str, object], block: bytes = b"") -> bytes:
    """Serialise one WARC record, omitting headers whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too large."""
    if len(block) <= segment_bytes:
        yield record(headers, block)
        return
    yield record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}#{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield record(continuation_headers, block[start:end])


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip()
    return headers


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read the block in chunks, so an incorrect length cannot trigger a huge allocation."""
    if not _LENGTH.fullmatch(content_length):
        raise CorruptArchiveError("a record does not state its length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record does not have its stated length")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def read_records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block from a plain or gzipped file."""
    stream = (
        gzip.GzipFile(fileobj=file) if file.peek().startswith(_GZIP_MAGIC) else file
    )
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError("a record does not begin with its version")
            headers = _read_fields(stream)
            yield headers, _read_block(stream, headers.get("content-length", ""))
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error
