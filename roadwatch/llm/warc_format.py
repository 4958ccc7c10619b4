"""Serialize and parse WARC 1.1 records (ISO 28500:2017), each compressed as a separate gzip member."""

import gzip
import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for a missing URL, since the standard requires a target URI.
NO_TARGET = "about:blank"

# RFC 3986 reserved characters, plus "%" to avoid double-encoding existing escapes.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts`` so that reruns produce byte-identical output."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL is safe to use in a header."""
    return quote(url, safe=_URI_PUNCTUATION) if url else NO_TARGET


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def split_http(block: bytes) -> tuple[int, bytes]:
    """Return the declared Content-Length and the actual payload of an HTTP response."""
    http_header, _, payload = block.partition(_BLANK_LINE)
    return int(_fields(http_header.split(b"\r\n")[1:])["Content-Length"]), payload


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest. Headers set to ``None`` are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        mtime=0,
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record. Raise ``ValueError`` on a corrupt record."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise ValueError(
                    f"not the start of a WARC 1.1 record: {version[:40]!r}"
                )
            lines = []
            while line := stream.readline().rstrip(b"\r\n"):
                lines.append(line)
            headers = _fields(lines)
            block = stream.read(int(headers["Content-Length"]))
            digest_matches = (
                headers["WARC-Block-Digest"] == f"sha256:{sha256(block).hexdigest()}"
            )
            if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }
