"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def escape_header_uri(url: str | None) -> str:
    """Percent-encode any URL characters that could break a header line."""
    return quote(url or "about:blank", safe=_PRINTABLE)


def build_gzipped_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {line[:40]!r}.")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length.")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise CorruptArchiveError("The last record is cut short.")
        yield headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and its payload."""
    matches = [
        (block.find(delimiter), len(delimiter)) for delimiter in (b"\r\n\r\n", b"\n\n")
    ]
    head_end = min(
        (offset + length for offset, length in matches if offset >= 0),
        default=len(block),
    )
    return block[:head_end], block[head_end:]
