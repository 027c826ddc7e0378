"""Serialize and parse individual WARC records, and resolve file systems for package paths."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyarrow import fs

GZIP_WINDOW = 31
GZIP_LEVEL = 4

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member for random access. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), GZIP_LEVEL, GZIP_WINDOW
    )


def parse_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse a record into fields keyed by lowercase name, HTTP headers (if any) and payload."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("Not a whole WARC record")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, body[:length]
    http_head, _, payload = body[:length].partition(_BLANK_LINE)
    return fields, http_head.decode("latin-1"), payload
