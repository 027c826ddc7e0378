"""Scan a WARC archive for record boundaries when no index is available."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from gridtide.llm.warc_format import parse_record

BUFFER_BYTES = 2**17

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def iter_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str]]]:
    """Yield the stored length and header fields of each plain or individually gzipped record.

    Only one record is held in memory at a time. Raises ``ValueError`` if the archive was gzipped
    as a whole, since its records cannot be addressed by byte range.
    """
    stream = io.BufferedReader(archive, BUFFER_BYTES)
    while lookahead := stream.peek():
        if lookahead.startswith(b"W"):
            record = _read_next_record(stream)
            length = len(record)
        else:
            member = _GzipMemberReader(stream)
            decompressed = io.BufferedReader(member)
            record = _read_next_record(decompressed)
            if decompressed.read(1):
                raise ValueError("A gzip member holds more than one record")
            length = member.length
        yield length, dict(parse_record(record)[0])


def _read_next_record(stream: BinaryIO) -> bytes:
    header = bytearray()
    while not header.endswith(_BLANK_LINE):
        if not (line := stream.readline()):
            raise EOFError("A record is cut off")
        header += line
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise ValueError("A record states no length")
    size = int(length_match[1]) + len(_BLANK_LINE)
    if len(body := stream.read(size)) < size:
        raise EOFError("A record is cut off")
    return bytes(header) + body


class _GzipMemberReader(io.RawIOBase):
    """A reader for a stream's next gzip member. ``length`` counts the compressed bytes consumed."""

    def __init__(self, stream: io.BufferedReader) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self.length = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            if not (lookahead := self._stream.peek()):
                raise EOFError("A record is cut off")
            data = inflater.decompress(lookahead, len(buffer))
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.length += len(self._stream.read(len(lookahead) - len(unconsumed)))
        buffer[: len(data)] = data
        return len(data)
