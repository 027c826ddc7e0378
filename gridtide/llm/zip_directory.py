"""Locate the members of a ZIP or ZIP64 file with a few range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts, with unused fields skipped.
_END = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_END64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_END64 = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP entry with its compression method and the byte range of its data."""

    name: str
    method: int
    offset: int
    size: int


def list_members(source: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raises ``ValueError`` if the file is corrupt."""
    directory = source.read_at(*_locate_central_directory(source))
    pos = 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        pos += _DIRECTORY_ENTRY[1].size
        extra_start = pos + lengths[0]
        name = directory[pos:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, size, header_offset = _apply_zip64_extra(
            (uncompressed_size, size, header_offset), extra
        )
        yield ZipMember(name, method, _read_data_offset(source, header_offset), size)
        pos += sum(lengths)


def _unpack(
    record_spec: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if len(data) < pos + layout.size or not data.startswith(signature, pos):
        raise ValueError(f"Expected the ZIP record {signature!r}")
    return layout.unpack_from(data, pos)[1:]


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory."""
    (signature, layout), locator_size = _END, _END64_LOCATOR[1].size
    tail_size = min(source.size(), locator_size + layout.size + _MAX_COMMENT_LENGTH)
    tail = source.read_at(tail_size, source.size() - tail_size)

    # The signature may also appear in the trailing comment, so validate the comment length.
    pos = max(len(tail) - layout.size + len(signature), 0)
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        size, offset, comment_length = _unpack(_END, tail, pos)
        if pos + layout.size + comment_length != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _END64_LOCATOR[0], pos - locator_size
        ):
            (end64_offset,) = _unpack(_END64_LOCATOR, tail, pos - locator_size)
            return _unpack(_END64, source.read_at(_END64[1].size, end64_offset))
        return size, offset
    raise ValueError("No ZIP directory; the file is cut off or of another format")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        extra = extra[4 + length :]
    return values


def _read_data_offset(source: pa.NativeFile, header_offset: int) -> int:
    """Find a member's data offset from its local header, which has its own name and extra field."""
    fixed_size = _LOCAL_HEADER[1].size
    return (
        header_offset
        + fixed_size
        + sum(_unpack(_LOCAL_HEADER, source.read_at(fixed_size, header_offset)))
    )
