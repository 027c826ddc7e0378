"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

:func:`read_index` parses each package's central directory, finds its archives and CDXJ indexes, and
loads the indexes into a DataFrame of byte ranges. After optional filtering, :func:`read_records`
reads only those ranges, splitting large packages across tasks. A corrupt package fails the job with
an error that names it, so records are never dropped silently.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtide.llm.batches import configure_workers
from gridtide.llm.warc_format import resolve_filesystem, parse_record
from gridtide.llm.warc_walk import iter_records
from gridtide.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members

SPLIT_BYTES = 16 * 2**20
READ_BYTES = 2 * 2**20
ENTRIES_PER_BATCH = 10_000

_INDEX_NAME = re.compile(r".*\.cdxj?(\.gz)?")
_ARCHIVE_NAME = re.compile(r".*\.warc(\.gz)?")
_RANGE_FIELDS = [
    ("package", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [*_RANGE_FIELDS, *((name, pa.string()) for name in ("archive", "url", "timestamp"))]
)
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    [
        *_RANGE_FIELDS,
        ("fields", _HEADER_FIELDS_TYPE),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
    ]
)


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List the path of each ``package`` in a folder without reading its contents."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return listing.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record in each ``package``.

    Each row has the record's ``offset`` and ``length`` within the package, the name of its
    ``archive`` member, and its ``url`` and ``timestamp``. If a package has no index, its archives
    are scanned once to find all records. Empty input returns an empty DataFrame.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch["package"].to_pylist():
                for entries in batched(_iter_index_entries(package), ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    spark = packages.sparkSession
    configure_workers(spark)
    repartitioned = packages.select("package").repartition(
        spark.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the byte range, ``fields``, ``http_head`` and ``payload`` for each index row.

    ``fields`` maps lowercase WARC header names to their values. The payload is returned as
    archived. A revisit record has an empty payload and references its response in
    ``warc-refers-to``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package, entries in groupby(batch.to_pylist(), itemgetter("package")):
                with _open_package(package) as source:
                    for _, group in groupby(
                        entries, lambda entry: entry["offset"] // READ_BYTES
                    ):
                        yield pa.RecordBatch.from_pylist(
                            _read_record_range(source, list(group)), _RECORDS_SCHEMA
                        )

    spark = index.sparkSession
    configure_workers(spark)
    # Pin the partition count, or Spark would coalesce based on index row size, not record size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("package", "offset", "length")
        .repartition(n_partitions, "package", F.floor(F.col("offset") / split_bytes))
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as source:
        try:
            yield source
        except (ValueError, KeyError, EOFError, zlib.error) as error:
            raise ValueError(f"Cannot read {package}: {error}") from error


def _iter_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as source:
        members = list(list_members(source))
        stored_members = {
            basename(member.name): member
            for member in members
            if member.method == STORED
        }
        indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
        if not indexes:
            yield from _scan_archive_entries(package, source, members)
        for line in (
            line for index in indexes for line in _iter_index_lines(source, index)
        ):
            if line.isspace() or line.startswith(b"!meta "):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            archive = stored_members.get(basename(entry["filename"]))
            offset, length = int(entry["offset"]), int(entry["length"])
            if archive is None or not 0 <= offset <= offset + length <= archive.size:
                raise ValueError(
                    f"No stored member has the indexed range of {entry['filename']}"
                )
            values = (
                package,
                archive.offset + offset,
                length,
                archive.name,
                entry["url"],
                timestamp,
            )
            yield dict(zip(_INDEX_SCHEMA.names, values))


def _scan_archive_entries(
    package: str, source: pa.NativeFile, members: list[ZipMember]
) -> Iterator[dict]:
    archives = [member for member in members if _ARCHIVE_NAME.fullmatch(member.name)]
    if not archives:
        raise ValueError("It has no CDXJ index and no archive")
    for archive in archives:
        if archive.method != STORED:
            raise ValueError(
                f"{archive.name} is no stored member, so it cannot be read by range"
            )
        offset = archive.offset
        for length, fields in iter_records(
            source.get_stream(archive.offset, archive.size)
        ):
            timestamp = re.sub(r"\D", "", fields.get("warc-date", ""))[
                : len("yyyyMMddHHmmss")
            ]
            values = (
                package,
                offset,
                length,
                archive.name,
                fields.get("warc-target-uri"),
                timestamp,
            )
            yield dict(zip(_INDEX_SCHEMA.names, values))
            offset += length


def _iter_index_lines(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream an index's lines. Unlike an archive, it is read in full and so may be compressed."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    stream = source.get_stream(member.offset, member.size)
    lines = io.BufferedReader(
        _DeflateReader(stream) if member.method else stream, READ_BYTES
    )
    return (
        gzip.GzipFile(fileobj=lines, mode="rb")
        if member.name.endswith(".gz")
        else lines
    )


class _DeflateReader(io.RawIOBase):
    """A file-like reader that decompresses a raw deflate stream."""

    def __init__(self, deflated: pa.NativeFile) -> None:
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise EOFError("An index is cut off")
        buffer[: len(data)] = data
        return len(data)


def _read_record_range(source: pa.NativeFile, entries: list[dict]) -> list[dict]:
    """Fetch nearby records with a single range read."""
    base_offset = entries[0]["offset"]
    data = source.read_at(
        max(e["offset"] + e["length"] for e in entries) - base_offset, base_offset
    )
    records = []
    for entry in entries:
        start = entry["offset"] - base_offset
        fields, http_head, payload = parse_record(data[start : start + entry["length"]])
        records.append(
            entry | {"fields": fields, "http_head": http_head, "payload": payload}
        )
    return records
