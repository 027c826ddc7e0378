"""Write web pages as ZIP packages of WARC records, deduplicating identical payloads.

Packages follow the WACZ layout: ``archive/data.warc.gz``, ``indexes/index.cdxj`` and
``datapackage.json``. Members are stored without ZIP compression to allow range reads of records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm.batches import configure_workers
from gridtide.llm.warc_format import format_record, resolve_filesystem
from gridtide.storage import files
from gridtide.storage.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
PACKAGE_BYTES = 128 * 2**20

_ARCHIVE_NAME = "data.warc.gz"
# The WARC 1.1 revisit profile for identical payloads.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new or empty folder and return each ``package`` written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Rows tied on that id, such
    as duplicate rows, all become responses, and null ids sort lowest. A null payload is written as
    empty, a null URL as ``about:blank``, and other columns are ignored. Empty input writes no
    packages.

    Each package is renamed to its final path only once complete, and a retried task overwrites its
    own output.
    """
    spark = pages.sparkSession
    if files.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.make_folder(spark, folder)
    captured_at_utc = captured_at.astimezone(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_index, first_row in enumerate(rows):
            path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_index:03d}.wacz"
            n_records = _write_package(
                path, chain([first_row], rows), captured_at_utc, package_bytes
            )
            yield pa.record_batch({"package": [path], "n_records": [n_records]})

    captures = pages.select(
        quoted_col(id_column).alias("id"),
        F.coalesce(quoted_col(url_column), F.lit("about:blank")).alias("url"),
        F.coalesce(quoted_col(payload_column).cast("binary"), F.lit(b"")).alias(
            "payload"
        ),
    )
    configure_workers(spark)
    with_originals = _add_revisit_originals(captures, min_revisit_bytes)
    return materialize(
        with_originals.mapInArrow(write_partition, "package string, n_records long")
    )


def _add_revisit_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` that a revisit refers to. Only digests are shuffled to find it."""
    hashed = captures.withColumn("sha256", F.sha2("payload", 256))
    originals = materialize(
        hashed.filter(F.length("payload") >= min_bytes)
        .groupBy("sha256")
        .agg(
            F.max(F.struct("id", "url")).alias("original"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    is_revisit = ~F.col("id").eqNullSafe(F.col("original.id"))
    return hashed.join(originals, "sha256", "left").withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )


def _write_package(
    path: str, captures: Iterator[dict], captured_at: datetime, max_bytes: int
) -> int:
    """Write captures until the archive reaches ``max_bytes`` and return the record count."""
    filesystem, final_path = resolve_filesystem(path)
    folder = final_path.rpartition("/")[0]
    temp_path = f"{folder}/_{uuid.uuid4().hex}.tmp"
    index_lines = []
    offset = 0
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with filesystem.open_output_stream(temp_path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for capture in captures:
                length = archive.write(_serialize_capture(capture, captured_at))
                url = _as_uri(capture["url"])
                entry = {
                    "url": url,
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": length,
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += length
                if offset >= max_bytes:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))
        resources = [
            {"path": m.filename, "bytes": m.file_size} for m in package.infolist()
        ]
        manifest = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(manifest))
    filesystem.move(temp_path, final_path)
    return len(index_lines)


def _serialize_capture(capture: dict, captured_at: datetime) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    date = f"{captured_at:%FT%TZ}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, capture["sha256"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(capture["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        PAGE_ID_FIELD: None if capture["id"] is None else quote(str(capture["id"])),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, capture["sha256"], date),
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(fields, http_head.encode() + (b"" if original else payload))


def _record_id(capture: dict, sha256: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can be written before its response."""
    name = repr((capture["id"], capture["url"], sha256, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _as_uri(url: str) -> str:
    return quote(url, safe=_URL_PUNCTUATION)


def _surt_key(uri: str) -> str:
    """Return the SURT key used to sort the index: the URI with its host labels reversed."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
