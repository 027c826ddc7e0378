"""Tests for reading packages without an index. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import zipfile

import pytest

from gridtide.llm.warc_reader import list_packages, read_index, read_records
from gridtide.llm.warc_walk import BUFFER_BYTES, iter_records
from tests.builders import collect_sorted_rows


def make_resource_record(page_id: int, payload: bytes) -> bytes:
    header = (
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: 2024-01-02T03:04:05.678Z\r\n"
        f"WARC-Target-URI: http://example.test/{page_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_reads_all_records_from_plain_and_gzipped_archives(spark, tmp_path):
    payloads = [
        b"",
        make_resource_record(9, b"nested"),
        random.Random(1).randbytes(3 * BUFFER_BYTES),
        b"last",
    ]
    records = [
        make_resource_record(page_id, payload)
        for page_id, payload in enumerate(payloads)
    ]
    with zipfile.ZipFile(tmp_path / "crawl.zip", "w") as package:
        package.writestr("plain.warc", b"".join(records))
        package.writestr(
            "archive/packed.warc.gz", b"".join(map(gzip.compress, records))
        )
        package.writestr("empty.warc", b"")
    index = read_index(list_packages(spark, str(tmp_path)))
    captures = [
        (f"http://example.test/{page_id}", "20240102030405") for page_id in range(4)
    ]
    assert collect_sorted_rows(index, "url", "timestamp") == sorted(2 * captures)
    assert collect_sorted_rows(read_records(index), "payload") == sorted(
        zip(2 * payloads)
    )


@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (gzip.compress(2 * make_resource_record(1, b"page")), "more than one record"),
        (gzip.compress(make_resource_record(1, b"page"))[:-3], "cut off"),
        (make_resource_record(1, b"page")[:-6], "cut off"),
        (b"WARC/1.1\r\n\r\n", "no length"),
    ],
    ids=["gzipped whole", "short gzip", "short block", "no length"],
)
def test_rejects_archive_with_invalid_record_boundaries(archive, complaint):
    with pytest.raises((ValueError, EOFError), match=complaint):
        list(iter_records(io.BytesIO(archive)))
