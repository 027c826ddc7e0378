"""Tests for WARC packages: lossless round trips, third-party packages, and corrupt packages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtide.llm import queries
from gridtide.llm.warc_reader import list_packages, read_index, read_records
from gridtide.llm.warc_writer import write_packages
from gridtide.llm.zip_directory import list_members
from tests.builders import NOW, make_arrow_table, make_dataframe, collect_sorted_rows
from tests.llm.helpers import make_random_text, read_sample_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, id string, original string"


def compute_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def make_third_party_package(
    index_name: str, index_compression: int, archive_compression: int = 0
) -> bytes:
    """Build a synthetic package with uncompressed records that mimics another tool's output."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: one\r\n two\r\nContent-Length: 1\r\n\r\n"
    records = [header + payload + b"\r\n\r\n" for payload in (b"a", b"b")]
    size = len(records[0])
    entries = [
        {"url": f"u{n}", "filename": "x.warc", "offset": str(n * size)} for n in (0, 1)
    ]
    index = "".join(
        f"k 2024 {json.dumps(e | {'length': size})}\n" for e in entries
    ).encode()
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/x.warc", b"".join(records), archive_compression)
        index_bytes = gzip.compress(index) if index_name.endswith(".gz") else index
        package.writestr(index_name, index_bytes, index_compression)
    return buffer.getvalue()


def test_pages_round_trip_across_multiple_packages_and_splits(
    spark, small_corpus, tmp_path
):
    pages = spark.read.parquet(f"{small_corpus}/pages.parquet")
    output_dir = str(tmp_path / "a b")
    written_packages = collect_sorted_rows(
        write_packages(pages, output_dir, NOW, package_bytes=30_000)
    )
    assert len(written_packages) > 2
    for path in (tmp_path / "a b").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )

    records = read_records(
        read_index(list_packages(spark, output_dir)), split_bytes=5000
    )
    expected = [
        (p["page_id"], p["html"].encode())
        for p in read_sample_rows(small_corpus, "pages")
    ]
    result = records.selectExpr("bigint(fields['warc-page-id'])", "payload")
    assert collect_sorted_rows(result) == sorted(expected)
    with pytest.raises(FileExistsError):
        write_packages(pages, output_dir, NOW)


def test_query_resolves_revisit_records_for_edge_case_rows(spark, tmp_path):
    # Synthetic pages, one of which mimics the WARC and ZIP framing markers.
    framing_html = "é\r\n\r\nWARC/1.1\r\nPK\x05\x06"
    large_html = make_random_text(1, 600_000)
    rows = [
        (1, "http://a.example/", "same"),
        (2, "http://b.example/ x\r\nWARC-Type: revisit", framing_html),
        (3, None, "same"),
        (3, None, "same"),
        (4, "", None),
        (5, "http://ü.example/", ""),
        (6, "http://a.example/", large_html),
        (None, "http://c.example/", "same"),
    ]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, rows), tmp_path / "pages.parquet")
    assert collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path))) == [
        (1, *compute_length_and_digest("same"), "revisit", 3),
        (2, *compute_length_and_digest(framing_html), "response", None),
        (3, *compute_length_and_digest("same"), "response", None),
        (3, *compute_length_and_digest("same"), "response", None),
        (4, *compute_length_and_digest(""), "revisit", 5),
        (5, *compute_length_and_digest(""), "response", None),
        (6, *compute_length_and_digest(large_html), "response", None),
        (None, *compute_length_and_digest("same"), "revisit", 3),
    ]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    packages = write_packages(pages, str(tmp_path), NOW, min_revisit_bytes=3)
    revisits = read_records(read_index(packages)).filter(
        "fields['warc-type'] = 'revisit'"
    )
    assert collect_sorted_rows(
        revisits.selectExpr("fields['warc-page-id']", "payload")
    ) == [("3", b"")]


def test_empty_table_returns_no_rows(spark, tmp_path):
    pq.write_table(make_arrow_table(PAGES_SCHEMA, []), tmp_path / "pages.parquet")
    assert collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path))) == []


def test_reads_individual_records_via_compressed_indexes(spark, tmp_path):
    (tmp_path / "a.wacz").write_bytes(
        make_third_party_package("indexes/index.cdx.gz", zipfile.ZIP_STORED)
    )
    (tmp_path / "b.zip").write_bytes(
        make_third_party_package("index.cdxj", zipfile.ZIP_DEFLATED)
    )
    filtered_index = read_index(list_packages(spark, str(tmp_path))).filter(
        "url = 'u1'"
    )
    result = read_records(filtered_index).selectExpr(
        "fields['x-note']", "http_head", "payload"
    )
    assert collect_sorted_rows(result) == [("one two", None, b"b")] * 2


def test_compressed_archive_raises_error_with_package_name(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        make_third_party_package("index.cdxj", 0, zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(Exception, match=r"a\.zip: No stored member"):
        read_index(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 5])
def test_members_are_located_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"first": b"0123456789", "zweiß": b"abc", "empty": b""}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (limit == 5)
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.size] for m in members} == contents


@pytest.mark.parametrize("size", [0, 10, 200, -1])
def test_truncated_package_raises_error(size):
    with pytest.raises(ValueError, match="cut off"):
        list(
            list_members(
                pa.BufferReader(make_third_party_package("index.cdxj", 0)[:size])
            )
        )
