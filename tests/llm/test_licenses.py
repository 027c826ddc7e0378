"""Tests for the license scan against brute-force and hand-computed results."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from gridtide.llm import queries
from gridtide.llm.license_templates import Template
from gridtide.llm.licenses import scan_licenses
from tests.builders import make_arrow_table, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    split_on_punctuation_and_whitespace,
    make_random_text,
)


def test_finds_all_blocks_meeting_threshold(spark):
    rng, weights = random.Random(6), [8, 4, 2, 1, 1]

    def make_text(size: int) -> str:
        return " ".join(rng.choices("abcde", weights, k=size))

    templates = [Template(f"t{size}", make_text(size)) for size in range(2, 9)]
    templates.append(Template("unseen", "a a b a c z"))
    rows = [(doc_id, make_text(rng.randint(0, 70))) for doc_id in range(80)]
    expected = []
    for doc_id, body in rows:
        bigrams = list(pairwise(split_on_punctuation_and_whitespace(body)))
        for start in range(0, len(bigrams), 8):
            for template in templates:
                template_bigrams = set(
                    pairwise(split_on_punctuation_and_whitespace(template.text))
                )
                containment = len(
                    template_bigrams.intersection(bigrams[start : start + 16])
                ) / len(template_bigrams)
                expected += [(doc_id, start, template.label, containment)] * (
                    containment >= 0.6
                )
    result = scan_licenses(
        documents(spark, rows), templates, threshold=0.6, block_words=16
    )
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "inline(matches)")
    ) == sorted(expected)


def test_query_handles_known_notices_and_edge_case_rows(spark, tmp_path):
    # Deliberately altered license notice: one of its 21 words differs from the original.
    altered_notice = (
        "Redistribution and use in source and binary\n * forms, with or without changes, are "
        "permitted provided that the following conditions are met"
    )
    rows = [
        (1, "MIT\nlicense; the Apache-License or the mit LICENSE"),
        (2, "general public and public license, license mit, émit license"),
        (3, f"{make_random_text(1, 31)} General Public License. All rights reserved."),
        (4, altered_notice),
        (5, None),
        (5, ""),
        (6, "CC BY-NC 4.0"),
        (6, "CC BY-NC 4.0"),
        (None, f"{make_random_text(2, 90_000)} MIT License"),
    ]
    schema = "doc_id bigint, text string, doc int, words int, score int"
    pq.write_table(make_arrow_table(schema, rows), tmp_path / "documents.parquet")
    assert collect_sorted_rows(queries.license_scan(spark, str(tmp_path))) == [
        (1, 9, 3, 0, 7, "apache,mit", "apache,mit", 1.0),
        (2, 9, 0, None, None, "", "", 0.0),
        (3, 37, 1, 31, 31, "gpl", "all-rights-reserved,gpl", 1.0),
        (4, 21, 0, None, None, "", "bsd", 0.9),
        (5, 0, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
        (6, 5, 0, None, None, "", "cc-by-nc", 1.0),
        (6, 5, 0, None, None, "", "cc-by-nc", 1.0),
        (None, 90_002, 1, 90_000, 90_000, "mit", "mit", 1.0),
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


@pytest.mark.parametrize("wording", ["single", make_random_text(1, 33)])
def test_rejects_template_with_invalid_word_count(spark, wording):
    with pytest.raises(ValueError, match="2 to 32 words"):
        scan_licenses(documents(spark, []), [Template("t", wording)])
