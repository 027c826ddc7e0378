"""Tests for benchmark decontamination against a brute-force reference and hand-computed cases."""

from __future__ import annotations

import random

import pytest

from gridtide.llm import queries
from gridtide.llm.decontamination import ContaminationRule, measure_contamination
from gridtide.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from tests.builders import make_dataframe, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.helpers import (
    documents,
    split_on_punctuation_and_whitespace,
    make_random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_matches(
    text: str, items: list[tuple], rule: ContaminationRule
) -> tuple[int, list[int]]:
    """Compare every benchmark item window with every position in the text.

    Return the number of words covered by a match and the sorted IDs of the matching items.
    """
    words = split_on_punctuation_and_whitespace(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_on_punctuation_and_whitespace(item_text)
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                a, b = (
                    item_words[item_start : item_start + window_size],
                    words[doc_start : doc_start + window_size],
                )
                matches = [
                    a[i : i + shingle_size] == b[i : i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if any(matches) and matches.count(False) <= rule.max_missing:
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    item_ids.add(item_id)
    return len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(window_words=5, shingle_words=3, broadcast_bytes=0),
        ContaminationRule(window_words=7, shingle_words=2, max_missing=2),
    ],
)
def test_repetitive_texts_match_brute_force(spark, configure, rule):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(1, 60)))) for i in range(60)]
    items = [
        (size, " ".join(rng.choices("abcd", k=size))) for size in (2, 3, 4, 5, 9, 14)
    ]
    result_df = measure_contamination(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items), rule
    )
    expected = [
        (doc_id, *brute_force_matches(text, items, rule)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_hit", "item_ids") == expected


def test_handles_threshold_edge_case_rows_and_column_collisions(spark):
    passage = make_random_text(1, 13)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "Zebra"),
        (7, None),
        (8, "?!"),
    ]
    rows = [
        (1, f"{make_random_text(2, 247)} {passage.upper().replace(' ', ', ')}"),
        (2, f"{make_random_text(3, 248)} {passage}"),
        (3, passage.rsplit(" ", 1)[0]),
        (4, None),
        (4, ""),
        (5, "zebra zebra x zebra"),
        (5, "zebra zebra x zebra"),
        (None, f"{make_random_text(4, 80_000)} {passage}"),
    ]
    docs_df = documents(spark, rows, "doc", "words", "n_words", "place")
    result_df = measure_contamination(
        docs_df, make_dataframe(spark, ITEMS_SCHEMA, items)
    )
    duplicate_row = (
        5,
        4,
        3,
        [{"start": 0, "stop": 2}, {"start": 3, "stop": 4}],
        [],
        True,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 260, 13, [{"start": 247, "stop": 260}], [9, 10], True),
        (2, 261, 13, [{"start": 248, "stop": 261}], [9, 10], False),
        (3, 12, 0, [], [], False),
        (4, 0, 0, [], [], False),
        (4, 0, 0, [], [], False),
        duplicate_row,
        duplicate_row,
        (None, 80_013, 13, [{"start": 80_000, "stop": 80_013}], [9, 10], False),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = measure_contamination(
        documents(spark, [(1, "a b")]), make_dataframe(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [], False)]


def test_query_matches_reference_sql(spark, small_corpus):
    result_df = queries.benchmark_contamination(spark, small_corpus)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, small_corpus)
