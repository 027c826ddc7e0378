"""Test lake jobs on synthetic, partly malformed inputs against hand-computed results."""

from __future__ import annotations

import json
from datetime import timedelta

from pytest import approx

from gridtide.plans import queries
from gridtide.plans.merges import replay_quarantine
from tests.builders import NOW, at, record, response, stored, collect_sorted_rows

DAY = timedelta(days=1)
MANY_NAMES = {f"a{n:04d}": 1 for n in range(1001)}


def test_record_with_over_1000_fields_does_not_affect_other_records(answer):
    normal_record = record(NOW, intensity={"spread": 2.5}, source={"method": "m"})
    responses = [
        response(1, 1, [record(NOW, **MANY_NAMES)]),
        response(2, 2, [normal_record]),
    ]
    columns = "series_id", "intensity_spread", "source_method"
    feeds = {"interval_responses": responses, "bronze_intervals": []}
    assert answer(queries.upsert_new_columns, *columns, **feeds) == [
        (1, None, None),
        (2, 2.5, "m"),
    ]


def test_compact_bronze_writes_one_file_per_day_and_preserves_rows(answer):
    rows = [stored(n, 1, NOW, 5) for n in range(3)] + [
        stored(n, 1, None) for n in (-1, 4)
    ]
    columns = "row_id", "date_part", "files_before", "files_after"
    assert answer(queries.compact_bronze, *columns, bronze_intervals=rows) == [
        (-1, None, 2, 1),
        *((n, "2024-04-08", 3, 1) for n in range(3)),
        (4, None, 2, 1),
    ]
