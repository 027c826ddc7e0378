"""Test each data quality query on small, partly invalid inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

from pytest import approx

from gridtide.quality import queries
from tests.builders import (
    HALF_HOUR,
    NOW,
    make_history_rows,
    make_reading,
    record,
    response,
    slot,
    make_snapshot,
    stored,
)

DAY = timedelta(days=1)
JAN_1 = date(2024, 1, 1)


def test_validate_responses(answer):
    valid_record = record(slot(0), 1)
    bodies = [
        [valid_record, record(slot(1), "n/a")],
        [valid_record | {"to": "soon"}],
        "{}",
        '{"data": [1]}',
    ]
    rows = [response(n, 1, body) for n, body in enumerate(bodies)]
    rows += [rows[0], response(4, 1, [valid_record], http_status=400)]
    assert answer(queries.validate_responses, interval_responses=rows) == [
        (0, 1, "ok", 2, 0, 1),
        (1, 1, "bad_time", 1, 1, 0),
        (2, 1, "empty", 0, 0, 0),
        (3, 1, "malformed", None, None, None),
        (4, 1, "failed", None, None, None),
    ]


def test_validate_factor_responses(answer):
    bodies = [
        '{"data": [{"Coal": 900, "meta": {"n": 1, "n": 2}}, {"coal": "8"}]}',
        '{"data": [{"Coal": 1, "Coal": null}]}',
        "[]",
    ]
    rows = [make_snapshot(n, 1, body) for n, body in enumerate(bodies)]
    assert answer(queries.validate_factor_responses, factor_responses=rows) == [
        (0, 1, "ok", 2, 2, 1),
        (1, 1, "name_clash", 1, 1, 1),
        (2, 1, "malformed", None, None, None),
    ]


def test_request_retry_outcomes(answer):
    attempts_by_series = {
        1: ["{}"],
        2: ["<html>", "{}"],
        3: [None, "[]", "{"],
        4: [None],
    }
    rows = [
        response(10 * series_id + n, series_id, body, attempt=n, fetched_at=slot(n))
        for series_id, bodies in attempts_by_series.items()
        for n, body in enumerate(bodies, 1)
    ]
    assert answer(queries.request_retry_outcomes, interval_responses=rows * 2) == [
        (1, NOW - DAY, NOW, 1, 1, "first_try", slot(1)),
        (2, NOW - DAY, NOW, 2, 2, "retried", slot(2)),
        (3, NOW - DAY, NOW, 3, None, "gave_up", slot(3)),
        (4, NOW - DAY, NOW, 1, None, "pending", slot(1)),
    ]


def test_payload_field_census(answer):
    nested_record = {"a": {"b": {"c": {"d": {"E": [{"x": 1}]}}}, "none": {}}, "n": 1}
    rows = [
        response(1, 1, [nested_record, {"n": "1"}], fetched_at=slot(1)),
        response(2, 2, [{"n": 2.5}, {}], fetched_at=slot(2)),
    ]
    assert answer(queries.payload_field_census, interval_responses=rows * 2) == [
        ("a.b.c.d.E", "array", 1, 1, slot(1), slot(1)),
        ("n", "number", 2, 2, slot(1), slot(2)),
        ("n", "string", 1, 1, slot(1), slot(1)),
    ]


def test_duplicate_key_conflicts(answer):
    intensity_pairs = [(None, 5), (float("nan"), 5), (9, 5)]
    rows = [stored(n, 1, slot(0), *pair) for n, pair in enumerate(intensity_pairs)]
    rows.append(stored(7, 2, slot(0)))
    result = answer(queries.duplicate_key_conflicts, bronze_intervals=rows)
    assert result == [(1, slot(0), slot(1), 3, 2, 0, 5, 5, 9, True)]


def test_interval_gaps(answer):
    spans = [(0, 4), (1, 2), (4, 5), (7, 5), (6.5, 8)]
    rows = [
        stored(n, 1, slot(start), to_ts=slot(end))
        for n, (start, end) in enumerate(spans)
    ]
    assert answer(queries.interval_gaps, bronze_intervals=rows) == [
        (1, slot(5), slot(6.5), 45)
    ]


def test_irregular_intervals(answer):
    spans = [(0, 1), (0, 2), (0, 2), (1.5, 2.5), (2, 3), (1, 1)]
    rows = [
        stored(n, 1, slot(start), to_ts=slot(end))
        for n, (start, end) in enumerate(spans)
    ]
    assert answer(
        queries.irregular_intervals, bronze_intervals=[*rows, stored(9, 1, None)]
    ) == [
        (1, slot(0), slot(2), "wrong_length", 2, 2),
        (1, slot(1), slot(1), "not_forward", 1, 0),
        (1, slot(1.5), slot(2.5), "off_grid", 1, 2),
        (1, None, None, "no_time", 1, 0),
    ]


def test_daily_completeness(answer):
    rows = [*make_history_rows(1, {0: 5, 96: None}), stored(1, 1, slot(1), None, 5)]
    assert answer(queries.daily_completeness, bronze_intervals=rows) == [
        (1, JAN_1, 1, 1, 0, 46),
        (1, JAN_1 + DAY, 0, 0, 0, 48),
        (1, JAN_1 + 2 * DAY, 0, 0, 1, 47),
    ]


def test_stuck_readings(answer):
    rows = make_history_rows(1, dict.fromkeys([*range(45, 51), *range(52, 57)], 0))
    assert answer(queries.stuck_readings, bronze_intervals=rows) == [
        (1, slot(45), slot(51), 6, 0)
    ]


def test_intensity_outliers(answer):
    rows = make_history_rows(1, dict(enumerate([-20, 10, 20, 30, 61])))
    result = answer(queries.intensity_outliers, bronze_intervals=rows)
    assert result == [(1, slot(4), slot(5), 61, -20, 60, "above")]


def test_interval_revision_history(answer):
    actuals = ["5", "5.0", "n/a", "5"]
    rows = [
        make_reading(n, 1, slot(0), actual, received_at=slot(n))
        for n, actual in enumerate(actuals)
    ]
    assert answer(queries.interval_revision_history, interval_readings=rows * 2) == [
        (1, slot(0), slot(1), 1, 5, None, 2, slot(0), slot(2)),
        (1, slot(0), slot(1), 2, None, None, 1, slot(2), slot(3)),
        (1, slot(0), slot(1), 3, 5, None, 1, slot(3), None),
    ]


def test_daily_as_known_then(answer):
    cutoff = NOW - 2.5 * DAY
    rows = [
        make_reading(1, 1, slot(0), None, 10, received_at=cutoff),
        make_reading(2, 1, slot(0), 30),
        make_reading(3, 1, slot(1), 20, received_at=cutoff),
        make_reading(4, 1, slot(1)),
    ]
    assert answer(queries.daily_as_known_then, interval_readings=rows) == [
        (1, JAN_1, 2, 15, 1, 30)
    ]


def test_reconcile_feed_with_bronze(answer):
    bronze_rows = make_history_rows(1, {0: 1, 1: None, 2: 1, 3: 1, 4: 1})
    feed_rows = [
        make_reading(n, 1, slot(n), actual)
        for n, actual in enumerate([5, 5, 1, None, 5], 1)
    ]
    tables = {"bronze_intervals": bronze_rows, "interval_readings": feed_rows}
    assert answer(queries.reconcile_feed_with_bronze, **tables) == [
        (1, JAN_1, 1, 1, 1, 1, 2)
    ]


def test_arrival_delay_profile(answer):
    rows = [
        make_reading(1, 1, slot(0), 5, received_at=slot(0)),
        make_reading(2, 1, slot(0), 5, received_at=slot(9)),
        make_reading(3, 1, slot(1), 5, received_at=slot(5)),
        make_reading(4, 1, slot(2), None, 5),
    ]
    result = answer(queries.arrival_delay_profile, interval_readings=rows)
    assert result == [(1, 2, 1, 30, approx(84), 90)]


def test_request_plan(answer):
    latest_start = NOW - 8 * DAY - HALF_HOUR
    rows = [stored(1, 1, latest_start - 2 * HALF_HOUR), stored(2, 1, latest_start)]
    assert answer(queries.request_plan, bronze_intervals=rows, grid_series=[(2,)]) == [
        (1, "due", NOW - 8 * DAY, NOW - DAY),
        (1, "due", NOW - DAY, NOW),
        (1, "gap", latest_start - HALF_HOUR, latest_start),
        (2, "due", NOW - 7 * DAY, NOW),
    ]
