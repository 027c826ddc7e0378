"""Test each analytics query on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import date

from pytest import approx

from gridtide.analytics import queries
from tests.builders import (
    at,
    make_history_rows,
    make_reading,
    slot,
    make_snapshot,
    stored,
)

JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
JAN_8 = date(2024, 1, 8)


def entry(entry_id: int, series_id: int, fuel: str | None, factor: object) -> dict:
    return {
        "entry_id": entry_id,
        "series_id": series_id,
        "fuel": fuel,
        "gco2perkwh": str(factor),
    }


def test_rolling_day_mean(answer):
    rows = make_history_rows(1, {0: 10, 1: None, 47: 30, 48: 50})
    assert answer(queries.rolling_day_mean, bronze_intervals=rows) == [
        (1, slot(0), 10, 1, 10, 10),
        (1, slot(1), None, 1, 10, 10),
        (1, slot(47), 30, 2, 20, 30),
        (1, slot(48), 50, 2, 40, 50),
    ]


def test_cleanest_window(answer):
    rows = make_history_rows(1, {45: 9, 46: 1, 47: 2, 48: 3, 49: 2, 50: 1, 52: 0})
    result = answer(queries.cleanest_window, bronze_intervals=rows)
    assert result == [(1, JAN_1, slot(46), slot(50), 2, 3)]


def test_high_intensity_episodes(answer):
    rows = make_history_rows(1, {46: 200, 47: 210, 48: 300, 49: 300, 50: None, 51: 201})
    assert answer(queries.high_intensity_episodes, bronze_intervals=rows) == [
        (1, slot(47), slot(50), 3, 270, 300, slot(48)),
        (1, slot(51), slot(52), 1, 201, 201, slot(51)),
    ]


def test_level_transitions(answer):
    rows = make_history_rows(1, {0: 50, 1: 100, 2: 101, 3: None, 5: 400})
    assert answer(queries.level_transitions, bronze_intervals=rows) == [
        (1, "low", "low", 1, 0.5),
        (1, "low", "moderate", 1, 0.5),
        (1, "moderate", "unknown", 1, 1),
    ]


def test_fill_short_gaps(answer):
    rows = make_history_rows(1, {0: 0, 2: None, 5: 50, 11: 7, 12: None})
    assert answer(queries.fill_short_gaps, bronze_intervals=rows) == [
        (1, slot(0), 0, "reported"),
        *((1, slot(n), approx(10 * n), "interpolated") for n in range(1, 5)),
        (1, slot(5), 50, "reported"),
        *((1, slot(n), None, "missing") for n in range(6, 11)),
        (1, slot(11), 7, "reported"),
    ]


def test_smoothed_intensity(answer):
    rows = make_history_rows(1, {0: 100, 1: None, 2: 200, 9000: 10})
    assert answer(queries.smoothed_intensity, bronze_intervals=rows) == [
        (1, slot(0), 100, approx(100)),
        (1, slot(2), 200, approx(110)),
        (1, slot(9000), 10, approx(100)),
    ]


def test_regrid_intervals(answer):
    rows = [stored(1, 1, slot(0), 10), stored(2, 1, slot(0.5), 40)]
    assert answer(queries.regrid_intervals, bronze_intervals=rows) == [
        (1, slot(0), 20, 45, 2),
        (1, slot(1), 40, 15, 1),
    ]


def test_hour_weekday_profile(answer):
    rows = make_history_rows(1, {0: 100, 337: 300, 50: None})
    assert answer(queries.hour_weekday_profile, bronze_intervals=rows) == [
        (1, "Monday", 0, 200, 300, 2, 0.5),
        (1, "Tuesday", 1, None, None, 0, None),
    ]


def test_daily_trend(answer):
    rows = make_history_rows(1, {0: 5, 1: 15, 48: 30, 336: 70})
    assert answer(queries.daily_trend, bronze_intervals=rows) == [
        (1, JAN_1, 10, None, None, 10),
        (1, JAN_2, 30, 20, None, 20),
        (1, JAN_8, 70, None, 60, 50),
    ]


def test_daily_series_ranking(answer):
    rows = (
        make_history_rows(1, {0: 5})
        + make_history_rows(2, {0: 5})
        + make_history_rows(3, {0: 9, 48: 9})
    )
    assert answer(queries.daily_series_ranking, bronze_intervals=rows) == [
        (JAN_1, 1, 5, 1, 3, None),
        (JAN_1, 2, 5, 1, 3, None),
        (JAN_1, 3, 9, 3, 3, None),
        (JAN_2, 3, 9, 1, 1, -2),
    ]


def test_duration_curve(answer):
    rows = [*make_history_rows(1, {0: 25, 1: None}), stored(1, 1, None, 26)]
    assert answer(queries.duration_curve, bronze_intervals=rows) == [
        (1, 0, 2, 1),
        (1, 25, 1, 0.5),
        *((1, threshold, 0, 0) for threshold in range(50, 601, 25)),
    ]


def test_area_calendar_rollup(answer):
    rows = make_history_rows(1, {0: 10, 1: 20, 31 * 48: 60}) + make_history_rows(
        2, {0: 110}
    )
    result = answer(
        queries.area_calendar_rollup, bronze_intervals=rows, grid_series=[(1, "", "N")]
    )
    assert result == [
        ("area", "N", None, None, 1, 30, 60, 3),
        ("area", None, None, None, 1, 110, 110, 1),
        ("month", "N", 2024, 1, 1, 15, 20, 2),
        ("month", "N", 2024, 2, 1, 60, 60, 1),
        ("month", None, 2024, 1, 1, 110, 110, 1),
        ("total", None, None, None, 2, 50, 110, 4),
        ("year", "N", 2024, None, 1, 30, 60, 3),
        ("year", None, 2024, None, 1, 110, 110, 1),
    ]


def test_peak_intervals(answer):
    rows = make_history_rows(1, dict.fromkeys(range(11), 5) | {11: 9999})
    assert answer(
        queries.peak_intervals, bronze_intervals=rows, grid_series=[(1, "", "N")]
    ) == [
        ("N", 2024, 1, 1, 1, slot(11), slot(12), 9999),
        *(("N", 2024, 1, n + 2, 1, slot(n), slot(n + 1), 5) for n in range(9)),
    ]


def test_area_correlation(answer):
    values_by_series = {
        1: {0: 10, 1: 20, 2: 7},
        2: {0: 40, 1: 20},
        3: {0: 0, 1: 0},
        4: {0: 1},
    }
    rows = [
        row
        for series_id, values in values_by_series.items()
        for row in make_history_rows(series_id, values)
    ]
    series_rows = [(series_id, "", "N") for series_id in (1, 2, 3)]
    assert answer(
        queries.area_correlation, bronze_intervals=rows, grid_series=series_rows
    ) == [
        (1, "N", 2, 10, approx(-1)),
        (2, "N", 2, 22.5, approx(-1)),
        (3, "N", 2, 22.5, None),
    ]


def test_local_day_summary(answer):
    rows = [
        stored(series_id, series_id, at("2024-03-30 23:30"), 8) for series_id in (1, 2)
    ]
    series_rows = [(1, "", "", "Europe/Paris"), (2, "", "", "europe/paris")]
    assert answer(
        queries.local_day_summary, bronze_intervals=rows, grid_series=series_rows
    ) == [
        (1, date(2024, 3, 31), "Europe/Paris", 23, 8, 8, 1),
        (2, date(2024, 3, 30), "UTC", 24, 8, 8, 1),
    ]


def test_forecast_accuracy(answer):
    rows = [
        stored(n, 1, slot(n), *pair)
        for n, pair in enumerate([(100, 107), (51, 50), (9,)])
    ]
    result = answer(queries.forecast_accuracy, bronze_intervals=rows)
    assert result == [(1, 2024, 1, 2, 3, 4, 5, 0.5)]


def test_forecast_error_by_lead(answer):
    rows = [
        make_reading(1, 1, slot(10), None, 90, received_at=slot(5)),
        make_reading(2, 1, slot(10), None, 104, received_at=slot(6)),
        make_reading(3, 1, slot(10), 50, 1, received_at=slot(10)),
        make_reading(4, 1, slot(10), 100, received_at=slot(12)),
        make_reading(5, 2, slot(10), None, 7, received_at=slot(0)),
    ]
    assert answer(queries.forecast_error_by_lead, interval_readings=rows * 2) == [
        (2, 2, 1, -3, 7)
    ]


def test_load_shift_savings_has_no_lookahead_bias(answer):
    forecasts = [1, 1, 1, 1, 9]
    actuals = {1: [50, 10, 10, 10, 10], 2: [None, 10, 10, 10, 10]}
    rows = [
        stored(10 * series_id + n, series_id, slot(n), values[n], forecasts[n])
        for series_id, values in actuals.items()
        for n in range(5)
    ]
    assert answer(queries.load_shift_savings, bronze_intervals=rows) == [
        (1, JAN_1, slot(0), 20, -5, 10),
        (2, JAN_1, slot(0), None, None, None),
    ]


def test_factor_pivot_handles_over_1000_fuels(answer):
    rows = [entry(n, 1, f"a{n:04d}", 1) for n in range(1001)]
    rows += [
        entry(2001, 2, " Coal", 900),
        entry(2002, 2, "Wind", 0),
        entry(2003, 2, "WIND", "?"),
    ]
    assert answer(queries.factor_pivot, factor_entries=rows) == [
        (1, None, None, None, None, None, None, 1001),
        (2, None, 900, None, None, None, None, 2),
    ]


def test_factor_spread(answer):
    factors = [(1, 999), (1, 150), (2, 400), (3, "n/a")]
    rows = [
        entry(n, series_id, "Coal ", factor)
        for n, (series_id, factor) in enumerate(factors)
    ]
    result = answer(queries.factor_spread, factor_entries=rows)
    assert result == [("coal", 150, 275, 400, 1, 1, 0, 1)]


def test_factor_history(answer):
    bodies = [[{"Coal": 9}], "{", [{"coal": "9"}], [{"Coal": "n/a"}], [{"Coal": 9}]]
    rows = [
        make_snapshot(n, 1, body, fetched_at=slot(n)) for n, body in enumerate(bodies)
    ]
    assert answer(queries.factor_history, factor_responses=rows) == [
        (1, "coal", 1, 9, 2, slot(0), slot(3)),
        (1, "coal", 2, 9, 1, slot(4), None),
    ]


def test_fuels_cleaner_than_grid(answer):
    snapshots = [
        make_snapshot(7, 1, [{"a": 99, "b": 100, "c": "?"}], fetched_at=slot(48))
    ]
    feeds = {
        "bronze_intervals": make_history_rows(1, {0: 100, 48: 100}),
        "factor_responses": snapshots,
    }
    assert answer(queries.fuels_cleaner_than_grid, **feeds) == [
        (1, JAN_1, 100, None, None, None),
        (1, JAN_2, 100, 7, 2, 1),
    ]
