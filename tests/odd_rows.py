"""Edge-case rows that exercise boundary conditions. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    HALF_HOUR,
    NOW,
    at,
    make_reading,
    record,
    response,
    make_snapshot,
    stored,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
START = at("2024-04-02 22:00")
FIRST_ID = 10**9

ZONES = (
    "Australia/Lord_Howe",
    "America/Havana",
    "europe/london",
    " UTC",
    "+01:00",
    "BST ",
    None,
)
NUMBER_TEXTS = (
    "1e2",
    " +.5 ",
    "5.",
    "-0",
    "1e999",
    "Infinity",
    "0x10",
    "12d",
    "1_0",
    "\t7",
    "7\n",
    "٣",
)
TIME_TEXTS = (
    "2024-04-02 22:00",
    "2024-04-03T03:45+05:45",
    "2024-04-02T22:00:00.000001Z",
    "2024-04-02T22:00:00.1234567Z",
    "2024-02-30T00:00Z",
    "2024-04-02T24:00Z",
    "2024-04-02T22:00:60Z",
    "2024-04-02",
    "2024-04-02T22:00Z\n",
    "",
    None,
)


def _make_series_rows() -> list[dict]:
    return [
        {"series_id": 900 + i, "area": "Twin" if i < 2 else "twin", "time_zone": zone}
        for i, zone in enumerate(ZONES)
    ]


def _make_history_rows() -> list[dict]:
    ids = count(FIRST_ID)
    boundary_values = (
        100,
        100.25,
        200,
        300,
        300.25,
        0,
        -5,
        math.nan,
        None,
        250,
        250,
        250,
        250,
        250,
        250,
    )
    rows = [
        stored(next(ids), 900, START + n * HALF_HOUR, v, 150)
        for n, v in enumerate(boundary_values)
    ]
    rows += [
        stored(next(ids), 901, START + n * HALF_HOUR, 80, 80) for n in (0, 1, 6, 12, 13)
    ]
    dst_timestamps = at("2024-03-10 12:00"), at("2024-04-06 20:00")
    for series_id in range(900, 900 + len(ZONES)):
        rows += [
            stored(next(ids), series_id, timestamp, 90) for timestamp in dst_timestamps
        ]
    edge_case_end_times = (None, START, START - HOUR, START + TICK, START + 9 * DAY)
    rows += [
        stored(next(ids), 902, START, 210, to_ts=end) for end in edge_case_end_times
    ]
    rows += [
        stored(next(ids), 900, START, 999, 999),
        stored(next(ids), 902, START + TICK, 10),
        stored(next(ids), 910, None, None),
        stored(next(ids), 910, None, 5),
        stored(next(ids), 911, NOW - HALF_HOUR, 1),
        stored(next(ids), 912, NOW - 7 * DAY - HOUR, 1),
        stored(next(ids), 913, NOW - 30 * DAY, 1),
    ]
    return rows + [
        stored(next(ids), 914, at("1969-12-31 22:00") + n * HALF_HOUR, 250)
        for n in range(8)
    ]


def _make_reading_rows() -> list[dict]:
    ids = count(FIRST_ID)
    end = START + HALF_HOUR
    rows = [
        make_reading(next(ids), 900, START + n * HALF_HOUR, text, 7)
        for n, text in enumerate(NUMBER_TEXTS)
    ]
    rows += [
        make_reading(next(ids), 901, START, 5, from_text=text) for text in TIME_TEXTS
    ]
    rows += [
        make_reading(next(ids), 902, START, value)
        for value in (1, 1, None, 2, 1, "1.0")
    ]
    for series_id, received_at in enumerate(
        (end - TICK, end, end + DAY, end + DAY + TICK), 903
    ):
        rows.append(
            make_reading(
                next(ids), series_id, START, None, 50, received_at=START - TICK
            )
        )
        rows.append(
            make_reading(next(ids), series_id, START, 60, 55, received_at=received_at)
        )
    rows += [
        make_reading(next(ids), 907, START + n * HALF_HOUR, 301) for n in (0, 2, 5)
    ]
    rows += [
        make_reading(next(ids), 907, START + 4 * HALF_HOUR, 300),
        make_reading(next(ids), 908, START, intensity=None),
    ]
    return rows + rows[:3]


def _make_response_rows() -> list[dict]:
    ids = count(FIRST_ID)
    valid_body = json.dumps({"data": [record(START, 1, 2)]})
    nested_fields = {
        "a": {"b": {"c": {"d": True}}, "empty": {}},
        "a.b": [1],
        "source": {"method": "m"},
    }
    bodies = [
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("data", "Data"),
        "null",
        '{"data": {"from": "2024-04-02T22:00Z"}}',
        '{"data": ""}',
        [None],
        [record(START), 5],
        [{}],
        [record(START, **{"from": 5})],
        [record(START + HOUR, intensity=7), record(START + 2 * HOUR, True, [1])],
        [record(START + 3 * HOUR, 3, to=None), record(START + 3 * HOUR, 4, to=None)],
        [
            record(
                START + 4 * HOUR,
                intensity={"Actual": 1, "basis": 5, "spread": "2.5"},
                **nested_fields,
            )
        ],
        json.dumps(
            {"note": {"data": 1}, "data": [record(START + 5 * HOUR, 1e2)]}, indent=2
        ),
        [record(START + DAY + n * HOUR, text) for n, text in enumerate(NUMBER_TEXTS)],
        *([record(START, 9, **{"from": text})] for text in TIME_TEXTS),
    ]
    rows = [response(next(ids), 920, body) for body in bodies]
    ages = (0 * DAY, HALF_HOUR, 7 * DAY, 7 * DAY + HALF_HOUR, 20 * DAY)
    boundary_records = [record(NOW - age, 1) for age in ages]
    rows += [
        response(next(ids), series_id, boundary_records)
        for series_id in (910, 911, 912, 913, 915)
    ]
    rows += [
        response(next(ids), 921, valid_body, http_status=status)
        for status in (399, 400, None)
    ]
    return rows + rows[-4:]


def _make_snapshot_rows() -> list[dict]:
    ids = count(FIRST_ID)
    edge_case_fields = {
        "series_id": 1,
        "": 2,
        "a`b.c": 3,
        "position": 4,
        "ſ": 5,
        "s": 6,
        "x gCO2": "junk",
    }
    bodies = [
        [{"Coal": 900, "Wind": 0}],
        [{"coal ": "900", "Gas": None}],
        '{"data": [{"Coal": 1, "Coal": 2}]}',
        [{"Coal": 1, " COAL": 2}],
        [{}],
        [
            {"Coal": "n/a", "Wind": 0, "Oil": True, "Peat": {"x": 1}},
            {"Coal": 150, "Wind": 400},
        ],
    ]
    rows = [
        make_snapshot(next(ids), 900, body, fetched_at=START + n * HOUR)
        for n, body in enumerate(bodies)
    ]
    return rows + [
        make_snapshot(next(ids), 901, [edge_case_fields]),
        make_snapshot(next(ids), 902, [{}], fetched_at=START),
    ]


def _make_entry_rows() -> list[dict]:
    fuels = ("Coal", " coal\t", " ", None, "series_id", "Fuel_Count", "a`b")
    factors = ("150", "400", "400.5", *NUMBER_TEXTS)
    return [
        {
            "entry_id": FIRST_ID + i,
            "series_id": 900,
            "fuel": fuels[i % len(fuels)],
            "gco2perkwh": factor,
            "ingestion_ts": NOW.isoformat(),
        }
        for i, factor in enumerate(factors)
    ]


def _make_sheet_rows() -> list[dict]:
    sheet = {
        "series_id": 900,
        "coal": 150,
        "gas_peak": math.nan,
        "ingestion_ts": NOW.isoformat(),
    }
    return [
        {**sheet, "sheet_id": FIRST_ID + n, "waste": text}
        for n, text in enumerate(NUMBER_TEXTS)
    ]


def copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy the tables from `source_dir` to `target_dir`, appending edge-case rows to each."""
    edge_case_rows = {
        "grid_series": _make_series_rows(),
        "bronze_intervals": _make_history_rows(),
        "interval_readings": _make_reading_rows(),
        "interval_responses": _make_response_rows(),
        "factor_responses": _make_snapshot_rows(),
        "factor_entries": _make_entry_rows(),
        "factor_sheets": _make_sheet_rows(),
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")
