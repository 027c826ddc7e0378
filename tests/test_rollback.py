"""Test the rollback of one day's loads against hand-computed results."""

from __future__ import annotations

import pytest
from gridtide.plans import queries
from gridtide.plans.bronze import with_day_key
from gridtide.plans.rollback import roll_back_loads
from gridtide.storage.lake import Lake
from tests.builders import NOW, at, make_dataframe, stored, collect_sorted_rows

BAD_DAY = at("2024-04-05 00:00"), at("2024-04-06 00:00")
FAULTY = "2024-04-05T09:00:00+00:00"
SOUND = "2024-04-06T00:00Z"

HISTORY = [
    stored(1, 1, at("2024-02-01 00:00"), 10, ingestion_ts=SOUND),
    stored(2, 1, at("2024-04-04 00:00"), 9999, ingestion_ts=FAULTY),
    stored(3, 1, at("2024-04-04 00:00"), 20, ingestion_ts=SOUND),
    stored(4, 1, at("2024-04-04 00:30"), None, 40, ingestion_ts="2024-04-05 at noon"),
    stored(5, 2, at("2024-04-04 00:00"), 9999, ingestion_ts="2024-04-06T01:00+02:00"),
    stored(6, 3, at("2024-04-04 00:00"), 50, ingestion_ts="2024-04-05T01:00+02:00"),
    stored(7, 1, None, 9999, ingestion_ts=FAULTY),
    stored(8, 1, None, 60, ingestion_ts=None),
]
SOLE_ROW_IN_MONTH = stored(9, 1, at("2024-03-01 00:00"), 9999, ingestion_ts=FAULTY)


def assert_rolled_back(lake: Lake) -> None:
    assert collect_sorted_rows(lake.bronze_intensity.read(), "row_id") == [
        (1,),
        (3,),
        (4,),
        (6,),
        (8,),
    ]
    values = collect_sorted_rows(
        lake.silver_intensity.read(), "series_id", "intensity_value"
    )
    assert values == [(1, 10), (1, 20), (1, 40), (1, 60), (3, 50)]
    assert collect_sorted_rows(
        lake.silver_daily.read(), "series_id", "date", "intensity_mean"
    ) == [
        (1, "2024-02-01", 10),
        (1, "2024-04-04", 30),
        (1, None, 60),
        (3, "2024-04-04", 50),
    ]


def test_rollback_drops_empty_partition_and_does_not_create_silver(spark, lake):
    df = make_dataframe(spark, "bronze_intervals", [HISTORY[0], SOLE_ROW_IN_MONTH])
    lake.bronze_intensity.replace(with_day_key(df))
    assert collect_sorted_rows(roll_back_loads(lake, *BAD_DAY, NOW)) == [
        (1, "2024-03-01", 1)
    ]
    assert list(lake.bronze_intensity.folders()) == ["2024-02-01"]
    assert not lake.silver_intensity.exists()
