"""Test the silver-layer transformations and reporting views."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from gridtide.plans import silver, views
from gridtide.plans.bronze import import_history
from gridtide.storage.merge import rewrite_partitions
from tests.builders import NOW, at, make_dataframe, stored, collect_sorted_rows

JANUARY = at("2024-01-31 22:00")
MARCH = at("2024-03-05 10:00")
HOUR = timedelta(hours=1)


def history(spark, *rows: dict):
    return make_dataframe(spark, "bronze_intervals", rows)


def long_catalogue(spark):
    factors = {"f": "n/a", "e": "401", "d": "400", "c": "151", "b": "150", "a": "0"}
    return make_dataframe(
        spark,
        "series_id long, Fuel string, gCO2perkWh string",
        [(1, *f) for f in factors.items()],
    )


def test_refine_intervals_handles_string_timestamps_and_missing_actual_column(spark):
    rows = [(1, "2024-01-31T22:00Z", "2024-01-31T22:30Z", "101"), (1, "bad", None, "7")]
    bronze_df = make_dataframe(
        spark,
        "series_id long, from_ts string, to_ts string, intensity_forecast string",
        rows,
    )
    intervals_df = silver.refine_intervals(bronze_df)
    assert collect_sorted_rows(
        intervals_df, "date", "intensity_actual", "intensity_level"
    ) == [
        ("2024-01-31", None, "moderate"),
        (None, None, "low"),
    ]


def test_daily_summary_counts_non_null_values_and_derives_missing_date(spark):
    rows = [
        (1, JANUARY, 0.0),
        (1, JANUARY + HOUR, 10.0),
        (1, MARCH, None),
        (1, None, 3.0),
    ]
    intervals_df = make_dataframe(
        spark, "series_id long, from_ts timestamp, intensity_value double", rows
    )
    assert collect_sorted_rows(silver.summarize_days(intervals_df)) == [
        (1, "2024-01-31", 5, 10, 2, 2024, 1),
        (1, "2024-03-05", None, None, 0, 2024, 3),
        (1, None, 3, 3, 1, None, None),
    ]


def test_long_format_catalogue_is_classified_and_ranked(spark):
    ranking_df = views.factor_ranking(silver.refine_catalogue(long_catalogue(spark)))
    levels = ["low", "low", "medium", "medium", "high", "unknown"]
    expected = list(zip(range(1, 7), "abcdef", levels))
    assert (
        collect_sorted_rows(ranking_df, "position", "fuel", "factor_level") == expected
    )


def test_wide_format_catalogue_omits_factor_level_and_excludes_metadata_from_fuels(
    spark,
):
    schema = """sheet_id long, series_id long, ` Coal ` long, Wind long, Other string,
        ingestion_ts string"""
    bronze_df = make_dataframe(
        spark, schema, [(1, 1, 900, 0, "n/a", "t"), (2, 1, 0, 0, "5", "t")]
    )
    silver_df = silver.with_processed_ts(silver.refine_catalogue(bronze_df), NOW)
    assert "factor_level" not in silver_df.columns
    ranking_df = views.factor_ranking(silver_df)
    assert [
        fuel
        for *_, fuel in collect_sorted_rows(ranking_df, "sheet_id", "position", "fuel")
    ] == [
        *["wind", "coal", "other"],
        *["coal", "wind", "other"],
    ]


def test_preview_sorts_null_timestamps_last(spark):
    rows = [stored(1, 1, None), stored(2, 2, MARCH, to_ts=None), stored(3, 3, MARCH)]
    preview_df = views.preview(silver.refine_intervals(history(spark, *rows)))
    assert collect_sorted_rows(preview_df, "position", "series_id") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_daily_series_sorts_by_date_with_nulls_last(spark):
    rows = [(1, None, 1.0), (1, "2024-03-05", 2.0), (1, "2024-01-31", None)]
    daily_df = make_dataframe(
        spark, "series_id long, date string, intensity_mean double", rows
    )
    expected = [(1, date(2024, 1, 31)), (2, date(2024, 3, 5)), (3, None)]
    assert (
        collect_sorted_rows(views.daily_series(daily_df), "position", "date")
        == expected
    )
