"""Tests for streaming jobs with late data, out-of-order rows, and mid-batch failures."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from datetime import timedelta

import pytest

from gridtide.sources.landing import Landing
from gridtide.streaming import alerts, health, latest, levels, loads, settlement
from gridtide.streaming.runner import start
from tests.builders import (
    HALF_HOUR,
    NOW,
    at,
    list_data_files,
    make_dataframe,
    make_reading,
    record,
    response,
    make_snapshot,
    collect_sorted_rows,
)
from tests.failures import inject_write_failure

HOUR, WEEK = timedelta(hours=1), timedelta(days=7)


@pytest.fixture
def stream(spark, lake, tmp_path) -> Callable:
    """Return a factory for runners that append rows to a feed and process all available data."""
    landing = Landing(spark, str(tmp_path / "landing"))

    def make_runner(feed: str, start_query: Callable, **options) -> Callable:
        def run_stream(*rows: dict) -> None:
            if rows:
                make_dataframe(spark, feed, rows).write.mode("append").parquet(
                    landing.path(feed)
                )
            start_query(landing.stream(feed), lake, **options).awaitTermination()

        return run_stream

    return make_runner


def test_bronze_deduplicates_and_accepts_late_keys_after_write_failure(stream, lake):
    run_stream = stream("interval_responses", loads.start_bronze_stream)
    bronze = lake.bronze_intensity
    with inject_write_failure("append", bronze, written="intensity_actual = 1"):
        run_stream(
            response(1, 1, [record(NOW, 1), record(NOW - HOUR, 2)]), response(2, 1, "{")
        )
    run_stream(response(3, 1, [record(NOW, 9), record(NOW - 5 * WEEK, 3, note="late")]))
    files_before = list_data_files(bronze)
    run_stream()
    assert list_data_files(bronze) == files_before
    assert collect_sorted_rows(bronze.read(), "intensity_actual", "note") == [
        (1, None),
        (2, None),
        (3, "late"),
    ]
    assert collect_sorted_rows(lake.rejected_responses.read(), "response_id") == [(2,)]


def test_single_file_feed_can_be_streamed(spark, lake, odd_data):
    landing = Landing(spark, odd_data)
    batch_sizes = []
    stream_df = landing.stream("factor_responses")
    start(
        stream_df,
        lake,
        "sizes",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert batch_sizes == [landing.read("factor_responses").count()]


def test_daily_aggregates_ignore_late_duplicates(stream, lake):
    run_stream = stream("interval_readings", loads.start_silver_stream)
    with inject_write_failure("append", lake.silver_intensity, written="true"):
        run_stream(make_reading(1, 1, NOW, 10))
    run_stream(
        make_reading(2, 1, NOW, 99, received_at=NOW + 5 * WEEK),
        make_reading(3, 1, NOW + HOUR, 30),
    )
    assert collect_sorted_rows(
        lake.silver_daily.read(), "intensity_mean", "interval_count"
    ) == [(20, 2)]


def test_current_intensity_applies_corrections_only_to_latest_interval(stream, lake):
    run_stream = stream("interval_readings", latest.start_current_intensity_stream)
    log = latest.intensity_log(lake)
    run_stream(make_reading(5, 1, NOW, 50), make_reading(6, 2, NOW, 50))
    with inject_write_failure("replace_partitions", log.table, written="series_id = 1"):
        run_stream(
            make_reading(7, 1, NOW, 350),
            make_reading(8, 2, NOW - HOUR, 9),
            make_reading(1, 2, NOW, 9),
        )
    run_stream()
    assert collect_sorted_rows(
        log.read(), "series_id", "reading_id", "intensity_level"
    ) == [
        (1, 7, "very high"),
        (2, 6, "low"),
    ]


def test_catalogue_is_fully_replaced_only_by_newer_valid_snapshot(stream, lake):
    run_stream = stream("factor_responses", latest.start_catalogue_stream)
    run_stream(
        *(
            make_snapshot(10 + series_id, series_id, [{"Coal": 900, "Peat": 1000}])
            for series_id in (1, 2, 3)
        )
    )
    run_stream(
        make_snapshot(21, 1, [{"Wind": 0}]),
        make_snapshot(2, 2, [{"Wind": 0}]),
        make_snapshot(22, 2, [{"Oil": 1, "OIL": 2}]),
        make_snapshot(23, 3, [{"Coal": "n/a"}]),
    )
    fuels = collect_sorted_rows(latest.read_current_fuels(lake), "series_id", "fuel")
    assert fuels == [(1, "wind"), (2, "coal"), (2, "peat")]
    assert collect_sorted_rows(
        lake.rejected_snapshots.read(), "snapshot_id", "verdict"
    ) == [(22, "name_clash")]


def test_revised_interval_updates_level_counts_once_after_two_write_failures(
    stream, lake
):
    run_stream = stream("interval_readings", levels.start_level_counts_stream)
    run_stream(make_reading(2, 1, NOW, None, 50), make_reading(3, 1, NOW + HOUR, 150))
    with inject_write_failure(
        "replace_partitions", levels.get_level_count_log(lake).table, written="true"
    ):
        run_stream(make_reading(4, 1, NOW, 250), make_reading(1, 1, NOW + HOUR, 999))
    levels.get_level_count_log(lake).compact()
    assert collect_sorted_rows(levels.read_level_counts(lake)) == [
        (1, "low", 1),
        (1, "moderate", 1),
    ]
    with inject_write_failure("append", levels.last_words(lake).table):
        run_stream()
    run_stream()
    assert collect_sorted_rows(levels.read_level_counts(lake)) == [
        (1, "high", 1),
        (1, "moderate", 1),
    ]


def test_offsetting_level_changes_preserve_counts_after_partial_ledger_write(
    stream, lake
):
    run_stream = stream("interval_readings", levels.start_level_counts_stream)
    run_stream(make_reading(1, 1, NOW, 50), make_reading(2, 1, NOW + HOUR, 250))
    with inject_write_failure(
        "append", levels.last_words(lake).table, written="actual.number = 50"
    ):
        run_stream(make_reading(3, 1, NOW, 250), make_reading(4, 1, NOW + HOUR, 50))
    run_stream()
    assert collect_sorted_rows(levels.read_level_counts(lake)) == [
        (1, "high", 1),
        (1, "low", 1),
    ]


def test_level_counts_remain_correct_after_checkpoint_loss(stream, lake):
    run_stream = stream("interval_readings", levels.start_level_counts_stream)
    run_stream(make_reading(1, 1, NOW, 50), make_reading(2, 2, NOW, 50))
    shutil.rmtree(lake.path("checkpoints", "level_counts"))
    run_stream(make_reading(3, 1, NOW, 250))
    assert collect_sorted_rows(levels.read_level_counts(lake)) == [
        (1, "high", 1),
        (2, "low", 1),
    ]


def test_forecast_is_settled_when_actual_arrives_first(stream, lake):
    run_stream = stream("interval_readings", settlement.start_settlements_stream)
    ledger = settlement.settlements(lake)
    run_stream(
        make_reading(3, 1, NOW, 90, received_at=NOW + HOUR),
        make_reading(4, 2, NOW, 90, received_at=NOW + WEEK),
    )
    with inject_write_failure("append", ledger.table, written="series_id = 2"):
        run_stream(
            *(
                make_reading(
                    series_id, series_id, NOW, None, 100, received_at=NOW - HOUR
                )
                for series_id in (1, 2)
            )
        )
    run_stream()
    settlement_rows = collect_sorted_rows(settlement.read_settlements(lake))
    assert [row[-2:] for row in settlement_rows] == [(True, 10), (False, None)]
    ledger.compact(min_files=2)
    assert ledger.table.read().count() == 2
    assert collect_sorted_rows(settlement.read_settlements(lake)) == settlement_rows


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("replace_partitions", lambda lake: alerts.alert_log(lake).table),
        ("append", alerts.hit_table),
    ],
)
def test_late_threshold_breach_merges_alerts_across_months_after_write_failure(
    stream, lake, method, table
):
    run_stream = stream("interval_readings", alerts.start_alert_stream)
    start_ts = at("2024-03-31 23:00")
    run_stream(
        make_reading(1, 1, start_ts, 310), make_reading(2, 1, start_ts + 2 * HOUR, 320)
    )
    assert alerts.read_current_alerts(lake).count() == 2
    with inject_write_failure(method, table(lake)):
        run_stream(
            make_reading(3, 1, start_ts + HOUR, 301),
            make_reading(4, 1, start_ts, 400),
            make_reading(5, 1, start_ts, 10),
        )
    run_stream(make_reading(6, 1, start_ts + HOUR, 305))
    assert collect_sorted_rows(alerts.read_current_alerts(lake)) == [
        (1, start_ts, start_ts + 2 * HOUR, 3, 400)
    ]


@pytest.mark.parametrize(
    ("keep", "log"),
    [
        (latest.start_current_intensity_stream, latest.intensity_log),
        (levels.start_level_counts_stream, levels.get_level_count_log),
        (alerts.start_alert_stream, alerts.alert_log),
    ],
)
def test_batch_writes_rows_only_for_affected_series(stream, lake, keep, log):
    run_stream = stream("interval_readings", keep)
    table = log(lake).table
    run_stream(
        *(make_reading(series_id, series_id, NOW, 400) for series_id in range(200))
    )
    files_before = list_data_files(table)
    run_stream(
        *(
            make_reading(200 + series_id, series_id, NOW + HOUR, 400)
            for series_id in range(20)
        )
    )
    assert files_before < list_data_files(table)
    assert table.read().count() == 220


def test_fetch_health_deduplicates_and_counts_late_rows_after_write_failure(
    stream, lake
):
    run_stream = stream("interval_responses", health.start_fetch_health_stream)
    timeout_response = response(
        1, 1, None, http_status=None, fetched_at=NOW + HALF_HOUR
    )
    run_stream(timeout_response)
    late_response = response(3, 1, [], fetched_at=NOW - 5 * WEEK)
    with inject_write_failure("append", health.attempt_table(lake), written="true"):
        run_stream(
            timeout_response,
            response(2, 1, [], attempt=2),
            late_response,
            late_response,
        )
    run_stream()
    health_rows = collect_sorted_rows(
        health.health_table(lake).read().drop("year", "month")
    )
    assert len(health_rows) == 12
    assert health_rows[-1] == (NOW, NOW + 6 * HOUR, 2, 1, 0, 1, 0.5)
