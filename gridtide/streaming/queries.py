"""The streaming jobs as queries over a data directory.

Each query replays one of the directory's feeds into a new lake, stopping and restarting the job
partway through, and returns the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtide.plans.queries import (
    AS_OF,
    create_lake_with_history,
    read_bronze_intervals,
)
from gridtide.sources.landing import Landing
from gridtide.storage.lake import Lake
from gridtide.streaming import alerts, health, latest, levels, loads, settlement
from gridtide.streaming.runner import replay


def load_incremental_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream all responses into a lake preloaded with history and return the bronze intervals."""
    landing = Landing(spark, data_dir)
    lake = create_lake_with_history(landing)
    replay(
        landing,
        "interval_responses",
        partial(loads.start_bronze_stream, lake=lake, clock=lambda: now),
    )
    return read_bronze_intervals(lake)


def stream_silver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver daily table, counting each interval once however late it arrived."""
    lake = _replay_feed(spark, data_dir, "interval_readings", loads.start_silver_stream)
    return lake.silver_daily.read().drop("processed_ts")


def stream_current_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measured intensity and its level for each series."""
    lake = _replay_feed(
        spark, data_dir, "interval_readings", latest.start_current_intensity_stream
    )
    return latest.intensity_log(lake).read().drop("received_at")


def stream_factor_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest classified factor catalogue for each series."""
    lake = _replay_feed(
        spark, data_dir, "factor_responses", latest.start_catalogue_stream
    )
    return latest.read_current_fuels(lake)


def stream_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval count per series and level after all revisions."""
    lake = _replay_feed(
        spark, data_dir, "interval_readings", levels.start_level_counts_stream
    )
    return levels.read_level_counts(lake)


def stream_forecast_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advance forecast and whether an actual settled it within a day."""
    lake = _replay_feed(
        spark, data_dir, "interval_readings", settlement.start_settlements_stream
    )
    return settlement.read_settlements(lake)


def stream_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per period of very high measured intensity."""
    lake = _replay_feed(spark, data_dir, "interval_readings", alerts.start_alert_stream)
    return alerts.read_current_alerts(lake)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source health metrics over six-hour sliding windows."""
    lake = _replay_feed(
        spark, data_dir, "interval_responses", health.start_fetch_health_stream
    )
    return health.health_table(lake).read().drop("year", "month")


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    start_job: Callable[[DataFrame, Lake], StreamingQuery],
) -> Lake:
    lake = Lake.scratch(spark)
    replay(Landing(spark, data_dir), feed, lambda stream_df: start_job(stream_df, lake))
    return lake
