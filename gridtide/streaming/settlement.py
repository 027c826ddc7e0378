"""Match each advance forecast with the actual that arrives later."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.times import add_duration
from gridtide.schemas import INTERVAL_KEY
from gridtide.sources.readings import filter_timed_readings
from gridtide.storage.lake import Lake
from gridtide.streaming.ledger import (
    READING_FIELDS,
    IntervalStateStore,
    build_ordered_value,
)
from gridtide.streaming.runner import start


def settlements(lake: Lake) -> IntervalStateStore:
    """Return the state store for each interval's first advance forecast and on-time actual."""
    return IntervalStateStore(lake, "settlements", F.min)


def start_settlements_stream(
    readings: DataFrame,
    lake: Lake,
    every: str | None = None,
    deadline: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Match advance forecasts with actuals received within ``deadline`` after the interval ends.

    Each side is kept in state until the other arrives. Unlike a stream-stream join, this exposes
    unmatched forecasts immediately and produces no extra matches for an interval's duplicates.
    """
    state_store = settlements(lake)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        state_store.record(state_store.changes(batch_df))

    received_at = F.col("received_at")
    end = F.col("to_ts")
    values_df = filter_timed_readings(readings).select(
        *INTERVAL_KEY,
        build_ordered_value(
            "intensity_actual", received_at.between(end, add_duration(end, deadline))
        ).alias("actual"),
        build_ordered_value("intensity_forecast", received_at < F.col("from_ts")).alias(
            "forecast"
        ),
    )
    return start(
        values_df.dropna(how="all", subset=READING_FIELDS),
        lake,
        "settlements",
        process_batch,
        every,
    )


def read_settlements(lake: Lake) -> DataFrame:
    """Return every advance forecast, with its actual and forecast error if it was settled."""
    forecast = F.col("forecast")
    actual = F.col("actual")
    forecasts_df = settlements(lake).read().filter(forecast.isNotNull())
    return forecasts_df.select(
        *INTERVAL_KEY,
        forecast["number"].alias("intensity_forecast"),
        forecast["received_at"].alias("forecast_at"),
        actual["number"].alias("intensity_actual"),
        actual["received_at"].alias("settled_at"),
        actual.isNotNull().alias("settled"),
        (forecast["number"] - actual["number"]).alias("forecast_error"),
    )
