"""Streaming ingestion into the bronze and silver tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtide.plans.bronze import intervals_to_bronze
from gridtide.plans.merges import first_readings, insert_responses
from gridtide.plans.processing import extend_silver
from gridtide.storage.lake import Lake
from gridtide.streaming.runner import start

Clock = Callable[[], datetime]


def get_current_time() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def start_bronze_stream(
    responses: DataFrame,
    lake: Lake,
    every: str | None = None,
    clock: Clock = get_current_time,
) -> StreamingQuery:
    """Stream responses into bronze. No watermark applies, so late intervals are loaded too."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        insert_responses(lake, batch_df, clock())

    return start(responses, lake, "bronze", process_batch, every)


def start_silver_stream(
    readings: DataFrame,
    lake: Lake,
    every: str | None = None,
    clock: Clock = get_current_time,
) -> StreamingQuery:
    """Stream readings into silver detail and daily, using only each interval's first reading."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        now = clock()
        extend_silver(
            lake, intervals_to_bronze(first_readings(lake, batch_df), now), now
        )

    return start(readings, lake, "silver", process_batch, every)
