"""Resample intervals of any length and alignment to half-hour slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.functions.times import HALF_HOUR, MINUTE, slot_start
from gridtide.operators.blocks import explode_range
from gridtide.schemas import SERIES_KEY


def resample_to_half_hours(detail: DataFrame) -> DataFrame:
    """Compute the time-weighted mean of the intervals overlapping each half-hour slot.

    Includes the long, short and misaligned intervals that slot-based analytics skip.
    ``reported_minutes`` is below 30 for a partially covered slot and can exceed 30 when intervals
    overlap.
    """
    start = F.unix_micros("from_ts")
    end = F.unix_micros("to_ts")
    value = F.col("intensity_value")
    slot = F.col("slot")
    valid_intervals = detail.filter((start < end) & value.isNotNull())
    overlap_micros = F.least(end, (slot + 1) * HALF_HOUR) - F.greatest(
        start, slot * HALF_HOUR
    )
    return (
        explode_range(
            valid_intervals,
            "slot",
            floor_div(start, HALF_HOUR),
            floor_div(end - 1, HALF_HOUR),
        )
        .select(
            *SERIES_KEY,
            slot_start(slot).alias("from_ts"),
            value,
            (overlap_micros / MINUTE).alias("minutes"),
        )
        .groupBy(*SERIES_KEY, "from_ts")
        .agg(
            (F.sum(value * F.col("minutes")) / F.sum("minutes")).alias(
                "intensity_value"
            ),
            F.sum("minutes").alias("reported_minutes"),
            F.count("*").alias("interval_count"),
        )
    )
