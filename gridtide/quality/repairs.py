"""Repair planning: time ranges to request and silver days to recompute."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.functions.times import timestamp_lit, to_micros
from gridtide.operators.blocks import explode_range
from gridtide.plans.marks import incremental_windows
from gridtide.plans.silver import refine_intervals, summarize_days
from gridtide.quality.coverage import gaps
from gridtide.schemas import SERIES_KEY


def plan_requests(
    bronze_df: DataFrame,
    series_df: DataFrame,
    now: datetime,
    max_duration: timedelta = timedelta(days=7),
) -> DataFrame:
    """Plan collector requests for each series' incremental window (``due``) and each past ``gap``.

    Ranges are split into requests no longer than ``max_duration``.
    """
    windows_df = incremental_windows(bronze_df, series_df, now)
    due_df = windows_df.select(*SERIES_KEY, F.lit("due"), "window_from", "window_to")
    gaps_df = gaps(bronze_df).select(
        *SERIES_KEY, F.lit("gap"), "gap_from", F.least("gap_to", timestamp_lit(now))
    )
    start = F.unix_micros("start")
    end = F.unix_micros("end")
    chunk_micros = to_micros(max_duration)
    ranges_df = (
        due_df.union(gaps_df)
        .toDF(*SERIES_KEY, "reason", "start", "end")
        .filter(start < end)
    )
    chunk_start = start + F.col("piece") * chunk_micros
    return explode_range(
        ranges_df, "piece", F.lit(0), floor_div(end - start - 1, chunk_micros)
    ).select(
        *SERIES_KEY,
        "reason",
        F.timestamp_micros(chunk_start).alias("request_from"),
        F.timestamp_micros(F.least(chunk_start + chunk_micros, end)).alias(
            "request_to"
        ),
    )


def find_stale_days(
    bronze_df: DataFrame, daily_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find days whose stored daily aggregates differ from those recomputed from bronze.

    ``problem`` is ``missing`` (bronze only), ``orphaned`` (silver only) or ``outdated`` (mismatch).
    """
    metrics = F.struct("interval_count", "intensity_max", "intensity_mean")
    recomputed_df = summarize_days(refine_intervals(bronze_df)).select(
        *SERIES_KEY, "date", metrics.alias("fresh")
    )
    comparison_df = (
        daily_df.select(*SERIES_KEY, "date", metrics.alias("stored"))
        .unionByName(recomputed_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "date")
        .agg(F.max("stored").alias("stored"), F.max("fresh").alias("fresh"))
    )
    stored, fresh = F.col("stored"), F.col("fresh")
    is_outdated = (
        stored.dropFields("intensity_mean") != fresh.dropFields("intensity_mean")
    ) | (F.abs(stored["intensity_mean"] - fresh["intensity_mean"]) > tolerance)
    problem = (
        F.when(stored.isNull(), "missing")
        .when(fresh.isNull(), "orphaned")
        .when(is_outdated, "outdated")
    )
    return comparison_df.filter(problem.isNotNull()).select(
        *SERIES_KEY,
        "date",
        problem.alias("problem"),
        stored["interval_count"].alias("silver_count"),
        fresh["interval_count"].alias("bronze_count"),
    )
