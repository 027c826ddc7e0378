"""Accuracy metrics for assessing the published forecast as a fallback for missing actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.levels import INTENSITY_LEVELS
from gridtide.functions.numbers import floor_div
from gridtide.functions.times import HOUR, slot_date, slot_start
from gridtide.operators.blocks import with_bounded_windows
from gridtide.operators.dedup import last_non_null
from gridtide.operators.joins import null_safe_join
from gridtide.plans.silver import select_slots
from gridtide.schemas import INTERVAL_KEY, MEASURES, READING_ORDER, SERIES_KEY


def compute_monthly_accuracy(detail: DataFrame) -> DataFrame:
    """Compute error metrics (forecast minus actual) and level match rate per series and month."""
    actual = F.col("intensity_actual")
    forecast = F.col("intensity_forecast")
    error = forecast - actual
    same_level = INTENSITY_LEVELS.classify(actual) == INTENSITY_LEVELS.classify(
        forecast
    )
    return (
        detail.filter(F.col("from_ts").isNotNull() & error.isNotNull())
        .groupBy(*SERIES_KEY, "year", "month")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(same_level.cast("int")).alias("level_match_share"),
        )
    )


def compute_error_by_lead_time(readings: DataFrame) -> DataFrame:
    """Compute forecast error from typed readings, grouped by lead time in whole hours.

    Only forecasts received before the interval starts are scored. The ground truth is the latest
    actual received for that interval.
    """
    actual = F.col("intensity_actual")
    forecast = F.col("intensity_forecast")
    latest_actuals = (
        readings.filter(actual.isNotNull())
        .groupBy(*INTERVAL_KEY)
        .agg(last_non_null(actual, READING_ORDER).alias("truth"))
    )
    lead_micros = F.unix_micros("from_ts") - F.unix_micros("received_at")
    advance_forecasts = readings.filter(
        (lead_micros > 0) & forecast.isNotNull()
    ).dropDuplicates(["reading_id"])
    error = forecast - F.col("truth")
    return (
        null_safe_join(advance_forecasts, latest_actuals, INTERVAL_KEY)
        .groupBy(floor_div(lead_micros, HOUR).alias("lead_hours"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.count_distinct("series_id").alias("series_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def compute_load_shift_savings(
    detail: DataFrame, window_size: int = 4, n_rows: int | None = None
) -> DataFrame:
    """Compute the realized daily savings from shifting a load to the lowest-forecast window.

    Every window of ``window_size`` half-hour slots with complete forecasts is a candidate, which
    avoids look-ahead bias. Metrics use each window's mean actual and are null if the selected
    window is missing an actual. ``saving`` is relative to the day's average window with complete
    actuals, and ``regret`` is relative to the best one.
    """

    def build_window_means(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(0, window_size - 1)
        return {
            name: F.when(
                F.count(name).over(frame) == window_size, F.avg(name).over(frame)
            )
            for name in MEASURES
        }

    chosen_window = F.min(F.struct("intensity_forecast", "slot", "intensity_actual"))
    chosen_mean = chosen_window["intensity_actual"]
    return (
        with_bounded_windows(
            select_slots(detail),
            SERIES_KEY,
            "slot",
            build_window_means,
            after=window_size - 1,
            n_rows=n_rows,
        )
        .filter(F.col("intensity_forecast").isNotNull())
        .groupBy(*SERIES_KEY, slot_date(F.col("slot")).alias("date"))
        .agg(
            slot_start(chosen_window["slot"]).alias("chosen_from"),
            chosen_mean.alias("chosen_mean"),
            (F.avg("intensity_actual") - chosen_mean).alias("saving"),
            (chosen_mean - F.min("intensity_actual")).alias("regret"),
        )
    )
