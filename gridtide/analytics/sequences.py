"""Time series analytics over consecutive half-hour slots.

Each series is partitioned into time blocks, so no single task has to process a whole series.
``n_rows`` is an approximate upper bound on the input row count, used to keep tasks small at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.levels import INTENSITY_LEVELS
from gridtide.functions.times import SLOTS_PER_DAY, slot_date, slot_start
from gridtide.operators.blocks import (
    explode_range,
    with_bounded_windows,
    with_next_values,
)
from gridtide.operators.smoothing import with_exponential_mean
from gridtide.operators.spans import merge_spans
from gridtide.plans.silver import select_slots, select_slot_values
from gridtide.schemas import MEASURES, SERIES_KEY


def compute_rolling_stats(
    detail: DataFrame, window_size: int = SLOTS_PER_DAY, n_rows: int | None = None
) -> DataFrame:
    """Compute the rolling count, mean and maximum over the trailing ``window_size`` slots."""

    def build_rolling_cols(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - window_size, 0)
        return {
            "rolling_count": F.count("intensity_value").over(frame),
            "rolling_mean": F.avg("intensity_value").over(frame),
            "rolling_max": F.max("intensity_value").over(frame),
        }

    rolling_stats = with_bounded_windows(
        select_slots(detail).drop(*MEASURES),
        SERIES_KEY,
        "slot",
        build_rolling_cols,
        before=window_size - 1,
        n_rows=n_rows,
    )
    return _slot_to_timestamp(rolling_stats)


def find_cleanest_windows(
    detail: DataFrame, window_size: int = 4, n_rows: int | None = None
) -> DataFrame:
    """Find the ``window_size`` consecutive slots with the lowest mean intensity per series and day.

    Windows are assigned to their start date. Ties are broken by the earliest start.
    """

    def build_window_mean(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(0, window_size - 1)
        is_complete = F.count("intensity_value").over(frame) == window_size
        return {"mean": F.when(is_complete, F.avg("intensity_value").over(frame))}

    slot_values = select_slot_values(detail)
    best_window = F.min(F.struct("mean", "slot"))
    return (
        with_bounded_windows(
            slot_values,
            SERIES_KEY,
            "slot",
            build_window_mean,
            after=window_size - 1,
            n_rows=n_rows,
        )
        .filter(F.col("mean").isNotNull())
        .groupBy(*SERIES_KEY, slot_date(F.col("slot")).alias("date"))
        .agg(
            slot_start(best_window["slot"]).alias("window_from"),
            slot_start(best_window["slot"] + window_size).alias("window_to"),
            best_window["mean"].alias("window_mean"),
            F.count("*").alias("candidate_count"),
        )
    )


def find_high_episodes(detail: DataFrame, threshold: float = 200) -> DataFrame:
    """Find runs of consecutive slots above ``threshold`` (by default, level ``high`` or above)."""
    slot = F.col("slot")
    value = F.col("intensity_value")
    peak = F.struct(value.alias("value"), (-slot).alias("earliness"))
    high_slots = (
        select_slot_values(detail).filter(value > threshold).withColumn("peak", peak)
    )
    episodes = merge_spans(
        high_slots,
        SERIES_KEY,
        slot,
        slot + 1,
        {"intensity_value": F.sum, "peak": F.max},
    )
    slot_count = F.col("span_to") - F.col("span_from")
    return episodes.select(
        *SERIES_KEY,
        slot_start(F.col("span_from")).alias("episode_from"),
        slot_start(F.col("span_to")).alias("episode_to"),
        slot_count.alias("slot_count"),
        (value / slot_count).alias("intensity_mean"),
        F.col("peak.value").alias("intensity_max"),
        slot_start(-F.col("peak.earliness")).alias("peak_ts"),
    )


def count_level_transitions(detail: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Count intensity level transitions between consecutive slots, per series."""

    def build_next_level(window: WindowSpec) -> dict[str, Column]:
        next_row = F.lead(F.struct("slot", "level")).over(window)
        return {
            "to_level": F.when(next_row["slot"] == F.col("slot") + 1, next_row["level"])
        }

    level = INTENSITY_LEVELS.classify(F.col("intensity_value")).alias("level")
    slot_levels = select_slots(detail).select(*SERIES_KEY, "slot", level)
    counts = (
        with_bounded_windows(
            slot_levels, SERIES_KEY, "slot", build_next_level, after=1, n_rows=n_rows
        )
        .filter(F.col("to_level").isNotNull())
        .groupBy(*SERIES_KEY, F.col("level").alias("from_level"), "to_level")
        .agg(F.count("*").alias("transition_count"))
    )
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy(*SERIES_KEY, "from_level")
    )
    return counts.withColumn(
        "transition_share", F.col("transition_count") / outgoing_total
    )


def fill_gaps(
    detail: DataFrame, max_gap: int = 4, n_rows: int | None = None
) -> DataFrame:
    """Add each series' missing slots, linearly interpolating gaps of up to ``max_gap`` slots."""
    slot = F.col("slot")
    value = F.col("intensity_value")
    step = F.col("step")
    slots_to_next = F.coalesce(F.col("next_slot") - slot, F.lit(1))
    slot_values = select_slot_values(detail)
    slots_with_next = with_next_values(
        slot_values, SERIES_KEY, "slot", ["slot", "intensity_value"], n_rows=n_rows
    )
    is_short_gap = slots_to_next - 1 <= max_gap
    interpolated = (
        value + (F.col("next_intensity_value") - value) * step / slots_to_next
    )
    origin = (
        F.when(step == 0, "reported")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return explode_range(slots_with_next, "step", F.lit(0), slots_to_next - 1).select(
        *SERIES_KEY,
        slot_start(slot + step).alias("from_ts"),
        F.when(step == 0, value)
        .when(is_short_gap, interpolated)
        .alias("intensity_value"),
        origin.alias("origin"),
    )


def smooth_exponentially(
    detail: DataFrame, alpha: float = 0.1, n_rows: int | None = None
) -> DataFrame:
    """Compute the exponential moving average of non-null slot values, with no decay across gaps."""
    smoothed = with_exponential_mean(
        select_slot_values(detail),
        SERIES_KEY,
        "slot",
        "intensity_value",
        alpha,
        n_rows=n_rows,
    )
    return _slot_to_timestamp(smoothed)


def _slot_to_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", slot_start(F.col("slot"))).withColumnRenamed(
        "slot", "from_ts"
    )
