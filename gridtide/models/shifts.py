"""Detection of persistent level shifts (change points) in a series.

To rule out normal fluctuations, a shift must appear in the same direction on three time scales:

* within hours, net of the seasonal jump for that time of day and week. Weather acts more slowly;
* between the full day before and the full day after, which cancels daily seasonality;
* between the full week before and the full week after, which cancels weekly seasonality and
  averages out transients.

The old level must already hold at the start of the preceding week, and the new level must still
hold at the end of the following week. Two shifts that cancel out within two weeks are both dropped.

Changes are relative, so the actuals are transformed with the inverse hyperbolic sine, which behaves
like a logarithm for typical values but is also defined for zero and negative ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.times import SLOTS_PER_DAY, slot_start
from gridtide.operators.blocks import with_bounded_windows
from gridtide.operators.spans import merge_spans
from gridtide.plans.silver import select_slots
from gridtide.schemas import SERIES_KEY

# The three time scales, in half-hour slots.
BRIEF = 3
DAY = SLOTS_PER_DAY
WEEK = 7 * SLOTS_PER_DAY

STUCK_SLOTS = 4
SPIKE_RATIO = 1.5
# Below roughly this intensity, changes are measured as differences instead of ratios.
NEAR_ZERO = 10.0


def detect_level_shifts(
    detail_df: DataFrame,
    min_change: float = 0.18,
    min_score: float = 4.0,
    min_days: int = 2,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per shift with its timestamp, the weekly levels before and after, and a score.

    The jump must be a relative change of at least ``min_change``, and at least ``min_score`` times
    the series' mean slot-to-slot change. Each side needs at least ``min_days`` of actuals.
    """
    level = F.asinh(F.col("intensity_actual") / NEAR_ZERO).alias("level")
    levels_df = (
        select_slots(detail_df)
        .select(*SERIES_KEY, "slot", level)
        .dropna(subset="level")
    )
    stages = (_differences, _mask_faults, _short_term_changes, _day_offset_columns)
    features_df = with_bounded_windows(
        levels_df,
        SERIES_KEY,
        "slot",
        *stages,
        before=WEEK + DAY,
        after=WEEK + DAY,
        n_rows=n_rows,
    )
    features_df = features_df.withColumns(
        {
            "week_before": _mean_between_offsets("level", -WEEK, 0, min_days * DAY),
            "week_after": _mean_between_offsets("level", 0, WEEK, min_days * DAY),
        }
    )

    adjusted_jump = F.col("jump") - F.coalesce(
        _seasonal_jump(WEEK), _seasonal_jump(DAY), F.lit(0.0)
    )
    daily_change = _day_mean(0) - _day_mean(-1)
    weekly_change = F.col("week_after") - F.col("week_before")
    sign = F.signum(adjusted_jump)
    magnitude = F.abs(adjusted_jump)
    threshold = math.log1p(min_change)
    score = magnitude / F.greatest(
        _mean_between_offsets("wobble", -WEEK, WEEK, 1), F.lit(1e-3)
    )
    is_sudden = (
        (magnitude >= threshold)
        & (sign * F.col("jump") >= threshold / 2)
        & (score >= min_score)
    )
    endpoint_changes = _farthest_day_mean(1) - _day_mean(-1), _day_mean(
        0
    ) - _farthest_day_mean(-1)
    is_persistent = F.forall(
        F.array(daily_change, weekly_change, *endpoint_changes),
        lambda change: sign * change >= magnitude / 2,
    )
    candidate = F.struct(
        "wobble", "slot", "week_before", "week_after", score.alias("score")
    )
    candidates_df = features_df.filter(is_sudden & is_persistent).withColumn(
        "finding", candidate
    )

    # A shift flags several consecutive slots; keep the one with the largest single-step change.
    shifts_df = merge_spans(
        candidates_df,
        SERIES_KEY,
        F.col("slot"),
        F.col("slot") + DAY,
        {"finding": F.max},
    )
    level_before, level_after = (
        NEAR_ZERO * F.sinh(name) for name in ("week_before", "week_after")
    )
    return _drop_reversals(
        shifts_df.select(*SERIES_KEY, "finding.*"), weekly_change
    ).select(
        *SERIES_KEY,
        slot_start(F.col("slot")).alias("shift_ts"),
        level_before.alias("level_before"),
        level_after.alias("level_after"),
        F.try_divide(level_after - level_before, F.abs(level_before)).alias(
            "relative_change"
        ),
        "score",
    )


def _drop_reversals(shifts_df: DataFrame, change: Column) -> DataFrame:
    """Drop consecutive shifts that cancel out within two weeks.

    A series has at most one shift per day, so its window partition fits in a single task.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("slot")

    def is_reversal(offset: int) -> Column:
        other_change, other_slot = (
            F.lead(value, offset).over(window) for value in (change, "slot")
        )
        cancels_out = (
            F.abs(change + other_change)
            < F.least(F.abs(change), F.abs(other_change)) / 2
        )
        return F.coalesce(
            cancels_out & (F.abs(other_slot - F.col("slot")) <= 2 * WEEK), F.lit(False)
        )

    return shifts_df.withColumn("undone", is_reversal(1) | is_reversal(-1)).filter(
        ~F.col("undone")
    )


def _differences(window: WindowSpec) -> dict[str, Column]:
    return {"rise": F.col("level") - F.lag("level").over(window)}


def _mask_faults(window: WindowSpec) -> dict[str, Column]:
    """Null out stuck meter readings and isolated spikes, whose recovery would look like a shift.

    A run of zeros is not treated as a stuck meter, since it is valid for a zero-emission grid.
    """
    abs_diff = F.abs("rise")
    max_diff_before = F.max(abs_diff).over(window.rangeBetween(2 - STUCK_SLOTS, 0))
    max_diff_after = F.max(abs_diff).over(window.rangeBetween(1, STUCK_SLOTS - 1))
    is_spike = F.least(abs_diff, F.lead(abs_diff).over(window)) > math.log(SPIKE_RATIO)
    is_not_stuck = ((max_diff_before > 0) & (max_diff_after > 0)) | (
        F.col("level") == 0
    )
    return {"level": F.when(is_not_stuck & ~is_spike, F.col("level"))}


def _short_term_changes(window: WindowSpec) -> dict[str, Column]:
    lookback = window.rangeBetween(-BRIEF, -1)
    lookahead = window.rangeBetween(0, BRIEF - 1)
    return {
        "wobble": F.abs(
            F.col("level") - F.last("level", ignorenulls=True).over(lookback)
        ),
        "jump": F.avg("level").over(lookahead) - F.avg("level").over(lookback),
    }


def _day_offset_columns(window: WindowSpec) -> dict[str, Column]:
    """Build jump, running sum and running count columns at whole-day offsets in both directions.

    Subtracting running totals takes constant time per row, unlike sliding window frames.
    """
    columns = {}
    for offset in range(-WEEK, WEEK + 1, DAY):
        running_window = window.rangeBetween(Window.unboundedPreceding, offset - 1)
        if abs(offset) in (DAY, WEEK):
            columns[f"jump {offset}"] = F.max("jump").over(
                window.rangeBetween(offset, offset)
            )
        for name in ("level", "wobble") if abs(offset) == WEEK else ("level",):
            columns[f"{name} sum {offset}"] = F.coalesce(
                F.sum(name).over(running_window), F.lit(0.0)
            )
            columns[f"{name} count {offset}"] = F.count(name).over(running_window)
    return columns


def _mean_between_offsets(name: str, start: int, end: int, min_count: int) -> Column:
    """Return the mean over slot offsets ``[start, end)``, or null with fewer than ``min_count`` values."""
    total, count = (
        F.col(f"{name} {stat} {end}") - F.col(f"{name} {stat} {start}")
        for stat in ("sum", "count")
    )
    return F.when(count >= min_count, total / count)


def _day_mean(day: int) -> Column:
    return _mean_between_offsets("level", day * DAY, (day + 1) * DAY, DAY // 4)


def _farthest_day_mean(direction: int) -> Column:
    """Return the mean level of the farthest day with enough data in the next or previous week."""
    day_offsets = range(6, -1, -1) if direction > 0 else range(-7, 0)
    return F.coalesce(*map(_day_mean, day_offsets))


def _seasonal_jump(period: int) -> Column:
    jumps = [F.col(f"jump {offset}") for offset in (-period, period)]
    return F.coalesce(sum(jumps) / 2, *jumps)
