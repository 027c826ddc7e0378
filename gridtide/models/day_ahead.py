"""Day-ahead forecasting: predict each series' next 48 half-hour slots from its own history.

A prediction is the series' seasonal baseline for that time of day, plus a correction for the
previous day's residuals and for weekends. Baselines are medians, which are robust to spikes, and
are recomputed for every four-week period. The correction weights are fitted across all series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.numbers import finite_or_null, floor_div
from gridtide.functions.times import SLOTS_PER_DAY, slot_date, slot_of_day, slot_start
from gridtide.models.calibration import PLAUSIBLE_RANGE
from gridtide.models.regression import fit_ridge
from gridtide.operators.blocks import repartition_for_sort
from gridtide.operators.joins import null_safe_join
from gridtide.plans.silver import select_slots
from gridtide.schemas import SERIES_KEY
from gridtide.storage.scratch import materialize, materialize_with_aggregate

SEASON_DAYS = 28
CLOSING_SLOTS = 5


def predict_day(
    detail_df: DataFrame, backtest: bool = False, min_values: int = 96
) -> DataFrame:
    """Return ``predicted_value`` for 48 slots of each series with at least ``min_values`` of history.

    The forecast starts after the series' latest slot. With ``backtest`` it ends at that slot
    instead: the stored values are held out and returned with the predictions as ``intensity_value``.
    """
    value = F.col("intensity_value")
    day = F.col("day")
    baseline = F.col("typical")
    series_df, n_rows = materialize_with_aggregate(
        select_slots(detail_df).select(*SERIES_KEY, "slot", value), F.count("*")
    )
    aligned_df = _align_to_forecast_start(series_df, backtest)
    observed_df = aligned_df.filter((day < 0) & value.isNotNull())
    season_keys = [*SERIES_KEY, "season"]
    history_df = materialize(
        repartition_for_sort(
            observed_df.withColumn("season", floor_div(day, SEASON_DAYS)),
            season_keys,
            n_rows,
        )
        .withColumn(
            "typical", F.median(value).over(Window.partitionBy(*season_keys, "step"))
        )
        .withColumn("excess", value - baseline)
        .drop("season")
    )
    # Use a shuffle hash join to avoid sorting the 48 half-hourly rows of each day.
    residuals_df = materialize(
        _compute_previous_day_residuals(history_df, n_rows)
    ).hint("shuffle_hash")

    max_residual = F.greatest(F.abs("excess"), F.abs("daylong"), F.abs("closing"))
    is_inlier = baseline.between(*PLAUSIBLE_RANGE) & (max_residual <= baseline / 2)
    train_df = null_safe_join(history_df, residuals_df, [*SERIES_KEY, "day"]).filter(
        is_inlier
    )
    correction = fit_ridge(
        train_df, F.col("excess"), _build_features(), prior=[0.5, 0, 0, 0, 0, 0]
    )

    holdout_df = aligned_df.filter(day == 0).select(*SERIES_KEY, "step", value)
    horizon_df = null_safe_join(
        _compute_seasonal_profile(history_df, min_values),
        residuals_df.filter(day == 0),
        SERIES_KEY,
        "left",
    )
    return horizon_df.join(holdout_df, [*SERIES_KEY, "step"], "left").select(
        *SERIES_KEY,
        slot_start(F.col("slot")).alias("from_ts"),
        value,
        F.coalesce(finite_or_null(baseline + correction), baseline).alias(
            "predicted_value"
        ),
    )


def _align_to_forecast_start(series_df: DataFrame, backtest: bool) -> DataFrame:
    """Add each slot's ``day`` and ``step`` within the day, relative to the first forecast slot."""
    forecast_start = F.max("slot") + 1 - (SLOTS_PER_DAY if backtest else 0)
    origins_df = (
        series_df.groupBy(*SERIES_KEY)
        .agg(forecast_start.alias("origin"))
        .hint("shuffle_hash")
    )
    offset = F.col("slot") - F.col("origin")
    return null_safe_join(series_df, origins_df, SERIES_KEY).withColumns(
        {"day": floor_div(offset, SLOTS_PER_DAY), "step": slot_of_day(offset)}
    )


def _compute_previous_day_residuals(history_df: DataFrame, n_rows: int) -> DataFrame:
    """Compute the previous day's median residual: overall (``daylong``) and at its end (``closing``)."""
    closing_residual = F.when(
        F.col("step") >= SLOTS_PER_DAY - CLOSING_SLOTS, F.col("excess")
    )
    # A median gains nothing from map-side aggregation, so shuffle the raw rows (at most 48 per key).
    shifted_df = repartition_for_sort(
        history_df.withColumn("day", F.col("day") + 1), [*SERIES_KEY, "day"], n_rows
    )
    return shifted_df.groupBy(*SERIES_KEY, "day").agg(
        F.median("excess").alias("daylong"), F.median(closing_residual).alias("closing")
    )


def _compute_seasonal_profile(history_df: DataFrame, min_values: int) -> DataFrame:
    """Return the latest baseline for each of the 48 steps, filling missing steps with their mean."""
    steps_df = history_df.groupBy(*SERIES_KEY, "origin", "step").agg(
        F.count("*").alias("values"), F.max_by("typical", "day").alias("typical")
    )
    profiles_df = steps_df.groupBy(*SERIES_KEY, "origin").agg(
        F.sum("values").alias("values"),
        F.avg("typical").alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("step", "typical"))).alias(
            "profile"
        ),
    )
    step = F.col("step")
    return (
        profiles_df.filter(F.col("values") >= min_values)
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS_PER_DAY - 1))),
        )
        .select(
            *SERIES_KEY,
            step,
            (F.col("origin") + step).alias("slot"),
            F.coalesce(F.try_element_at("profile", step), "overall").alias("typical"),
        )
    )


def _build_features() -> list[Column]:
    """Build features for the previous day's residuals, their decay by step, and weekend effects."""

    def weekend_feature(slot: Column) -> Column:
        return F.when(F.weekday(slot_date(slot)) >= 5, F.col("typical")).otherwise(0.0)

    slot, step = F.col("slot"), F.col("step")
    daily_resid = F.coalesce("daylong", F.lit(0.0))
    closing_resid = F.coalesce("closing", daily_resid)
    prev_day_end = slot - step - 1
    return [
        closing_resid,
        closing_resid * step,
        daily_resid,
        daily_resid * step,
        weekend_feature(slot),
        weekend_feature(prev_day_end),
    ]
