"""Calibrate published forecasts against actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.numbers import finite_or_null, floor_div
from gridtide.functions.times import slot_start
from gridtide.models.regression import fit_ridge
from gridtide.operators.blocks import (
    BLOCK_SIZE,
    with_bounded_windows,
    with_running_totals,
)
from gridtide.operators.joins import null_safe_join
from gridtide.plans.silver import select_slots
from gridtide.schemas import MEASURES, SERIES_KEY
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import materialize, materialize_with_aggregate
from gridtide.storage.tables import Table

# Values outside this range, in gCO2/kWh, are treated as invalid and excluded from training.
PLAUSIBLE_RANGE = (0, 1000)
MIN_PAIRS = 24

# Number of half-hour slots on each side of a slot that contribute to its estimate.
WINDOW_RADIUS_SLOTS = 6


def calibration_table(lake: Lake) -> Table:
    """Return the table of per-series linear calibration coefficients."""
    schema = "series_id bigint, train_count bigint, intercept double, slope double"
    return lake.table("models", "forecast_calibration", schema, keys=SERIES_KEY)


def fit_calibration_lines(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of actual on forecast for each series.

    Series with fewer than ``MIN_PAIRS`` pairs or a constant forecast are skipped.
    """
    actual, forecast = map(F.col, MEASURES)
    return (
        pairs.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("train_count"),
            F.regr_intercept(actual, forecast).alias("intercept"),
            F.regr_slope(actual, forecast).alias("slope"),
            (F.min(forecast) < F.max(forecast)).alias("varied"),
        )
        .filter(F.col("varied") & (F.col("train_count") >= MIN_PAIRS))
        .drop("varied")
    )


def calibrate(
    detail: DataFrame, model_table: Table, train_percent: int = 80
) -> DataFrame:
    """Fit, store and evaluate each series' calibration using a chronological train/test split."""
    actual, forecast = map(F.col, MEASURES)
    pairs = (
        select_slots(detail).filter(_is_plausible_pair()).withColumn("pairs", F.lit(1))
    )
    with_counts = with_running_totals(
        pairs, SERIES_KEY, "slot", floor_div(F.col("slot"), BLOCK_SIZE), ["pairs"]
    )
    is_train = F.col("pairs_before") < floor_div(
        F.col("pairs_total") * train_percent, 100
    )
    split = materialize(
        with_counts.select(*SERIES_KEY, *MEASURES, is_train.alias("trains"))
    )
    model_table.replace(fit_calibration_lines(split.filter("trains")))
    return (
        null_safe_join(split.filter(~F.col("trains")), model_table.read(), SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("train_count").alias("train_count"),
            F.count("*").alias("test_count"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            F.avg(F.abs(forecast - actual)).alias("raw_mae"),
            F.avg(F.abs(_calibrated_forecast() - actual)).alias("calibrated_mae"),
        )
    )


def estimate_actuals(detail: DataFrame, hold_out_every: int | None = None) -> DataFrame:
    """Impute an ``estimated_actual`` for every slot that has a forecast but no actual.

    The forecast is calibrated per series and then corrected using residuals from nearby slots, with
    weights fitted across all series. If ``hold_out_every`` is n, the actual of every nth slot is
    masked before any fitting and also estimated, so the error can be measured.
    """
    actual, forecast = map(F.col, MEASURES)
    is_held_out = (
        F.lit(False) if hold_out_every is None else F.col("slot") % hold_out_every == 0
    )
    masked = select_slots(detail).select(
        *SERIES_KEY,
        "slot",
        forecast,
        F.when(is_held_out, actual).alias("hidden"),
        F.when(~is_held_out, actual).alias("intensity_actual"),
    )
    masked, n_rows = materialize_with_aggregate(masked, F.count("*"))
    expected = F.col("expected")
    is_inlier = _is_plausible_pair() & (F.abs(actual - expected) <= F.abs(expected) / 2)
    calibrated = (
        null_safe_join(
            masked,
            fit_calibration_lines(masked.filter(_is_plausible_pair())),
            SERIES_KEY,
            "left",
        )
        .select(
            *masked.columns,
            F.coalesce(_calibrated_forecast(), forecast).alias("expected"),
        )
        .withColumn("credible", F.when(is_inlier, actual))
    )
    residual = F.col("credible") - expected

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        observation = F.struct("slot", "credible", residual.alias("miss"))
        return {
            "previous": F.lag(observation).over(window),
            "following": F.lead(observation).over(window),
            "miss_before": F.avg(residual).over(
                window.rangeBetween(-WINDOW_RADIUS_SLOTS, -1)
            ),
            "miss_after": F.avg(residual).over(
                window.rangeBetween(1, WINDOW_RADIUS_SLOTS)
            ),
        }

    windowed = with_bounded_windows(
        calibrated,
        SERIES_KEY,
        "slot",
        build_window_columns,
        before=WINDOW_RADIUS_SLOTS,
        after=WINDOW_RADIUS_SLOTS,
        n_rows=n_rows,
    )
    with_features = windowed.filter(forecast.isNotNull()).select(
        *calibrated.columns, *_residual_features()
    )
    model_input = materialize(with_features)
    features = [F.col("far_miss"), F.col("near_miss"), F.col("bridge")]
    correction = fit_ridge(
        model_input.filter(residual.isNotNull()), residual, features, prior=[0, 1, 0]
    )
    return model_input.filter(actual.isNull()).select(
        *SERIES_KEY,
        slot_start(F.col("slot")).alias("from_ts"),
        F.col("hidden").isNotNull().alias("held_out"),
        F.col("hidden").alias("intensity_actual"),
        forecast,
        F.coalesce(finite_or_null(expected + correction), forecast).alias(
            "estimated_actual"
        ),
    )


def _residual_features() -> list[Column]:
    """Build three estimates of the residual (actual minus expected).

    They are the mean residual over the window, the mean residual of the two adjacent slots, and the
    linear interpolation of those slots' actuals minus the expected value. Each falls back to the
    previous estimate when null.
    """

    def get_adjacent(field: str) -> list[Column]:
        neighbours = F.col("previous"), F.col("following")
        return [
            F.when(F.abs(row["slot"] - F.col("slot")) == 1, row[field])
            for row in neighbours
        ]

    def mean_or_default(values: list[Column], default: Column) -> Column:
        return F.coalesce(sum(values) / 2, *values, default)

    window_residual = mean_or_default(
        [F.col("miss_before"), F.col("miss_after")], F.lit(0.0)
    )
    adjacent_residual = mean_or_default(get_adjacent("miss"), window_residual)
    interpolated_residual = F.coalesce(
        sum(get_adjacent("credible")) / 2 - F.col("expected"), adjacent_residual
    )
    return [
        window_residual.alias("far_miss"),
        adjacent_residual.alias("near_miss"),
        interpolated_residual.alias("bridge"),
    ]


def _is_plausible_pair() -> Column:
    actual, forecast = map(F.col, MEASURES)
    return actual.between(*PLAUSIBLE_RANGE) & forecast.between(*PLAUSIBLE_RANGE)


def _calibrated_forecast() -> Column:
    return F.col("intercept") + F.col("slope") * F.col("intensity_forecast")
