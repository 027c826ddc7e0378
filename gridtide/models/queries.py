"""Query entry points that run the models against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.models import baseline, calibration, day_ahead, days, shifts
from gridtide.plans.queries import count_history_rows, read_refined_history
from gridtide.storage.lake import Lake


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation, excluding outliers."""
    return baseline.compute_clipped_baselines(read_refined_history(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration of each series' forecast and evaluate it on the latest 20%."""
    model_table = calibration.calibration_table(Lake.scratch(spark))
    return calibration.calibrate(read_refined_history(spark, data_dir), model_table)


def estimate_missing_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing actuals, holding out every eleventh slot to measure the imputation error."""
    return calibration.estimate_actuals(
        read_refined_history(spark, data_dir), hold_out_every=11
    )


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the day-ahead forecast on each series' last 48 half-hour slots."""
    return day_ahead.predict_day(read_refined_history(spark, data_dir), backtest=True)


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier days most similar to each series' latest complete day."""
    n_rows = count_history_rows(spark, data_dir)
    return days.find_similar_days(read_refined_history(spark, data_dir), n_rows=n_rows)


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complete days into four clusters by shape."""
    model_table = days.centroid_table(Lake.scratch(spark))
    n_rows = count_history_rows(spark, data_dir)
    return days.cluster_day_shapes(
        read_refined_history(spark, data_dir), model_table, n_rows=n_rows
    )


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent shifts in each series' underlying level."""
    n_rows = count_history_rows(spark, data_dir)
    return shifts.detect_level_shifts(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )
