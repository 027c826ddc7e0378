"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.models import queries
from gridtide.models.baseline import compute_clipped_baselines
from gridtide.models.calibration import calibrate, calibration_table, estimate_actuals
from gridtide.models.day_ahead import predict_day
from gridtide.models.days import find_similar_days, centroid_table, cluster_day_shapes
from gridtide.models.duckdb_sql import COMPLETE_DAYS, SLOT_VALUES
from gridtide.models.regression import fit_ridge
from gridtide.models.shifts import detect_level_shifts
from gridtide.plans.queries import read_refined_history
from gridtide.plans.silver import refine_intervals
from tests.builders import HALF_HOUR, at, make_dataframe, stored, collect_sorted_rows
from tests.comparison import run_sql

MONDAY = at("2024-01-01 00:00")


def make_silver_detail(
    spark,
    actuals: dict[int, np.ndarray],
    forecasts: dict[int, np.ndarray] | None = None,
) -> DataFrame:
    """Build half-hourly silver detail rows starting on a Monday. NaN marks a missing value."""
    rows = [
        stored(
            0,
            series_id,
            MONDAY + slot * HALF_HOUR,
            actual,
            forecasts and forecasts[series_id][slot],
        )
        for series_id, values in actuals.items()
        for slot, actual in enumerate(values)
    ]
    return refine_intervals(make_dataframe(spark, "bronze_intervals", rows))


def make_synthetic_series(n_days: int, seed: int) -> np.ndarray:
    """Generate a series with daily seasonality, weekend dips, slow weather drift and noise."""
    rng = np.random.default_rng(seed)
    slots = np.arange(n_days * 48)
    weather = np.interp(
        slots, np.arange(n_days + 1) * 48, rng.normal(0, 0.06, n_days + 1)
    )
    weekend = np.where(slots // 48 % 7 >= 5, -0.25, 0)
    return 200 * np.exp(
        0.25 * np.sin(slots * np.pi / 24)
        + weekend
        + weather
        + rng.normal(0, 0.01, slots.size)
    )


@pytest.mark.parametrize(
    ("query", "key", "figure"),
    [
        (queries.estimate_missing_actuals, "from_ts", "estimated_actual"),
        (queries.day_ahead_forecast, "from_ts", "predicted_value"),
        (queries.similar_days, "position", "distance"),
        (queries.day_shape_clusters, "date", "distance"),
    ],
)
def test_edge_case_rows_produce_unique_keys_and_finite_values(
    spark, odd_data, query, key, figure
):
    result = query(spark, odd_data).toArrow().to_pandas()
    assert len(result) > 0 and not result.duplicated(["series_id", key]).any()
    assert np.isfinite(result[figure]).all()


def test_sigma_clipping_matches_in_single_task_and_distributed_modes(spark):
    samples = {
        1: [*range(20), *range(20), 60, 9999],
        2: [0.1] * 30,
        3: [7],
        4: [1e9, 1e9 + 1, 1e9 + 3],
    }
    expected = []
    for series_id, values in samples.items():
        inliers, passes = np.array(values, float), 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else np.nan
        expected.append(
            (
                series_id,
                passes,
                len(values) - len(inliers),
                len(inliers),
                inliers.mean(),
                stddev,
            )
        )
    for rows_per_task in (0, 1000):
        result = collect_sorted_rows(
            compute_clipped_baselines(
                make_silver_detail(spark, samples), rows_per_task=rows_per_task
            )
        )
        assert result[2] == (3, 0, 0, 1, 7, None)
        np.testing.assert_allclose(
            np.array(result, float), expected, rtol=1e-12, atol=1e-12
        )


def test_calibration_fits_on_training_split_only_and_persists_coefficients(spark, lake):
    forecast = np.arange(100.0, 130.0)
    actual = np.where(forecast < 124, 5 + 2 * forecast, 8 + 2 * forecast)
    detail_df = make_silver_detail(
        spark,
        {1: actual, 2: actual, 3: actual[:29]},
        {1: forecast, 2: forecast * 0, 3: forecast},
    )
    model_table = calibration_table(lake)
    scores = collect_sorted_rows(
        calibrate(detail_df, model_table), "series_id", "test_count", "calibrated_mae"
    )
    assert scores == [pytest.approx((1, 6, 3))]
    assert collect_sorted_rows(model_table.read()) == [pytest.approx((1, 24, 5, 2))]


def test_estimates_outperform_forecast_on_held_out_actuals(spark, medium_data):
    result = queries.estimate_missing_actuals(spark, medium_data).toArrow().to_pandas()
    slots = (
        run_sql(SLOT_VALUES, medium_data)
        .to_pandas()
        .dropna(subset="intensity_forecast")
    )
    assert len(result) == (slots.intensity_actual.isna() | (slots.slot % 11 == 0)).sum()
    assert np.isfinite(result.estimated_actual).all()
    holdout = result[result.held_out]
    predictions = holdout[["estimated_actual", "intensity_forecast"]]
    errors = predictions.sub(holdout.intensity_actual, axis=0).abs()
    assert len(holdout) > 1000
    assert errors.estimated_actual.median() <= 0.2 * errors.intensity_forecast.median()


def test_held_out_actuals_do_not_influence_estimates(spark):
    forecast = make_synthetic_series(8, seed=1)
    actual = forecast * 1.1 + np.random.default_rng(0).normal(0, 3, forecast.size)
    is_held_out = (int(MONDAY.timestamp()) // 1800 + np.arange(actual.size)) % 11 == 0

    def compute_estimates(values: np.ndarray) -> list[float]:
        result_df = estimate_actuals(
            make_silver_detail(spark, {1: values}, {1: forecast}), hold_out_every=11
        )
        return [
            estimate
            for _, estimate in collect_sorted_rows(
                result_df, "from_ts", "estimated_actual"
            )
        ]

    baseline = compute_estimates(actual)
    assert len(baseline) == is_held_out.sum()
    assert compute_estimates(
        np.where(is_held_out, actual * 1.3, actual)
    ) == pytest.approx(baseline, rel=1e-9)


def test_day_ahead_forecast_outperforms_mean_baseline(spark, medium_data):
    result = queries.day_ahead_forecast(spark, medium_data).toArrow().to_pandas()
    slots = run_sql(SLOT_VALUES, medium_data).to_pandas()
    train_slots = slots[
        slots.slot <= slots.groupby("series_id").slot.transform("max") - 48
    ]
    train_stats = train_slots.groupby("series_id").intensity_value.agg(
        ["count", "mean"]
    )
    assert result.groupby("series_id").size().to_dict() == dict.fromkeys(
        train_stats.index[train_stats["count"] >= 96], 48
    )
    assert np.isfinite(result.predicted_value).all()
    model_error = (result.predicted_value - result.intensity_value).abs().median()
    baseline_error = (
        (result.series_id.map(train_stats["mean"]) - result.intensity_value)
        .abs()
        .median()
    )
    assert model_error <= 0.5 * baseline_error


def test_backtest_does_not_leak_test_period_into_predictions(spark):
    series = {
        1: make_synthetic_series(9, seed=1),
        2: make_synthetic_series(4, seed=2)[:-7],
        3: make_synthetic_series(3, seed=3)[:-1],
    }
    series[2][5::48] = np.nan
    columns = ("series_id", "from_ts", "predicted_value")
    backtest = collect_sorted_rows(
        predict_day(make_silver_detail(spark, series), backtest=True), *columns
    )
    out_of_sample = collect_sorted_rows(
        predict_day(
            make_silver_detail(
                spark, {series_id: values[:-48] for series_id, values in series.items()}
            )
        ),
        *columns,
    )
    assert len(backtest) == 2 * 48
    assert [row[:2] for row in backtest] == [row[:2] for row in out_of_sample]
    assert [row[2] for row in backtest] == pytest.approx(
        [row[2] for row in out_of_sample], rel=1e-9
    )


def test_similar_days_returns_nearest_earlier_days(spark, medium_data):
    result = queries.similar_days(spark, medium_data).toArrow().to_pandas()
    days = run_sql(COMPLETE_DAYS, medium_data).to_pandas()
    vectors = np.stack(days.vector)
    for day in days.groupby("series_id").tail(1).itertuples():
        candidates = days.assign(distance=np.linalg.norm(vectors - day.vector, axis=1))
        earlier_days = candidates[days.date < day.date]
        expected = earlier_days.sort_values(["distance", "series_id", "date"]).head(5)
        matches = result[result.series_id == day.series_id].sort_values("position")
        assert set(matches.date) <= {day.date}
        assert list(matches.match_series_id) == list(expected.series_id)
        assert list(matches.match_date) == list(expected.date)
        assert list(matches.distance) == pytest.approx(list(expected.distance))


def test_similar_days_multilevel_search_is_near_optimal(spark, medium_data):
    days = run_sql(COMPLETE_DAYS, medium_data).to_pandas()
    cell_size = 20
    fanout = 24
    vectors = np.stack(days.vector)
    assert len(days) > cell_size * fanout
    result_df = find_similar_days(
        read_refined_history(spark, medium_data), cell_size=cell_size, fanout=fanout
    )
    matches = result_df.toArrow().to_pandas().sort_values("position")
    is_close = []
    for day in days.groupby("series_id").tail(1).itertuples():
        nearest_distances = np.sort(
            np.linalg.norm(vectors[days.date < day.date] - day.vector, axis=1)
        )[:5]
        is_close += list(
            matches.distance[matches.series_id == day.series_id]
            <= 1.2 * nearest_distances
        )
    assert np.mean(is_close) >= 0.95


@pytest.mark.parametrize(("n_examples", "weight"), [(0, 1), (10, 2), (90, 2.8)])
def test_ridge_shrinkage_toward_prior_decreases_with_sample_size(
    spark, n_examples, weight
):
    x = F.lit(5.0)
    prediction = fit_ridge(spark.range(n_examples), 3 * x, [x], prior=[1])
    assert spark.range(1).select(prediction).first()[0] == pytest.approx(5 * weight)


def test_shape_clusters_are_compact_and_stored_centroids_match_cluster_means(
    spark, lake, medium_data
):
    model_table = centroid_table(lake)
    result = (
        cluster_day_shapes(read_refined_history(spark, medium_data), model_table)
        .toArrow()
        .to_pandas()
    )
    days = run_sql(COMPLETE_DAYS, medium_data).to_pandas()
    days = days[days.vector.map(np.ptp) > 0].merge(result, how="outer", validate="1:1")
    shapes = np.stack(
        [(vector - vector.mean()) / vector.std() for vector in days.vector]
    )
    centroids = pd.DataFrame(shapes).groupby(days.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(
        [centroid for _, _, centroid in collect_sorted_rows(model_table.read())],
        centroids,
    )
    assert len(centroids) == 4
    assert np.allclose(days.distance, distances[np.arange(len(days)), days.cluster_id])
    assert (distances.argmin(axis=1) == days.cluster_id).mean() >= 0.98
    assert (days.distance**2).sum() <= 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("varied_days", [0, 1])
def test_clustering_handles_fewer_days_than_clusters(spark, lake, varied_days):
    detail_df = make_silver_detail(
        spark, {1: np.full(48, 5.0), 2: np.arange(47.0 + varied_days)}
    )
    assert (
        collect_sorted_rows(
            cluster_day_shapes(detail_df, centroid_table(lake)), "distance"
        )
        == [(0,)] * varied_days
    )


def test_detects_persistent_level_shifts_and_ignores_transient_anomalies(spark):
    series = {
        series_id: make_synthetic_series(35, seed=series_id)
        for series_id in range(1, 8)
    }
    series[1][800:] *= 1.4
    series[2][500:] *= 0.65
    series[2][1200:] *= 1.5
    series[3][700:730] *= 1.6
    series[4][[300, 900]] = 9999, 0
    series[5][600:640] = series[5][600]
    series[6][400:600] = np.nan
    result = collect_sorted_rows(
        detect_level_shifts(make_silver_detail(spark, series)),
        "series_id",
        "shift_ts",
        "relative_change",
    )
    injected_shifts = [(1, 800), (2, 500), (2, 1200)]
    assert [row[:2] for row in result] == [
        (series_id, MONDAY + slot * HALF_HOUR) for series_id, slot in injected_shifts
    ]
    assert [row[2] for row in result] == pytest.approx([0.4, -0.35, 0.5], abs=0.12)


def test_detects_persistent_drop_to_zero_and_ignores_multi_day_transients(spark):
    series = {
        n_days: make_synthetic_series(35, seed=n_days) for n_days in (0, 4, 5, 6, 10)
    }
    for n_days, values in series.items():
        values[600 : 600 + 48 * n_days] *= 1.5
    series[0][900:] = 0
    result = collect_sorted_rows(
        detect_level_shifts(make_silver_detail(spark, series)),
        "series_id",
        "shift_ts",
        "relative_change",
    )
    assert result == [(0, MONDAY + 900 * HALF_HOUR, pytest.approx(-1))]
