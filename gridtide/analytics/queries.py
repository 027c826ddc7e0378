"""Query entry points that run the analytics against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.analytics import areas, forecasts, fuels, profiles, regrid, sequences
from gridtide.operators.columns import number_column
from gridtide.plans.queries import (
    count_history_rows,
    read_refined_history,
    read_typed_readings,
)
from gridtide.sources.landing import Landing
from gridtide.storage.lake import Lake

# Maps factor_pivot output columns to fuel names.
HEADLINE_FUELS = {
    "biomass": "biomass",
    "coal": "coal",
    "gas_peak": "gas (peak)",
    "link_no_2": "link no. 2",
    "solar": "solar",
    "wind": "wind",
}


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum for each half-hour slot."""
    n_rows = count_history_rows(spark, data_dir)
    return sequences.compute_rolling_stats(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )


def cleanest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's lowest-intensity two-hour window for scheduling a flexible load."""
    n_rows = count_history_rows(spark, data_dir)
    return sequences.find_cleanest_windows(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )


def high_intensity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive slots with high or very high intensity."""
    return sequences.find_high_episodes(read_refined_history(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intensity level transitions between consecutive slots."""
    n_rows = count_history_rows(spark, data_dir)
    return sequences.count_level_transitions(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify each series to a half-hourly grid, interpolating gaps of up to two hours."""
    n_rows = count_history_rows(spark, data_dir)
    return sequences.fill_gaps(read_refined_history(spark, data_dir), n_rows=n_rows)


def smoothed_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each series."""
    n_rows = count_history_rows(spark, data_dir)
    return sequences.smooth_exponentially(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )


def regrid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all intervals, including irregular ones, to half-hour slots."""
    return regrid.resample_to_half_hours(read_refined_history(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' intensity profile by weekday and hour."""
    return profiles.build_weekly_profile(read_refined_history(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means with day-over-day and week-over-week changes and a 7-day rolling mean."""
    return profiles.compute_daily_trend(read_refined_history(spark, data_dir))


def daily_series_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by ascending mean intensity each day."""
    return profiles.rank_series_by_day(read_refined_history(spark, data_dir))


def duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of intervals above each intensity threshold, per series."""
    return profiles.compute_exceedance(read_refined_history(spark, data_dir))


def area_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intensity by area and month, with subtotals."""
    register = Landing(spark, data_dir).register()
    return areas.rollup_by_area_month(read_refined_history(spark, data_dir), register)


def peak_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten intervals by intensity for each area and month."""
    register = Landing(spark, data_dir).register()
    return areas.get_peak_intervals(read_refined_history(spark, data_dir), register)


def area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' correlation with the mean of the other series in its area."""
    register = Landing(spark, data_dir).register()
    return areas.compute_peer_correlation(
        read_refined_history(spark, data_dir), register
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by local date, accounting for DST transitions."""
    register = Landing(spark, data_dir).register()
    return areas.summarize_local_days(read_refined_history(spark, data_dir), register)


def monthly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles per area from stored daily sketches."""
    register = Landing(spark, data_dir).register()
    sketch_table = areas.get_sketch_table(Lake.scratch(spark))
    sketch_table.replace(
        areas.build_daily_sketches(read_refined_history(spark, data_dir), register)
    )
    return areas.estimate_monthly_quantiles(sketch_table.read())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score published forecasts against actuals, per series and month."""
    return forecasts.compute_monthly_accuracy(read_refined_history(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time."""
    return forecasts.compute_error_by_lead_time(read_typed_readings(spark, data_dir))


def load_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings and regret from choosing each day's lowest-forecast two-hour window."""
    n_rows = count_history_rows(spark, data_dir)
    return forecasts.compute_load_shift_savings(
        read_refined_history(spark, data_dir), n_rows=n_rows
    )


def factor_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the catalogue from long to wide format and select the ``HEADLINE_FUELS`` columns."""
    entries = Landing(spark, data_dir).factor_entries()
    pivoted = fuels.store_wide_catalogue(Lake.scratch(spark), entries)
    fuel_cols = (
        number_column(pivoted, fuel).alias(name)
        for name, fuel in HEADLINE_FUELS.items()
    )
    return pivoted.select("series_id", *fuel_cols, "fuel_count")


def factor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each fuel's emission factor across series."""
    return fuels.spread(Landing(spark, data_dir).factor_entries())


def factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the emission factor history that full catalogue loads overwrite."""
    return fuels.build_factor_history(Landing(spark, data_dir).snapshots())


def fuels_cleaner_than_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fuels with an emission factor below each day's mean grid intensity."""
    snapshots = Landing(spark, data_dir).snapshots()
    return fuels.count_fuels_cleaner_than_grid(
        read_refined_history(spark, data_dir), snapshots
    )
