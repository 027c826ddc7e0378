"""Analytics by area and local calendar day, based on joins with the series register.

The register grows with the data, so these joins do not use a broadcast hint.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.times import (
    minutes_between,
    month_parts,
    utc_date,
    utc_midnight,
)
from gridtide.operators.joins import null_safe_join
from gridtide.plans.silver import (
    filter_dated_values,
    value_aggregates,
    select_slot_values,
)
from gridtide.schemas import INTERVAL_KEY, SERIES_KEY
from gridtide.storage.lake import Lake
from gridtide.storage.tables import Table

TAIL_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def add_area(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add each row's ``area``, which is null for an unregistered series."""
    return null_safe_join(df, register.select(*SERIES_KEY, "area"), SERIES_KEY, "left")


def rollup_by_area_month(detail: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate intervals by area and month, with year and area subtotals and a grand total.

    Pre-aggregates by series and month to reduce the rows that are joined and expanded by the rollup.
    """
    monthly_stats = (
        filter_dated_values(detail)
        .groupBy(*SERIES_KEY, "year", "month")
        .agg(
            F.sum("intensity_value").alias("total"),
            F.max("intensity_value").alias("peak"),
            F.count("*").alias("intervals"),
        )
    )
    grain = (
        F.when(F.grouping("area") == 1, "total")
        .when(F.grouping("year") == 1, "area")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    metrics = {
        "series_count": F.count_distinct("series_id"),
        "intensity_mean": F.sum("total") / F.sum("intervals"),
        "intensity_max": F.max("peak"),
        "interval_count": F.sum("intervals"),
    }
    return (
        add_area(monthly_stats, register)
        .rollup("area", "year", "month")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "area", "year", "month", *metrics)
    )


def get_peak_intervals(
    detail: DataFrame, register: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` intervals by intensity for each area and month.

    Ties are broken by the lowest ``row_id``, or by interval key if that column is absent. Spark
    applies the limit within each task before the shuffle, so large areas do not skew it.
    """
    tiebreakers = ["row_id"] if "row_id" in detail.columns else list(INTERVAL_KEY)
    window = Window.partitionBy("area", "year", "month").orderBy(
        F.desc("intensity_value"), *tiebreakers
    )
    return (
        add_area(filter_dated_values(detail), register)
        .withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= top_n)
        .select(
            "area",
            "year",
            "month",
            F.col("position").cast("long"),
            *INTERVAL_KEY,
            "intensity_value",
        )
    )


def compute_peer_correlation(detail: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each series' Pearson correlation with the mean of the other series in its area.

    The leave-one-out mean is derived by subtracting the series' own value from the area total for
    each slot, which avoids a pairwise self-join.
    """
    value = F.col("intensity_value")
    peer_mean = F.col("peer_mean")
    area_slots = null_safe_join(
        select_slot_values(detail),
        register.select(*SERIES_KEY, "area").dropna(),
        SERIES_KEY,
    )
    area_totals = (
        area_slots.groupBy("area", "slot")
        .agg(F.sum(value).alias("total"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    # Subtracting from the total introduces floating-point error, which must not count as variance.
    tolerance = 1e-12 * F.max(F.abs(value) + F.abs(peer_mean))
    both_vary = (F.max(value) > F.min(value)) & (
        F.max(peer_mean) - F.min(peer_mean) > tolerance
    )
    pearson = F.try_divide(
        F.covar_pop(value, peer_mean), F.stddev_pop(value) * F.stddev_pop(peer_mean)
    )
    return (
        null_safe_join(area_slots, area_totals, ["area", "slot"])
        .withColumn("peer_mean", (F.col("total") - value) / (F.col("members") - 1))
        .groupBy(*SERIES_KEY, "area")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(F.abs(value - peer_mean)).alias("mean_distance"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )


def summarize_local_days(detail: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate each series by local date, using UTC if its time zone is missing or invalid."""
    tz, date = F.col("time_zone"), F.col("local_date")
    detail_with_tz = null_safe_join(
        detail.filter(F.col("from_ts").isNotNull()),
        register.filter(_has_iana_zone()).select(*SERIES_KEY, tz),
        SERIES_KEY,
        "left",
    ).fillna({"time_zone": "UTC"})
    day_start, day_end = (
        F.to_utc_timestamp(utc_midnight(day), tz) for day in (date, date + 1)
    )
    return (
        detail_with_tz.withColumn(
            "local_date", utc_date(F.from_utc_timestamp("from_ts", tz))
        )
        .groupBy(*SERIES_KEY, date, tz)
        .agg(
            (minutes_between(day_start, day_end) / 60).alias("day_hours"),
            *value_aggregates(),
        )
    )


def get_sketch_table(lake: Lake) -> Table:
    """Return the table of quantile sketches, keyed by area and date."""
    return lake.table(
        "summaries",
        "area_day_sketches",
        "area string, date string, value_count bigint, sketch binary, year int, month int",
        keys=("area", "date"),
        partition_by=("year", "month"),
    )


def build_daily_sketches(
    detail: DataFrame, register: DataFrame, sketch_size: int = 400
) -> DataFrame:
    """Build a KLL sketch per area and day, by default a few KB with about 0.7% rank error."""
    sketches = (
        add_area(filter_dated_values(detail), register)
        .groupBy("area", "date")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_double("intensity_value", sketch_size).alias("sketch"),
        )
    )
    return sketches.withColumns(month_parts(F.col("date")))


def estimate_monthly_quantiles(
    sketches: DataFrame, quantiles: Mapping[str, float] = TAIL_QUANTILES
) -> DataFrame:
    """Estimate quantiles per area and month by merging the daily sketches."""
    monthly_sketches = sketches.groupBy("area", "year", "month").agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quantile_cols = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
        for name, probability in quantiles.items()
    }
    return monthly_sketches.withColumns(quantile_cols).drop("sketch")


def _has_iana_zone() -> Column:
    """Check that ``time_zone`` is an IANA name that Spark supports.

    Both checks are needed: Spark also accepts offsets and abbreviations, and may not recognize the
    newest IANA names.
    """
    is_iana_name = F.expr(f"time_zone IN ({_quoted_iana_names()})")
    probe_ts = F.try_make_timestamp_ltz(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), F.col("time_zone")
    )
    return F.when(is_iana_name, probe_ts.isNotNull())


@cache
def _quoted_iana_names() -> str:
    return ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))
