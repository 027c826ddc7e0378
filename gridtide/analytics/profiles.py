"""Per-series daily trends and rankings, weekly profiles and exceedance curves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.times import epoch_day_to_date, utc_date
from gridtide.operators.blocks import with_bounded_windows
from gridtide.operators.positions import with_rank
from gridtide.plans.silver import filter_dated_values, value_aggregates
from gridtide.schemas import SERIES_KEY
from gridtide.storage.scratch import materialize


def compute_daily_means(detail: DataFrame) -> DataFrame:
    """Compute ``intensity_mean`` per series and UTC epoch ``day``, omitting days with no values."""
    day = F.unix_date(utc_date(F.col("from_ts"))).alias("day")
    mean = F.avg("intensity_value").alias("intensity_mean")
    return filter_dated_values(detail).groupBy(*SERIES_KEY, day).agg(mean)


def build_weekly_profile(detail: DataFrame) -> DataFrame:
    """Aggregate intensity by series, UTC weekday and hour, with the share of ``low`` values."""
    low_count = F.count_if(F.col("intensity_level") == "low")
    low_share = F.try_divide(low_count, F.count("intensity_value"))
    return (
        detail.filter(F.col("from_ts").isNotNull())
        .groupBy(*SERIES_KEY, "weekday", "hour")
        .agg(*value_aggregates(), low_share.alias("low_share"))
    )


def compute_daily_trend(detail: DataFrame) -> DataFrame:
    """Compute daily means with day-over-day and week-over-week changes and a 7-day rolling mean."""
    mean = F.col("intensity_mean")

    def build_trend_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "day_change": mean - _lag_by_days(mean, window, 1),
            "week_change": mean - _lag_by_days(mean, window, 7),
            "week_mean": F.avg(mean).over(window.rangeBetween(-6, 0)),
        }

    trend = with_bounded_windows(
        compute_daily_means(detail), SERIES_KEY, "day", build_trend_cols, before=7
    )
    return trend.withColumn("day", epoch_day_to_date(F.col("day"))).withColumnRenamed(
        "day", "date"
    )


def rank_series_by_day(detail: DataFrame) -> DataFrame:
    """Rank series by ascending mean intensity each day, with the day-over-day rank change."""
    rank = F.col("rank")

    def build_rank_change(window: WindowSpec) -> dict[str, Column]:
        return {"rank_change": rank - _lag_by_days(rank, window, 1)}

    ranked = with_rank(
        materialize(compute_daily_means(detail)), ["day"], "intensity_mean"
    )
    return with_bounded_windows(
        ranked, SERIES_KEY, "day", build_rank_change, before=1
    ).select(
        epoch_day_to_date(F.col("day")).alias("date"),
        *SERIES_KEY,
        "intensity_mean",
        rank.alias("day_rank"),
        F.col("group_size").alias("series_count"),
        "rank_change",
    )


def compute_exceedance(
    detail: DataFrame, thresholds: Iterable[int] = range(0, 601, 25)
) -> DataFrame:
    """Compute the count and share of values strictly above each threshold, per series."""
    value = F.col("intensity_value")
    threshold_counts = (
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(value > threshold).alias("above_count"),
        )
        for threshold in thresholds
    )
    return (
        detail.filter(value.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("total"), F.array(*threshold_counts).alias("ladder"))
        .select(*SERIES_KEY, F.inline("ladder"), "total")
        .withColumn("above_share", F.col("above_count") / F.col("total"))
        .drop("total")
    )


def _lag_by_days(value: Column, day_window: WindowSpec, days: int) -> Column:
    return F.max(value).over(day_window.rangeBetween(-days, -days))
