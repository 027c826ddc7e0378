"""Compute each series' baseline mean and standard deviation by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind, sum_over
from gridtide.operators.joins import null_safe_join
from gridtide.operators.positions import ROWS_PER_TASK, route_by_group_size
from gridtide.operators.quantiles import build_histogram
from gridtide.schemas import SERIES_KEY
from gridtide.storage.scratch import materialize


def compute_clipped_baselines(
    detail: DataFrame, deviations: float = 3.0, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute per-series baseline statistics, removing outliers until convergence.

    An outlier is more than ``deviations`` standard deviations from the mean. Clipping runs on a
    histogram of distinct values. A low-cardinality series runs all its passes in a single task;
    other series need one distributed aggregation per pass.
    """
    if deviations < 1:
        raise ValueError("Clipping inside one deviation could remove every value")
    value = F.col("intensity_value")
    counts = materialize(
        build_histogram(detail.filter(value.isNotNull()), SERIES_KEY, value)
    )
    clipped = route_by_group_size(
        counts,
        SERIES_KEY,
        ordinary=partial(_sigma_clip_single_task, deviations=deviations),
        crowded=partial(_sigma_clip_distributed, deviations=deviations),
        rows_per_task=rows_per_task,
    )
    return clipped.select(
        *SERIES_KEY,
        F.col("passes").alias("round_count"),
        (F.col("total") - F.col("kept")).alias("removed_count"),
        F.col("kept").alias("kept_count"),
        F.col("mean").alias("baseline_mean"),
        F.col("std").alias("baseline_std"),
    )


def _sigma_clip_single_task(counts: DataFrame, deviations: float) -> DataFrame:
    """Clip each series with an array aggregate whose state holds the remaining histogram bins."""

    def make_state(bins: Column, passes: Column, done: Column) -> Column:
        return F.struct(bins.alias("bins"), passes.alias("passes"), done.alias("done"))

    def clip_once(state: Column, _: Column) -> Column:
        bins = state["bins"]

        def drop_outliers(stats: Column) -> Column:
            return F.filter(
                bins,
                lambda b: _is_within_deviations(
                    b["value"], stats["mean"], stats["std"], deviations
                ),
            )

        def update_state(inliers: Column) -> Column:
            any_removed = F.size(inliers) < F.size(bins)
            return make_state(
                inliers, state["passes"] + any_removed.cast("int"), ~any_removed
            )

        inliers = bind(_compute_moments(bins), drop_outliers)
        return F.when(state["done"], state).otherwise(bind(inliers, update_state))

    def summarize(final_state: Column) -> Column:
        return _compute_moments(final_state["bins"]).withField(
            "passes", final_state["passes"]
        )

    histograms = counts.groupBy(*SERIES_KEY).agg(
        F.sum("frequency").alias("total"),
        F.sort_array(F.collect_list(F.struct("value", "frequency"))).alias("bins"),
    )
    # Every pass except the last removes at least one bin, so one iteration per bin is enough.
    result = F.aggregate(
        "bins", make_state(F.col("bins"), F.lit(0), F.lit(False)), clip_once, summarize
    )
    return histograms.select(*SERIES_KEY, "total", F.inline(F.array(result)))


def _compute_moments(bins: Column) -> Column:
    """Return a struct of the histogram's count (``kept``), ``mean`` and sample ``std``."""

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return sum_over(bins, lambda entry: entry["frequency"] * term(entry["value"]))

    def moments_from_mean(count: Column, mean: Column) -> Column:
        sum_squares = weighted_sum(lambda value: (value - mean) * (value - mean))
        std = F.sqrt(F.try_divide(sum_squares, count - 1))
        return F.struct(
            count.cast("long").alias("kept"), mean.alias("mean"), std.alias("std")
        )

    def moments_from_count(count: Column) -> Column:
        return bind(
            weighted_sum(lambda value: value) / count, partial(moments_from_mean, count)
        )

    return bind(sum_over(bins, lambda entry: entry["frequency"]), moments_from_count)


def _sigma_clip_distributed(counts: DataFrame, deviations: float) -> DataFrame:
    """Clip each series with one distributed aggregation per pass.

    The remaining values always form a contiguous range, so the state is one row per series.
    """
    value = F.col("value")
    frequency = F.col("frequency")
    mean = F.col("mean")
    std = F.col("std")
    count, delta = F.sum(frequency), value - mean
    mean_delta = F.sum(frequency * delta) / count
    sum_squares = F.greatest(
        F.sum(frequency * delta * delta) - count * mean_delta * mean_delta, F.lit(0.0)
    )

    def clip_once(state: DataFrame) -> DataFrame:
        in_range = value.between(F.col("low"), F.col("high"))
        is_inlier = in_range & _is_within_deviations(value, mean, std, deviations)
        any_removed = count < F.max("kept")
        aggregations = {
            "total": F.max("total"),
            "passes": F.max("passes") + any_removed.cast("int"),
            "removed": any_removed,
            "kept": count,
            "low": F.min(value),
            "high": F.max(value),
            "mean": F.max(mean) + mean_delta,
            "std": F.sqrt(F.try_divide(sum_squares, count - 1)),
        }
        grouped = (
            null_safe_join(counts, state, SERIES_KEY)
            .filter(is_inlier)
            .groupBy(*SERIES_KEY)
        )
        return materialize(
            grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )

    initial_state = counts.groupBy(*SERIES_KEY).agg(
        count.alias("total"),
        F.lit(0).alias("passes"),
        count.alias("kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sum(frequency * value) / count).alias("mean"),
        F.lit(None).cast("double").alias("std"),
    )
    # The standard deviation starts as null, so the first pass only computes statistics.
    state = clip_once(initial_state)
    while True:
        state = clip_once(state)
        if state.filter("removed").isEmpty():
            return state.drop("removed", "low", "high")


def _is_within_deviations(
    value: Column, mean: Column, std: Column, deviations: float
) -> Column:
    """Check whether a value is within ``deviations`` standard deviations of the mean.

    Always true when ``std`` is null (a single value) or zero (all values equal).
    """
    return F.when(std > 0, F.abs(value - mean) <= deviations * std).otherwise(True)
