"""Exact quantiles and moments for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in a single task's memory.
This module instead builds a histogram, computes cumulative counts across many tasks, and derives
each quantile from the one or two values that cover its rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.numbers import magnitude_band
from gridtide.operators.blocks import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per key, including null."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("frequency"))


def frequency_where(condition: Column) -> Column:
    """Return a histogram aggregate that counts the source rows matching the condition."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def describe_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``value_count``, ``value_mean``, ``value_std``, min, max and quantiles per key.

    Ignores nulls and uses the sample standard deviation. Quantile q of n values is linearly
    interpolated at rank q * (n - 1). ``extra_aggs`` adds aggregates over the histogram.
    """
    value, weight = F.col("value"), F.col("weight")
    weighted = histogram.withColumns(
        {
            "weight": F.when(value.isNotNull(), F.col("frequency")).otherwise(0),
            "mass": F.coalesce(value * F.col("frequency"), F.lit(0.0)),
        }
    )
    ranked = with_running_totals(
        weighted, keys, "value", magnitude_band(value), ["weight", "mass"]
    )
    count = F.col("weight_total")
    start_rank = F.col("weight_before")
    deviation = value - F.try_divide(F.col("mass_total"), count)

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when((start_rank <= rank) & (rank < start_rank + weight), value))

    def interpolate_quantile(fraction: float) -> Column:
        rank = (count - 1) * fraction
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    total = F.coalesce(F.sum(weight), F.lit(0))
    variance = F.when(total > 1, F.sum(weight * deviation * deviation) / (total - 1))
    return ranked.groupBy(*keys).agg(
        total.alias("value_count"),
        F.try_divide(F.sum("mass"), total).alias("value_mean"),
        F.sqrt(variance).alias("value_std"),
        F.min(value).alias("value_min"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        F.max(value).alias("value_max"),
        *extra_aggs,
    )
