"""Data quality checks for stored values: stuck meters and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import slot_start
from gridtide.operators.joins import null_safe_join
from gridtide.operators.quantiles import describe_histogram, build_histogram
from gridtide.operators.spans import merge_spans
from gridtide.plans.silver import select_slots
from gridtide.schemas import INTERVAL_KEY, SERIES_KEY


def find_stuck_runs(intervals_df: DataFrame, min_slots: int = 6) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive half hours with the same actual value."""
    actuals_df = select_slots(intervals_df).filter(
        F.col("intensity_actual").isNotNull()
    )
    keys = [*SERIES_KEY, "intensity_actual"]
    slot = F.col("slot")
    runs_df = merge_spans(actuals_df, keys, slot, slot + 1, min_length=min_slots)
    return runs_df.select(
        *SERIES_KEY,
        slot_start(F.col("span_from")).alias("run_from"),
        slot_start(F.col("span_to")).alias("run_to"),
        (F.col("span_to") - F.col("span_from")).alias("slot_count"),
        "intensity_actual",
    )


def find_outliers(intervals_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find intervals with a value over ``iqr_multiplier`` IQRs outside their series' quartiles."""
    value = F.col("intensity_value")
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    non_null_df = intervals_df.filter(value.isNotNull()).select(*INTERVAL_KEY, value)
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    histogram_df = build_histogram(non_null_df, SERIES_KEY, value)
    quartiles_df = describe_histogram(
        histogram_df, SERIES_KEY, {"q1": 0.25, "q3": 0.75}
    )
    fences_df = quartiles_df.select(
        *SERIES_KEY,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    return (
        null_safe_join(non_null_df, fences_df, SERIES_KEY)
        .filter((value < lower) | (value > upper))
        .withColumn("side", F.when(value < lower, "below").otherwise("above"))
    )
