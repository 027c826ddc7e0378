"""Quality checks for delivered readings: latency, revisions and reconciliation with stored data.

All functions expect typed readings from :func:`gridtide.sources.readings.filter_timed_readings`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import timestamp_lit, minutes_between, utc_date
from gridtide.operators.dedup import last_non_null
from gridtide.operators.quantiles import (
    describe_histogram,
    frequency_where,
    build_histogram,
)
from gridtide.operators.versions import build_version_history
from gridtide.schemas import INTERVAL_KEY, MEASURES, READING_ORDER, SERIES_KEY
from gridtide.storage.scratch import materialize

OUTCOMES = ("stored_only", "feed_only", "actual_missed", "actual_differs", "agreeing")


def build_revision_history(readings: DataFrame) -> DataFrame:
    """Return every version of each interval's measures with its validity period (SCD Type 2)."""
    deduplicated = materialize(readings.dropDuplicates(["reading_id"]))
    versions = build_version_history(
        deduplicated, INTERVAL_KEY, MEASURES, READING_ORDER
    )
    return versions.withColumnRenamed("observation_count", "reading_count")


def compare_days_as_of(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each series' daily count and mean as of ``cutoff`` with the final values."""
    value = F.coalesce(*MEASURES)
    arrival_order = F.struct(*READING_ORDER)
    intervals = readings.groupBy(*INTERVAL_KEY).agg(
        F.max_by(
            value, F.when(F.col("received_at") <= timestamp_lit(cutoff), arrival_order)
        ).alias("earlier"),
        F.max_by(value, arrival_order).alias("final"),
    )
    return intervals.groupBy(*SERIES_KEY, utc_date(F.col("from_ts")).alias("date")).agg(
        F.count("earlier").alias("count_then"),
        F.avg("earlier").alias("mean_then"),
        F.count("final").alias("count_final"),
        F.avg("final").alias("mean_final"),
    )


def reconcile(detail: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile stored intervals with delivered readings, counting outcomes per series and day."""
    stored = detail.dropna(subset=["from_ts", "to_ts"]).select(
        *INTERVAL_KEY,
        F.col("intensity_actual").alias("stored"),
        F.lit(True).alias("is_stored"),
    )
    delivered = readings.groupBy(*INTERVAL_KEY).agg(
        last_non_null(F.col("intensity_actual"), READING_ORDER).alias("delivered"),
        F.lit(True).alias("is_delivered"),
    )
    outcome = (
        F.when(F.col("is_delivered").isNull(), "stored_only")
        .when(F.col("is_stored").isNull(), "feed_only")
        .when(
            F.col("stored").isNull() & F.col("delivered").isNotNull(), "actual_missed"
        )
        .when(F.col("stored") != F.col("delivered"), "actual_differs")
        .otherwise("agreeing")
    )
    return (
        stored.join(delivered, list(INTERVAL_KEY), "full")
        .groupBy(*SERIES_KEY, utc_date(F.col("from_ts")).alias("date"))
        .agg(*(F.count_if(outcome == name).alias(name) for name in OUTCOMES))
    )


def summarize_arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarize the delay in minutes from an interval's end to its first actual, per series."""
    first_actual_at = F.min(
        F.when(F.col("intensity_actual").isNotNull(), F.col("received_at"))
    )
    intervals = readings.groupBy(*INTERVAL_KEY).agg(first_actual_at.alias("settled_at"))
    delay_histogram = build_histogram(
        intervals, SERIES_KEY, minutes_between(F.col("to_ts"), F.col("settled_at"))
    )
    unsettled_count = frequency_where(F.col("value").isNull()).alias("unsettled_count")
    quantiles = {"delay_p50": 0.5, "delay_p95": 0.95}
    return describe_histogram(
        delay_histogram, SERIES_KEY, quantiles, [unsettled_count]
    ).select(
        *SERIES_KEY,
        F.col("value_count").alias("settled_count"),
        "unsettled_count",
        *quantiles,
        F.col("value_max").alias("delay_max"),
    )


def estimate_delivery_volume(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct intervals and series, per received date and overall.

    The HyperLogLog sketches use ``2 ** precision`` buckets; the default gives a standard error
    under 1%. The overall row has a null date and is computed by merging the daily sketches.
    """
    daily = readings.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(*INTERVAL_KEY), precision).alias("intervals"),
        F.hll_sketch_agg("series_id", precision).alias("series"),
    )
    return daily.rollup("received_date").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("intervals")).alias("interval_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_estimate"),
    )
