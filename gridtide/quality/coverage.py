"""Time coverage checks for stored intervals: duplicates, gaps, overlaps and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.functions.times import (
    DAY,
    MINUTE,
    SLOTS_PER_DAY,
    epoch_day_to_date,
    is_on_grid,
    is_half_hour_interval,
)
from gridtide.operators.blocks import (
    explode_range,
    with_running_totals,
    with_next_values,
)
from gridtide.operators.columns import coerce_numbers
from gridtide.operators.joins import null_safe_join
from gridtide.operators.spans import merge_spans
from gridtide.plans.silver import select_slots
from gridtide.schemas import INTERVAL_KEY, MEASURES, SERIES_KEY
from gridtide.storage.scratch import materialize


def find_key_conflicts(bronze_df: DataFrame) -> DataFrame:
    """Report duplicate keys, how their rows differ and whether keeping the first loses an actual."""
    variants = (
        coerce_numbers(bronze_df, MEASURES)
        .groupBy(*INTERVAL_KEY, *MEASURES)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    )
    value = F.coalesce(*MEASURES)
    actual = F.col("intensity_actual")
    return (
        variants.groupBy(*INTERVAL_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("row_id").alias("kept_row_id"),
            F.min_by(value, "row_id").alias("kept_value"),
            F.min(value).alias("value_min"),
            F.max(value).alias("value_max"),
            (F.min_by(actual, "row_id").isNull() & (F.count(actual) > 0)).alias(
                "actual_lost"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def gaps(bronze_df: DataFrame) -> DataFrame:
    """Find uncovered time ranges between the first and last interval of each series."""
    valid_df = bronze_df.filter(_has_positive_duration())
    longest_intervals = valid_df.groupBy(*SERIES_KEY, "from_ts").agg(
        F.max("to_ts").alias("to_ts")
    )
    covered_spans = merge_spans(
        longest_intervals,
        SERIES_KEY,
        F.unix_micros("from_ts"),
        F.unix_micros("to_ts"),
        block_size=DAY,
    )
    gap_start = F.col("span_to")
    gap_end = F.col("next_span_from")
    return (
        with_next_values(
            covered_spans, SERIES_KEY, "span_from", ["span_from"], block_size=DAY
        )
        .filter(gap_end.isNotNull())
        .select(
            *SERIES_KEY,
            F.timestamp_micros(gap_start).alias("gap_from"),
            F.timestamp_micros(gap_end).alias("gap_to"),
            ((gap_end - gap_start) / MINUTE).alias("gap_minutes"),
        )
    )


def find_irregular_intervals(bronze_df: DataFrame) -> DataFrame:
    """Find intervals that are not valid half-hour slots and count how many others each overlaps.

    Uses a sweep line to avoid a pairwise self-join. An interval's overlap count is the number of
    intervals that start before it ends, minus those that have ended by its start, minus one for
    itself. Both counts are running totals over the series' timeline.
    """
    start, end = F.col("from_ts"), F.col("to_ts")
    fault = (
        F.when(start.isNull() | end.isNull(), "no_time")
        .when(~_has_positive_duration(), "not_forward")
        .when(~is_half_hour_interval(start, end), "wrong_length")
        .when(~is_on_grid(start), "off_grid")
    )
    irregular = materialize(
        bronze_df.filter(fault.isNotNull())
        .groupBy(*INTERVAL_KEY, fault.alias("fault"))
        .agg(F.count("*").alias("row_count"))
    )
    endpoints = F.posexplode(F.array(start, end)).alias("is_end", "moment")
    events = (
        _select_overlap_candidates(
            irregular.filter(_has_positive_duration()), bronze_df.filter(fault.isNull())
        )
        .select(*SERIES_KEY, endpoints)
        .groupBy(*SERIES_KEY, "moment")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    day = floor_div(F.unix_micros("moment"), DAY)
    timeline = with_running_totals(
        events, SERIES_KEY, "moment", day, ["starts", "ends"]
    )
    overlap_contribution = F.when(
        F.col("is_end") == 1, F.col("starts_before") - 1
    ).otherwise(-(F.col("ends_before") + F.col("ends")))
    return (
        null_safe_join(
            irregular.select("*", endpoints), timeline, [*SERIES_KEY, "moment"], "left"
        )
        .groupBy(*irregular.columns)
        .agg(
            F.sum(
                F.when(_has_positive_duration(), overlap_contribution).otherwise(0)
            ).alias("overlap_count")
        )
    )


def _select_overlap_candidates(irregular: DataFrame, regular: DataFrame) -> DataFrame:
    """Return the keys of irregular intervals and of regular ones in the same series and days."""
    first_day = floor_div(F.unix_micros("from_ts"), DAY)
    last_day = floor_div(F.unix_micros("to_ts") - 1, DAY)
    days = (
        explode_range(irregular, "day", first_day, last_day)
        .select(*SERIES_KEY, "day")
        .distinct()
    )
    regular_with_day = regular.withColumn("day", first_day)
    candidates = null_safe_join(
        regular_with_day, materialize(days), days.columns, "left_semi"
    )
    return (
        candidates.select(*INTERVAL_KEY)
        .distinct()
        .union(irregular.select(*INTERVAL_KEY))
    )


def compute_completeness(detail: DataFrame) -> DataFrame:
    """Count actual, forecast-only, blank and missing half-hour slots (of 48) per series and day.

    Days with no slots are included if they fall between a series' first and last day.
    """
    actual = F.col("intensity_actual")
    value = F.col("intensity_value")
    day = F.col("day")
    conditions = {
        "actual_count": actual.isNotNull(),
        "forecast_only_count": actual.isNull() & value.isNotNull(),
        "blank_count": value.isNull(),
    }
    daily_counts = (
        select_slots(detail)
        .groupBy(*SERIES_KEY, floor_div(F.col("slot"), SLOTS_PER_DAY).alias("day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    fill_end_day = F.coalesce(F.col("next_day") - 1, day)
    date_spine = explode_range(
        with_next_values(daily_counts, SERIES_KEY, "day", ["day"]),
        "each",
        day,
        fill_end_day,
    )
    counts = {
        name: F.when(F.col("each") == day, F.col(name)).otherwise(0)
        for name in conditions
    }
    return date_spine.select(
        *SERIES_KEY,
        epoch_day_to_date(F.col("each")).alias("date"),
        *(count.alias(name) for name, count in counts.items()),
        (SLOTS_PER_DAY - sum(counts.values())).alias("missing_count"),
    )


def _has_positive_duration() -> Column:
    return F.col("from_ts") < F.col("to_ts")
