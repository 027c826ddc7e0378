"""Bronze-to-silver transformations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.levels import FACTOR_LEVELS, INTENSITY_LEVELS
from gridtide.functions.names import quoted_col
from gridtide.functions.times import (
    audit_timestamp,
    calendar_parts,
    day_key,
    is_on_grid,
    is_half_hour_interval,
    month_parts,
    slot_number,
)
from gridtide.operators.columns import (
    clean_column_names,
    coerce_numbers,
    coerce_times,
    columns_containing,
    nan_to_null,
)
from gridtide.operators.positions import with_position
from gridtide.operators.ranges import keep_first_bounded
from gridtide.plans.bronze import deduplicate_by_day, duplicate_days_filter
from gridtide.schemas import INTERVAL_KEY, MEASURES, SERIES_KEY

# The first catalogue column whose name contains this substring holds the emission factor.
MEASURE_NAME_PART = "gco2perkwh"

_MAX_SORT_KEY = 2**63 - 1
_TIE_BREAKERS = ("entry_id", "sheet_id", "record_pos", "fuel")


def with_sort_key(bronze_df: DataFrame) -> DataFrame:
    """Add a ``_place`` sort key that orders rows by ``row_id``, nulls last."""
    row_id = F.col("row_id") if "row_id" in bronze_df.columns else F.lit(None)
    return bronze_df.withColumn("_place", F.coalesce(row_id, F.lit(_MAX_SORT_KEY)))


def deduplicate_intervals(
    bronze_df: DataFrame, order: Sequence[str] | None = None, in_ranges: bool = False
) -> DataFrame:
    """Keep the first row per interval and cast its timestamps and measures.

    The input is scanned more than once. ``order`` defaults to ascending ``row_id``, nulls last.
    Unparseable timestamps and missing measure columns become null. With ``in_ranges``, the output
    is range-partitioned by ``date_part``, ready to write. Stored bronze has that column and is
    already partitioned this way, so only days with duplicate keys are shuffled.
    """
    parsed = coerce_times(bronze_df, ["from_ts", "to_ts"])
    if order is None:
        parsed, order = with_sort_key(parsed), ["_place"]

    def deduplicate(df: DataFrame) -> DataFrame:
        if in_ranges:
            return deduplicate_by_day(df, order)
        return keep_first_bounded(df, INTERVAL_KEY, order)

    if ("date_part", "string") in parsed.dtypes:
        day_has_duplicates = duplicate_days_filter(parsed)
        deduplicated = deduplicate(parsed.filter(day_has_duplicates)).unionByName(
            parsed.filter(~day_has_duplicates)
        )
    else:
        deduplicated = deduplicate(parsed)
    return coerce_numbers(deduplicated.drop("_place"), MEASURES)


def with_intensity_value(intervals: DataFrame) -> DataFrame:
    """Add ``intensity_value`` (actual, falling back to forecast) and its ``intensity_level``."""
    df = intervals.withColumn("intensity_value", F.coalesce(*MEASURES))
    return df.withColumn(
        "intensity_level", INTENSITY_LEVELS.classify(F.col("intensity_value"))
    )


def enrich_intervals(intervals: DataFrame) -> DataFrame:
    """Add calendar columns and the intensity value and level to typed intervals."""
    return with_intensity_value(
        intervals.drop("date_part").withColumns(calendar_parts(F.col("from_ts")))
    )


def refine_intervals(
    bronze_df: DataFrame, order: Sequence[str] | None = None, in_ranges: bool = False
) -> DataFrame:
    """Deduplicate and enrich bronze intervals into silver detail, keeping rows with null dates."""
    return enrich_intervals(deduplicate_intervals(bronze_df, order, in_ranges))


def select_slots(detail: DataFrame) -> DataFrame:
    """Select the 30-minute intervals aligned to the half-hour grid, with their ``slot`` number."""
    start = F.col("from_ts")
    regular = detail.filter(
        is_on_grid(start) & is_half_hour_interval(start, F.col("to_ts"))
    )
    return regular.select(
        *SERIES_KEY, slot_number(start).alias("slot"), *MEASURES, "intensity_value"
    )


def select_slot_values(detail: DataFrame) -> DataFrame:
    """Return the :func:`select_slots` rows with a non-null value, dropping the raw measures."""
    return (
        select_slots(detail)
        .drop(*MEASURES)
        .filter(F.col("intensity_value").isNotNull())
    )


def filter_dated_values(detail: DataFrame) -> DataFrame:
    """Keep the intervals where both ``from_ts`` and ``intensity_value`` are non-null."""
    return detail.filter(
        F.col("from_ts").isNotNull() & F.col("intensity_value").isNotNull()
    )


def value_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean, max and count of non-null intensity values."""
    return [
        F.avg("intensity_value").alias("intensity_mean"),
        F.max("intensity_value").alias("intensity_max"),
        F.count("intensity_value").alias("interval_count"),
    ]


def summarize_days(detail: DataFrame) -> DataFrame:
    """Aggregate silver detail by series and UTC day, grouping undated rows under a null date."""
    if "date" not in detail.columns:
        detail = detail.withColumn("date", day_key(F.col("from_ts")))
    daily = detail.groupBy(*SERIES_KEY, "date").agg(*value_aggregates())
    return daily.withColumns(month_parts(F.col("date")))


def find_measure_column(catalogue: DataFrame) -> str | None:
    """Return the factor column name of a long-format catalogue, or ``None`` for wide format."""
    return next(iter(columns_containing(catalogue, MEASURE_NAME_PART)), None)


def refine_catalogue(bronze_df: DataFrame) -> DataFrame:
    """Normalize a bronze catalogue's column names and, for long format, add levels and positions.

    Files do not preserve row order, so ``position`` stores the ascending factor rank per series.
    """
    catalogue = nan_to_null(clean_column_names(bronze_df))
    measure_col = find_measure_column(catalogue)
    if measure_col is None:
        return catalogue
    classified = coerce_numbers(catalogue, [measure_col]).withColumn(
        "factor_level", FACTOR_LEVELS.classify(quoted_col(measure_col))
    )
    tie_breakers = [name for name in _TIE_BREAKERS if name in catalogue.columns]
    return with_position(
        classified,
        SERIES_KEY,
        [quoted_col(measure_col).asc_nulls_last(), *tie_breakers],
    )


def with_processed_ts(df: DataFrame, now: datetime) -> DataFrame:
    """Add the ``processed_ts`` audit column, set to ``now``."""
    return df.withColumn("processed_ts", audit_timestamp(now))
