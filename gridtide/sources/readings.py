"""Parse and validate the raw readings that collectors deliver as strings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import is_unparseable, parse_time, parse_time_strict
from gridtide.operators.columns import (
    coerce_numbers,
    columns_starting_with,
    with_columns_no_pushdown,
    flatten_structs,
)
from gridtide.schemas import INTERVAL_KEY, MEASURES, READING_ORDER
from gridtide.sources.verdicts import BAD_TIME, NO_TIME, OK, quarantine_rows
from gridtide.storage.tables import Table

NUMERIC_PREFIX = "intensity_"


def parse_times(readings_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``from_ts`` and ``to_ts``. Invalid values become null, or fail the job if ``strict``."""
    parse = parse_time_strict if strict else parse_time
    return with_columns_no_pushdown(
        readings_df,
        {"from_ts": parse(F.col("from_text")), "to_ts": parse(F.col("to_text"))},
    )


def parse_numbers(
    readings_df: DataFrame, string_cols: Collection[str] = ()
) -> DataFrame:
    """Add struct fields as columns and cast ``intensity_*`` to numbers, except ``string_cols``."""
    flattened_df = flatten_structs(readings_df, keep=True)
    return coerce_numbers(
        flattened_df, columns_starting_with(flattened_df, NUMERIC_PREFIX, string_cols)
    )


def reading_verdict() -> Column:
    """Classify a row from :func:`parse_times` as ``bad_time``, ``no_time`` or ``ok``."""
    start, end = F.col("from_ts"), F.col("to_ts")
    parse_failed = is_unparseable(F.col("from_text"), start) | is_unparseable(
        F.col("to_text"), end
    )
    return (
        F.when(parse_failed, BAD_TIME)
        .when(start.isNull() | end.isNull(), NO_TIME)
        .otherwise(OK)
    )


def validate_readings(
    readings_df: DataFrame,
    quarantine: Table,
    rejected_verdicts: Collection[str],
    string_cols: Collection[str] = (),
) -> DataFrame:
    """Quarantine raw readings matching ``rejected_verdicts`` and return the rest as typed rows."""
    typed_df = parse_numbers(
        parse_times(readings_df).withColumn("verdict", reading_verdict()), string_cols
    )
    output_cols = (
        *READING_ORDER,
        *INTERVAL_KEY,
        *columns_starting_with(typed_df, NUMERIC_PREFIX),
    )
    is_rejected = F.col("verdict").isin(*rejected_verdicts)
    materialized_df = quarantine_rows(
        typed_df, is_rejected, "received_at", quarantine, *output_cols, "verdict"
    )
    return materialized_df.filter(~is_rejected).drop("verdict")


def filter_timed_readings(
    readings_df: DataFrame, quarantine: Table | None = None
) -> DataFrame:
    """Return typed readings where both timestamps parse. Others go to ``quarantine``, if given."""
    if quarantine is None:
        typed_df = parse_numbers(
            parse_times(readings_df).dropna(subset=["from_ts", "to_ts"])
        )
    else:
        typed_df = validate_readings(readings_df, quarantine, (BAD_TIME, NO_TIME))
    return typed_df.select(*INTERVAL_KEY, *MEASURES, *READING_ORDER)
