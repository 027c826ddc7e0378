"""Interval sets encoded as bitmaps.

Intervals that differ only in their half-hour slot of the day share one bitmap. A regular day takes
one row instead of 48, while irregular intervals, including those with null bounds, remain distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import HALF_HOUR, slot_number, slot_of_day

TIME_COLUMNS = ("from_ts", "to_ts")


def has_timestamp_bounds(df: DataFrame) -> bool:
    """Return whether ``from_ts`` and ``to_ts`` are both present as timestamp columns."""
    return all((name, "timestamp") in df.dtypes for name in TIME_COLUMNS)


def anti_join_intervals(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows with no existing match on ``keys``, which must include both time columns.

    The join is null-safe. Existing rows are aggregated into bitmaps before the shuffle.
    """
    bitmap_key, bit = _bitmap_key_and_bit()
    non_time_keys = [F.col(key) for key in keys if key not in TIME_COLUMNS]
    join_keys = {
        f"part_{i}": column for i, column in enumerate([*non_time_keys, *bitmap_key])
    }
    bitmaps_df = (
        existing_df.groupBy(*(column.alias(name) for name, column in join_keys.items()))
        .agg(F.bit_or(bit).alias("bits"))
        .select(F.struct(*join_keys, "bits").alias("_stored"))
    )
    stored = bitmaps_df["_stored"]
    # Lead with a hash: Spark sorts much faster on a high-cardinality number than on several columns.
    conditions = [
        F.xxhash64(*join_keys.values())
        == F.xxhash64(*(stored[name] for name in join_keys))
    ]
    conditions += [
        column.eqNullSafe(stored[name]) for name, column in join_keys.items()
    ]
    is_unmatched = F.coalesce(stored["bits"].bitwiseAND(bit), F.lit(0)) == 0
    return (
        batch_df.join(bitmaps_df.hint("merge"), conditions, "left")
        .filter(is_unmatched)
        .drop(stored)
    )


def _bitmap_key_and_bit() -> tuple[list[Column], Column]:
    """Return key columns identifying an interval apart from its slot of day, and that slot's bit."""
    start_slot, end_slot = (
        F.coalesce(slot_number(F.col(name)), F.lit(0)) for name in TIME_COLUMNS
    )
    # An offset within a slot is always below HALF_HOUR, so that value is a safe sentinel for null.
    start_offset, end_offset = (
        F.coalesce(F.pmod(F.unix_micros(name), F.lit(HALF_HOUR)), F.lit(HALF_HOUR))
        for name in TIME_COLUMNS
    )
    bit_index = slot_of_day(start_slot)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    return [
        start_slot - bit_index,
        end_slot - start_slot,
        start_offset * (HALF_HOUR + 1) + end_offset,
    ], bit
