"""Roll back bad loads from bronze and the downstream silver tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import timestamp_lit, month_parts, parse_time
from gridtide.operators.joins import null_safe_join
from gridtide.plans.receipts import Receipts
from gridtide.plans.silver import refine_intervals, with_processed_ts, summarize_days
from gridtide.schemas import SERIES_KEY
from gridtide.storage.lake import Lake
from gridtide.storage.merge import recover, restate_partitions, read_matching_partitions
from gridtide.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_scope,
)

SERIES_DAY_KEY = (*SERIES_KEY, "date")


def roll_back_loads(
    lake: Lake, start: datetime, end: datetime, now: datetime
) -> DataFrame:
    """Delete the rows ingested between ``start`` (inclusive) and ``end`` (exclusive).

    Rows with a null or unparseable ``ingestion_ts`` are kept. In silver, a deleted interval is
    replaced by a remaining duplicate, if any, and days with no remaining rows are removed. Returns
    the ``removed_rows`` count for each affected series and ``date``.

    Bronze is updated last, so a retry still finds the bad rows and rebuilds the same days.
    """
    bronze = lake.bronze_intensity
    ingested_at = parse_time(F.col("ingestion_ts"))
    is_bad_load = F.coalesce(
        (ingested_at >= timestamp_lit(start)) & (ingested_at < timestamp_lit(end)),
        F.lit(False),
    )
    recover(bronze)
    bad_rows_by_day = (
        bronze.read().filter(is_bad_load).groupBy(*SERIES_KEY, "date_part")
    )
    removed_counts, num_days = materialize_with_aggregate(
        bad_rows_by_day.agg(F.count("*").alias("removed_rows")), F.count("*")
    )
    affected_days = removed_counts.withColumnRenamed("date_part", "date")
    if num_days:
        Receipts(bronze).void()
        with scratch_scope(lake.spark):
            remaining = read_matching_partitions(bronze, removed_counts).filter(
                ~is_bad_load
            )
            _rebuild_silver_days(
                lake, affected_days.select(*SERIES_DAY_KEY), remaining, now
            )
            restate_partitions(bronze, removed_counts, remaining)
    return affected_days


def _rebuild_silver_days(
    lake: Lake, days: DataFrame, bronze_df: DataFrame, now: datetime
) -> None:
    """Rebuild the given days from bronze rows, skipping silver tables that do not exist."""
    source_df = null_safe_join(
        bronze_df.withColumnRenamed("date_part", "date"),
        days,
        SERIES_DAY_KEY,
        "left_semi",
    )
    detail = materialize(refine_intervals(materialize(source_df)).drop("row_id"))
    months = days.withColumns(month_parts(F.col("date")))
    targets = (
        (lake.silver_intensity, detail),
        (lake.silver_daily, summarize_days(detail)),
    )
    for table, rebuilt_df in targets:
        recover(table)
        if table.exists():
            unaffected_df = null_safe_join(
                read_matching_partitions(table, months),
                days,
                SERIES_DAY_KEY,
                "left_anti",
            )
            combined_df = unaffected_df.unionByName(
                with_processed_ts(rebuilt_df, now), allowMissingColumns=True
            )
            restate_partitions(table, months, combined_df)
