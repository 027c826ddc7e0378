"""Catch up on scheduled loads in a single pass instead of one load per missed run."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import as_utc, audit_timestamp, timestamp_lit
from gridtide.operators.dedup import keep_first
from gridtide.operators.joins import null_safe_join
from gridtide.plans.bronze import records_to_bronze
from gridtide.plans.marks import HALF_HOURLY, Cadence, MarkSearch
from gridtide.schemas import INTERVAL_KEY, RECORD_ORDER, SERIES_KEY
from gridtide.sources.responses import (
    inspect_responses,
    screened_records,
    starting,
    with_payloads,
)
from gridtide.storage.lake import Lake
from gridtide.storage.merge import append_durably, recover
from gridtide.storage.scratch import materialize, scratch_scope


def catch_up(
    lake: Lake,
    responses: DataFrame,
    schedule: Iterable[datetime],
    cadence: Cadence = HALF_HOURLY,
) -> None:
    """Update bronze as if an incremental load had run at each scheduled time.

    A run only sees responses fetched by its scheduled time. The start of a series' load range never
    decreases, so a record is either loaded by the first run that sees it or not at all. This
    reduces the schedule to a fold over one row per series and run. Completed runs add no rows, so
    an interrupted catch-up can be resumed by repeating the same call.
    """
    run_times = sorted(set(map(as_utc, schedule)))
    if not run_times:
        return
    run_timestamps = F.array(*map(timestamp_lit, run_times))
    audit_timestamps = F.array(*map(audit_timestamp, run_times))
    runs_before_available = F.filter(
        run_timestamps, lambda ts: (ts < F.col("fetched_at")) | (ts <= F.col("from_ts"))
    )
    bronze = lake.bronze_intensity
    last_run_ts = timestamp_lit(run_times[-1])
    recover(bronze)
    with scratch_scope(lake.spark):
        inspected = inspect_responses(
            responses.filter(F.col("fetched_at") <= last_run_ts)
        )
        eligible = with_payloads(starting(inspected, lambda start: start < last_run_ts))
        records = screened_records(eligible, lake.rejected_responses)
        records = records.withColumn("run", F.size(runs_before_available))
        is_before_initial_range = F.col("from_ts") < cadence.first_start(
            run_timestamps[F.col("run")]
        )
        watermarks = MarkSearch(bronze, run_times[0], cadence).deciding(
            records.filter(is_before_initial_range)
        )
        range_starts = _compute_range_starts(
            records, watermarks, run_timestamps, cadence
        )
        in_range = null_safe_join(records, range_starts, [*SERIES_KEY, "run"]).filter(
            F.col("from_ts") >= F.col("start")
        )
        new_records = materialize(keep_first(in_range, INTERVAL_KEY, RECORD_ORDER))
        append_durably(
            bronze,
            records_to_bronze(
                new_records, audit_timestamps[F.col("run")], origin=new_records
            ),
        )


def _compute_range_starts(
    records: DataFrame, watermarks: DataFrame, run_timestamps: Column, cadence: Cadence
) -> DataFrame:
    """Compute the ``start`` of the load range for each series and run that has new records."""

    def apply_run(acc: Column, run: Column) -> Column:
        start = cadence.start(acc["mark"], run_timestamps[run["run"]])
        range_entry = F.struct(run["run"].alias("run"), start.alias("start"))
        return F.struct(
            F.when(run["newest"] >= start, run["newest"])
            .otherwise(acc["mark"])
            .alias("mark"),
            F.array_append(acc["starts"], range_entry).alias("starts"),
        )

    runs = (
        records.groupBy(*SERIES_KEY, "run")
        .agg(F.max("from_ts").alias("newest"))
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("run", "newest"))).alias("runs"))
    )
    empty_starts = F.array().cast("array<struct<run: int, start: timestamp>>")
    initial_state = F.struct(
        F.col("mark_ts").alias("mark"), empty_starts.alias("starts")
    )
    final_state = F.aggregate("runs", initial_state, apply_run)
    return runs.join(watermarks, list(SERIES_KEY), "left").select(
        *SERIES_KEY, F.inline(final_state["starts"])
    )
