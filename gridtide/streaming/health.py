"""Source health metrics: attempts, timeouts, errors and retries over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.times import day_key, month_parts, utc_date
from gridtide.sources.verdicts import MIN_ERROR_STATUS
from gridtide.storage.lake import Lake
from gridtide.storage.merge import insert_new, read_matching_partitions, upsert
from gridtide.storage.scratch import materialize
from gridtide.storage.tables import Table
from gridtide.streaming.runner import start


def health_table(lake: Lake) -> Table:
    """Return the health metrics table, with one row per window that contains a fetch attempt."""
    schema = """window_from timestamp, window_to timestamp, attempt_count bigint,
        timeout_count bigint, error_count bigint, retry_count bigint, failure_share double,
        year int, month int"""
    return lake.table(
        "live",
        "fetch_health",
        schema,
        keys=("window_from",),
        partition_by=("year", "month"),
    )


def attempt_table(lake: Lake) -> Table:
    """Return the table of deduplicated responses, without bodies, partitioned by fetch date."""
    schema = """response_id bigint, fetched_at timestamp, attempt int, http_status int,
        date_part string"""
    return lake.table(
        "live",
        "fetch_attempts",
        schema,
        keys=("response_id",),
        partition_by=("date_part",),
    )


def start_fetch_health_stream(
    responses: DataFrame,
    lake: Lake,
    every: str | None = None,
    period: str = "6 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Count each response once in every window that covers its fetch time, even if it is late.

    Each batch inserts its new attempts and then recomputes the affected windows from the attempt
    table, so replays are idempotent. Duplicates are removed map-side, and bodies are not read.
    """
    attempts = attempt_table(lake)
    window = F.window("fetched_at", period, slide)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        deduplicated_df = materialize(batch_df.distinct(), lake.spark)
        insert_new(attempts, deduplicated_df)
        windows_df = materialize(deduplicated_df.select(window).distinct())
        window_dates = F.sequence(
            *(utc_date(F.col(f"window.{bound}")) for bound in ("start", "end"))
        )
        candidates_df = read_matching_partitions(
            attempts, windows_df.select(F.explode(window_dates).alias("date_part"))
        )
        windowed_df = candidates_df.select(window, "attempt", "http_status").join(
            windows_df, "window", "semi"
        )
        upsert(health_table(lake), _count_outcomes(windowed_df))

    date_part = day_key(F.col("fetched_at")).alias("date_part")
    attempts_df = responses.select(
        "response_id", "fetched_at", "attempt", "http_status", date_part
    )
    return start(attempts_df, lake, "fetch_health", process_batch, every)


def _count_outcomes(attempts_df: DataFrame) -> DataFrame:
    status = F.col("http_status")
    window_start = F.col("window.start")
    timeout_count = F.count_if(status.isNull())
    error_count = F.count_if(status >= MIN_ERROR_STATUS)
    metrics_df = attempts_df.groupBy("window").agg(
        F.count("*").alias("attempt_count"),
        timeout_count.alias("timeout_count"),
        error_count.alias("error_count"),
        F.count_if(F.col("attempt") > 1).alias("retry_count"),
        ((timeout_count + error_count) / F.count("*")).alias("failure_share"),
    )
    bounds = {"window_from": window_start, "window_to": F.col("window.end")}
    return metrics_df.withColumns(bounds | month_parts(utc_date(window_start))).drop(
        "window"
    )
