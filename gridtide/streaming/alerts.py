"""Sessionization of very high measured intensity readings into alerts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.times import DAY, to_micros
from gridtide.operators.dedup import keep_first, keep_last
from gridtide.operators.joins import null_safe_join
from gridtide.operators.spans import merge_spans
from gridtide.plans.bronze import with_day_key
from gridtide.schemas import SERIES_KEY
from gridtide.sources.readings import filter_timed_readings
from gridtide.storage.lake import Lake
from gridtide.storage.merge import recover, read_matching_partitions
from gridtide.storage.scratch import materialize
from gridtide.storage.tables import Table
from gridtide.streaming.revisions import RevisionLog
from gridtide.streaming.runner import start

_ALERT_AGGREGATES = {
    "first_ts": F.min,
    "last_ts": F.max,
    "hit_count": F.sum,
    "peak_actual": F.max,
}


def hit_table(lake: Lake) -> Table:
    """Return the table of interval starts already counted as hits, used for deduplication."""
    schema = "series_id bigint, from_ts timestamp, date_part string"
    keys = (*SERIES_KEY, "from_ts")
    return lake.table(
        "live", "alert_hits", schema, keys=keys, partition_by=("date_part",)
    )


def alert_log(lake: Lake) -> RevisionLog:
    """Return the alert log. An alert merged into an earlier one is retained as ``superseded``."""
    schema = """series_id bigint, first_ts timestamp, last_ts timestamp, hit_count bigint,
        peak_actual double, superseded boolean"""
    keys = (*SERIES_KEY, "first_ts")
    keep_latest = partial(keep_last, keys=keys, order=["version"])
    return RevisionLog(lake, "alerts", schema, keys, keep_latest)


def start_alert_stream(
    readings: DataFrame,
    lake: Lake,
    every: str | None = None,
    above: float = 300,
    max_pause: timedelta = timedelta(minutes=60),
) -> StreamingQuery:
    """Start a stream that groups hits at most ``max_pause`` apart into alerts.

    A hit is the start of an interval whose actual intensity exceeds ``above``. Late hits extend or
    merge existing alerts. Alerts are written before hits, so a replayed batch finds its tag in the
    alert log and only retries writing the hits.
    """
    hits, alerts = hit_table(lake), alert_log(lake)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        recover(hits)
        peaks_df = batch_df.groupBy(*hits.keys).agg(
            F.max("intensity_actual").alias("peak_actual")
        )
        peaks_df = materialize(with_day_key(peaks_df), lake.spark)
        existing_hits_df = read_matching_partitions(hits, peaks_df).select(
            *hits.keys, F.lit(0).alias("hit_count")
        )
        batch_hits_df = materialize(
            null_safe_join(peaks_df, existing_hits_df, hits.keys, "left").fillna(
                {"hit_count": 1}
            )
        )
        alerts.add(
            batch_tag,
            lambda: _merge_alerts(alerts, batch_hits_df, to_micros(max_pause)),
        )
        hits.append(
            batch_hits_df.filter(F.col("hit_count") == 1).select(
                *hits.keys, "date_part"
            )
        )

    high_intensity_df = filter_timed_readings(readings).filter(
        F.col("intensity_actual") > above
    )
    return start(high_intensity_df, lake, "alerts", process_batch, every)


def read_current_alerts(lake: Lake) -> DataFrame:
    """Read the alerts that have not been superseded."""
    return (
        alert_log(lake)
        .read()
        .filter(~F.col("superseded"))
        .select(*SERIES_KEY, *_ALERT_AGGREGATES)
    )


def _merge_alerts(
    alerts: RevisionLog, hits_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Merge hits with nearby existing alerts, returning the merged and the superseded alerts."""
    first_micros, last_micros, hit_micros = (
        F.unix_micros(name) for name in ("first_ts", "last_ts", "from_ts")
    )
    bounds_df = hits_df.groupBy(*SERIES_KEY).agg(
        (F.min(hit_micros) - max_gap_micros).alias("reach_from"),
        (F.max(hit_micros) + max_gap_micros).alias("reach_to"),
    )
    # A literal lower bound lets the scan skip the files of alerts that ended before it.
    # Alerts never shrink, so filtering on last_ts cannot keep an old revision but drop the latest.
    lower_bound = F.timestamp_micros(
        F.lit(hits_df.agg(F.min(hit_micros) - max_gap_micros).first()[0]).cast("long")
    )
    existing_df = (
        null_safe_join(
            alerts.read(F.col("last_ts") >= lower_bound).filter(~F.col("superseded")),
            bounds_df,
            SERIES_KEY,
        )
        .filter(
            (last_micros >= F.col("reach_from")) & (first_micros <= F.col("reach_to"))
        )
        .select(*SERIES_KEY, *_ALERT_AGGREGATES)
    )
    hit_spans_df = hits_df.withColumns(
        {"first_ts": F.col("from_ts"), "last_ts": F.col("from_ts")}
    )
    spans_df = existing_df.unionByName(hit_spans_df.select(*existing_df.columns))
    merged_df = merge_spans(
        spans_df,
        SERIES_KEY,
        first_micros,
        last_micros + max_gap_micros,
        _ALERT_AGGREGATES,
        block_size=DAY,
    )
    current_df = merged_df.select(
        *existing_df.columns, F.lit(False).alias("superseded")
    )
    candidates_df = current_df.unionByName(
        existing_df.withColumn("superseded", F.lit(True))
    )
    return keep_first(candidates_df, [*SERIES_KEY, "first_ts"], ["superseded"])
