"""Streaming interval counts per intensity level, updated as revisions reclassify intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.levels import INTENSITY_LEVELS
from gridtide.schemas import INTERVAL_KEY, SERIES_KEY
from gridtide.sources.readings import filter_timed_readings
from gridtide.storage.lake import Lake
from gridtide.streaming.ledger import (
    READING_FIELDS,
    IntervalStateStore,
    build_ordered_value,
)
from gridtide.streaming.revisions import RevisionLog
from gridtide.streaming.runner import start


def last_words(lake: Lake) -> IntervalStateStore:
    """Return the state store holding each interval's latest actual and latest forecast."""
    return IntervalStateStore(lake, "last_words", F.max)


def get_level_count_log(lake: Lake) -> RevisionLog:
    """Return the log that sums per-batch deltas into interval counts per series and level."""
    schema = "series_id bigint, intensity_level string, interval_count bigint"
    return RevisionLog(
        lake, "level_counts", schema, (*SERIES_KEY, "intensity_level"), _sum_counts
    )


def start_level_counts_stream(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a stream that moves each revised interval from its old level's count to its new one.

    Deltas are computed against the state store, so the counts are written first. A replayed batch
    is detected by its tag in the count log and only completes the state store update.
    """
    state_store = last_words(lake)
    count_log = get_level_count_log(lake)

    def process_batch(batch: DataFrame, tag: str) -> None:
        changes = state_store.changes(batch)
        count_log.add(tag, lambda: _compute_level_deltas(changes))
        state_store.record(changes)

    updates_df = filter_timed_readings(readings).select(
        *INTERVAL_KEY,
        build_ordered_value("intensity_actual").alias("actual"),
        build_ordered_value("intensity_forecast").alias("forecast"),
    )
    return start(updates_df, lake, "level_counts", process_batch, every)


def read_level_counts(lake: Lake) -> DataFrame:
    """Read the stored counts for levels with at least one interval."""
    return get_level_count_log(lake).read().filter(F.col("interval_count") > 0)


def _compute_level_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in interval count per series and level.

    Rows with a net delta of zero are kept so that every batch with a change is marked as stored.
    """

    def build_delta(state: Column, delta: int) -> Column:
        intensity = F.coalesce(state["actual"]["number"], state["forecast"]["number"])
        return F.struct(
            INTENSITY_LEVELS.classify(intensity).alias("intensity_level"),
            F.when(state.isNotNull(), delta).alias("interval_count"),
        )

    delta_pair = F.array(
        build_delta(F.struct(*READING_FIELDS), 1), build_delta(F.col("previous"), -1)
    )
    deltas_df = changes.select(*SERIES_KEY, F.inline(delta_pair))
    return _sum_counts(deltas_df.dropna(subset="interval_count"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    total = F.sum("interval_count").alias("interval_count")
    return counts.groupBy(*SERIES_KEY, "intensity_level").agg(total)
