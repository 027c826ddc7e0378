"""Live tables holding the latest intensity and the latest catalogue for each series."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.levels import FACTOR_LEVELS, INTENSITY_LEVELS
from gridtide.operators.dedup import keep_last
from gridtide.schemas import READING_ORDER, SERIES_KEY, SNAPSHOT_ORDER
from gridtide.sources.readings import filter_timed_readings
from gridtide.sources.snapshots import inspect_snapshots, extract_fuel_lists
from gridtide.sources.verdicts import quarantine_responses
from gridtide.storage.lake import Lake
from gridtide.streaming.revisions import RevisionLog
from gridtide.streaming.runner import start


def intensity_log(lake: Lake) -> RevisionLog:
    """Return the revision log of the latest measured intensity for each series."""
    schema = """series_id bigint, reading_id bigint, from_ts timestamp, to_ts timestamp,
        intensity_actual double, intensity_level string, received_at timestamp"""
    keep_latest = partial(keep_last, keys=SERIES_KEY, order=["from_ts", *READING_ORDER])
    return RevisionLog(lake, "current_intensity", schema, SERIES_KEY, keep_latest)


def start_current_intensity_stream(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Track the latest reading of each series' newest measured interval, in any arrival order."""
    actual = F.col("intensity_actual")
    revision_log = intensity_log(lake)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        revision_log.add(batch_tag, lambda: revision_log.fold(batch_df))

    measured_df = (
        filter_timed_readings(readings)
        .filter(actual.isNotNull())
        .drop("intensity_forecast")
    )
    classified_df = measured_df.withColumn(
        "intensity_level", INTENSITY_LEVELS.classify(actual)
    )
    return start(classified_df, lake, "current_intensity", process_batch, every)


def catalogue_log(lake: Lake) -> RevisionLog:
    """Return the log of classified catalogues. Each is one row per series, replaced as a unit."""
    schema = """series_id bigint, snapshot_id bigint, fetched_at timestamp,
        fuels array<struct<fuel: string, gco2_value: double, factor_level: string>>"""
    keep_latest = partial(keep_last, keys=SERIES_KEY, order=SNAPSHOT_ORDER)
    return RevisionLog(lake, "factor_catalogue", schema, SERIES_KEY, keep_latest)


def start_catalogue_stream(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Track each series' latest valid snapshot, in any arrival order; quarantine invalid ones."""
    revision_log = catalogue_log(lake)

    def add_factor_level(fuel: Column) -> Column:
        return fuel.withField(
            "factor_level", FACTOR_LEVELS.classify(fuel["gco2_value"])
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        fuel_lists_df = extract_fuel_lists(
            quarantine_responses(inspect_snapshots(batch_df), lake.rejected_snapshots)
        )
        revision_log.add(
            batch_tag,
            lambda: revision_log.fold(fuel_lists_df).withColumn(
                "fuels", F.transform("fuels", add_factor_level)
            ),
        )

    return start(snapshots, lake, "factor_catalogue", process_batch, every)


def read_current_fuels(lake: Lake) -> DataFrame:
    """Read the current catalogues, exploded to one row per series and fuel."""
    fuels_df = (
        catalogue_log(lake).read().select(*SERIES_KEY, "snapshot_id", F.inline("fuels"))
    )
    return fuels_df.select(
        *SERIES_KEY, "fuel", "snapshot_id", "gco2_value", "factor_level"
    )
