"""Merge source data of any age into bronze, regardless of the high-water marks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import audit_timestamp, timestamp_lit, minutes_between
from gridtide.operators.columns import coerce_numbers
from gridtide.operators.dedup import keep_first, last_non_null
from gridtide.operators.joins import null_safe_join
from gridtide.operators.ranges import keep_first_bounded, with_first_match
from gridtide.plans.bronze import intervals_to_bronze, records_to_bronze, with_day_key
from gridtide.plans.marks import high_water_marks
from gridtide.plans.silver import with_sort_key
from gridtide.schemas import (
    DAY_AND_INTERVAL_KEY,
    INTERVAL_KEY,
    MEASURES,
    READING_ORDER,
    RECORD_ORDER,
    SERIES_KEY,
)
from gridtide.sources.readings import filter_timed_readings
from gridtide.sources.responses import (
    fetch_payloads,
    flat_records,
    inspect_responses,
    screened_records,
    with_body_hash,
    with_payloads,
)
from gridtide.sources.verdicts import BAD_TIME
from gridtide.storage.lake import Lake
from gridtide.storage.merge import (
    find_new_rows,
    insert_new,
    recover,
    read_matching_partitions,
    upsert,
)
from gridtide.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_scope,
)


def first_readings(lake: Lake, readings: DataFrame) -> DataFrame:
    """Return the first reading per interval, quarantining readings without a valid interval."""
    valid_readings = filter_timed_readings(readings, lake.rejected_readings)
    return keep_first_bounded(valid_readings, INTERVAL_KEY, READING_ORDER)


def insert_readings(lake: Lake, readings: DataFrame, now: datetime) -> None:
    """Insert intervals missing from bronze. Existing rows are kept, even with null measures."""
    with scratch_scope(lake.spark):
        valid_readings = filter_timed_readings(readings, lake.rejected_readings)
        deduplicated = keep_first_bounded(valid_readings, INTERVAL_KEY, READING_ORDER)
        insert_new(
            lake.bronze_intensity,
            intervals_to_bronze(deduplicated, now),
            origin=with_day_key(valid_readings),
        )


def insert_responses(lake: Lake, responses: DataFrame, now: datetime) -> None:
    """Insert records from landed responses like :func:`insert_readings`, keeping all fields.

    Undeclared fields become new bronze columns. Existing files are not rewritten; their rows
    read as null in the new columns.
    """
    bronze = lake.bronze_intensity
    recover(bronze)
    with scratch_scope(lake.spark):
        hashed = with_body_hash(responses)
        records = screened_records(
            inspect_responses(hashed), lake.rejected_responses, "body_hash"
        )
        new_records = find_new_rows(bronze, with_day_key(records)).drop("date_part")
        deduplicated = materialize(keep_first(new_records, INTERVAL_KEY, RECORD_ORDER))
        _append_records(lake, fetch_payloads(deduplicated, hashed), now)


def replay_quarantine(lake: Lake, now: datetime) -> DataFrame:
    """Insert the valid records of responses quarantined in full for an unparseable timestamp.

    Returns all their records with an ``outcome``: ``no_time``, ``not_due`` yet, already ``stored``,
    a ``repeat`` of an earlier record, or ``added``. The quarantine table is left unchanged, so a
    later replay picks up records that have since become due.
    """
    bronze = lake.bronze_intensity
    start = F.col("from_ts")
    recover(bronze)
    rejected = lake.rejected_responses.read_or_empty().filter(
        F.col("verdict") == BAD_TIME
    )
    records = materialize(
        with_day_key(flat_records(with_payloads(inspect_responses(rejected))))
    )
    sort_key = F.struct(*RECORD_ORDER)
    first_per_key = (
        find_new_rows(bronze, records)
        .groupBy(*INTERVAL_KEY)
        .agg(F.min(sort_key).alias("first"))
    )
    outcome = (
        F.when(start.isNull() | F.col("to_ts").isNull(), "no_time")
        .when(start >= timestamp_lit(now), "not_due")
        .when(F.col("first").isNull(), "stored")
        .when(F.col("first") != sort_key, "repeat")
        .otherwise("added")
    )
    joined = null_safe_join(records, first_per_key, INTERVAL_KEY, "left")
    outcomes = materialize(joined.withColumn("outcome", outcome))
    _append_records(lake, outcomes.filter(F.col("outcome") == "added"), now)
    return outcomes.select(
        "response_id", "record_pos", *INTERVAL_KEY, *MEASURES, "outcome"
    )


def backfill(lake: Lake, readings: DataFrame, now: datetime) -> DataFrame:
    """Insert and return missing intervals at or before their series' high-water mark."""
    bronze = lake.bronze_intensity
    recover(bronze)
    batch = materialize(with_day_key(first_readings(lake, readings)))
    # Skip partitions before the batch's first day: a high-water mark there precedes every
    # reading, which is equivalent to having no mark.
    first_day = batch.agg(F.min("date_part")).first()[0]
    watermarks = high_water_marks(
        bronze.read_or_empty().filter(F.col("date_part") >= F.lit(first_day))
    )
    start = F.col("from_ts")
    watermark = F.col("mark_ts")
    missing = materialize(
        null_safe_join(find_new_rows(bronze, batch), watermarks, SERIES_KEY)
        .filter(start <= watermark)
        .withColumn("minutes_behind", minutes_between(start, watermark))
        .select(*INTERVAL_KEY, "reading_id", *MEASURES, "minutes_behind")
    )
    bronze.expecting(missing.count()).append(intervals_to_bronze(missing, now))
    return missing


def apply_revisions(lake: Lake, readings: DataFrame, now: datetime) -> DataFrame:
    """Upsert late-arriving actuals and corrections into bronze. Nulls never overwrite values.

    Only day partitions with changes are rewritten, and changed rows get ``now`` as their ingestion
    timestamp. Returns the changed keys with their ``merge_action``, ``inserted`` or ``updated``.
    """
    bronze = lake.bronze_intensity
    recover(bronze)
    latest_measures = F.struct(
        *(last_non_null(F.col(name), READING_ORDER).alias(name) for name in MEASURES)
    )
    valid_readings = filter_timed_readings(readings, lake.rejected_readings)
    batch = materialize(
        with_day_key(
            valid_readings.groupBy(*INTERVAL_KEY).agg(latest_measures.alias("_latest"))
        )
    )
    changes = materialize(
        _build_upsert_rows(
            read_matching_partitions(bronze, batch).drop("ingestion_ts"), batch
        )
    )
    upsert(
        bronze,
        changes.drop("merge_action").withColumn("ingestion_ts", audit_timestamp(now)),
    )
    return changes.select(*INTERVAL_KEY, "merge_action")


def _append_records(lake: Lake, records: DataFrame, now: datetime) -> None:
    records, count = materialize_with_aggregate(records, F.count("*"))
    bronze = lake.bronze_intensity.expecting(count)
    if count or not bronze.exists():
        bronze.append(records_to_bronze(records, audit_timestamp(now), origin=records))


def _build_upsert_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return rows inserted or updated by the batch's ``_latest`` values, with all stored columns."""
    revised = {name: F.coalesce(F.col("_latest")[name], name) for name in MEASURES}
    has_changed = F.array(*revised.values()) != F.array(*MEASURES)
    action = F.when(~F.col("_stored"), "inserted").when(has_changed, "updated")
    matched = with_first_match(
        batch, with_sort_key(stored), DAY_AND_INTERVAL_KEY, ["_place"]
    )
    return (
        coerce_numbers(matched, MEASURES)
        .withColumns({**revised, "merge_action": action})
        .filter(F.col("merge_action").isNotNull())
        .drop("_stored", "_latest", "_place")
    )
