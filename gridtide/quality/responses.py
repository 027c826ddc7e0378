"""Data quality checks for landed responses: validation, retry outcomes and field profiling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.documents import is_json_object
from gridtide.operators.joins import null_safe_join
from gridtide.sources.fields import count_shapes, leaf_fields
from gridtide.sources.responses import has_bad_time, inspect_responses, with_payloads
from gridtide.sources.snapshots import inspect_snapshots
from gridtide.sources.verdicts import is_successful, is_usable, quarantine_responses
from gridtide.storage.scratch import materialize
from gridtide.storage.tables import Table

REQUEST_KEY = ("series_id", "requested_from", "requested_to")


def compute_response_verdicts(responses_df: DataFrame, quarantine: Table) -> DataFrame:
    """Return each interval response's verdict and record counts, quarantining rejected ones."""

    def has_no_value(record: Column) -> Column:
        return (
            record["intensity_actual"].isNull() & record["intensity_forecast"].isNull()
        )

    verdicts_df = quarantine_responses(
        inspect_responses(responses_df), quarantine
    ).select(
        "response_id",
        "series_id",
        "verdict",
        _size(F.col("records")).alias("record_count"),
        _count(F.col("records"), has_bad_time).alias("bad_time_count"),
        _count(F.col("records"), has_no_value).alias("no_value_count"),
    )
    return verdicts_df.distinct()


def compute_snapshot_verdicts(snapshots_df: DataFrame, quarantine: Table) -> DataFrame:
    """Return each catalogue snapshot's verdict and entry counts, quarantining rejected ones."""
    entries = F.flatten("records")
    return quarantine_responses(inspect_snapshots(snapshots_df), quarantine).select(
        "snapshot_id",
        "series_id",
        "verdict",
        _size(F.col("records")).alias("record_count"),
        _size(F.array_distinct(entries["fuel"])).alias("fuel_count"),
        _count(entries, lambda entry: entry["gco2_value"].isNull()).alias(
            "bad_value_count"
        ),
    )


def classify_retry_outcomes(
    responses_df: DataFrame, max_attempts: int = 3
) -> DataFrame:
    """Classify each range request as ``first_try``, ``retried``, ``gave_up`` or ``pending``."""
    succeeded = is_successful() & is_json_object(F.col("body"))
    attempts_df = responses_df.select(
        "response_id",
        *REQUEST_KEY,
        "fetched_at",
        F.when(succeeded, F.col("attempt")).alias("good"),
    ).distinct()
    first_success = F.min("good")
    attempt_count = F.count("*")
    outcome = (
        F.when(first_success == 1, "first_try")
        .when(first_success.isNotNull(), "retried")
        .when(attempt_count >= max_attempts, "gave_up")
        .otherwise("pending")
    )
    return attempts_df.groupBy(*REQUEST_KEY).agg(
        attempt_count.alias("attempt_count"),
        first_success.alias("good_attempt"),
        outcome.alias("outcome"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Return record and series counts and first/last seen times per field and JSON type.

    Only usable records are profiled. They are pre-aggregated by shape, so the shuffle does not
    grow with the number of fields.
    """
    usable_df = with_payloads(inspect_responses(responses_df).filter(is_usable()))
    shape_counts = F.inline(count_shapes(F.col("records.payload")))
    shape_stats_df = materialize(
        usable_df.select("response_id", "series_id", "fetched_at", shape_counts)
        .dropDuplicates(["response_id", "shape"])
        .groupBy("series_id", "shape")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.any_value("payload").alias("payload"),
        )
    )
    field_path = F.array_join("path", ".").alias("field_path")
    fields_df = (
        leaf_fields(shape_stats_df).select("shape", field_path, "json_type").distinct()
    )
    return (
        null_safe_join(shape_stats_df, fields_df, ["shape"])
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count_distinct("series_id").alias("series_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _size(items: Column) -> Column:
    return F.array_size(items).cast("long")


def _count(items: Column, condition: Callable[[Column], Column]) -> Column:
    return _size(F.filter(items, condition))
