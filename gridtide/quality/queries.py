"""Data quality checks exposed as queries over a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from gridtide.plans.queries import (
    AS_OF,
    create_lake_with_history,
    read_refined_history,
    read_typed_readings,
)
from gridtide.quality import coverage, deliveries, repairs, responses, values
from gridtide.sources.landing import Landing
from gridtide.storage.lake import Lake


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every interval response so that no invalid body is silently dropped."""
    responses_df = Landing(spark, data_dir).responses()
    return responses.compute_response_verdicts(
        responses_df, Lake.scratch(spark).rejected_responses
    )


def validate_factor_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every catalogue snapshot before it can replace the stored catalogue."""
    snapshots_df = Landing(spark, data_dir).snapshots()
    return responses.compute_snapshot_verdicts(
        snapshots_df, Lake.scratch(spark).rejected_snapshots
    )


def request_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which range requests succeeded, needed retries or must be reissued."""
    return responses.classify_retry_outcomes(Landing(spark, data_dir).responses())


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of landed records to detect schema drift."""
    return responses.profile_fields(Landing(spark, data_dir).responses())


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and what keep-first deduplication discards."""
    return coverage.find_key_conflicts(Landing(spark, data_dir).history())


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges missing from each series."""
    return coverage.gaps(Landing(spark, data_dir).history())


def irregular_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored intervals that are not valid half-hour slots."""
    return coverage.find_irregular_intervals(Landing(spark, data_dir).history())


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured, forecast-only, blank and missing slots per series and day."""
    return coverage.compute_completeness(read_refined_history(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a meter reported the same actual value for at least three hours."""
    return values.find_stuck_runs(read_refined_history(spark, data_dir))


def intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals whose intensity is an outlier for their series."""
    return values.find_outliers(read_refined_history(spark, data_dir))


def interval_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each interval's actual and forecast values."""
    return deliveries.build_revision_history(read_typed_readings(spark, data_dir))


def daily_as_known_then(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 4, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Compare daily aggregates as of ``cutoff`` with their latest values."""
    return deliveries.compare_days_as_of(read_typed_readings(spark, data_dir), cutoff)


def reconcile_feed_with_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored history with delivered readings per series and day."""
    return deliveries.reconcile(
        read_refined_history(spark, data_dir), read_typed_readings(spark, data_dir)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays of actual values to help size the lookback window for loads."""
    return deliveries.summarize_arrival_delays(read_typed_readings(spark, data_dir))


def distinct_intervals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct intervals and series delivered each day."""
    return deliveries.estimate_delivery_volume(read_typed_readings(spark, data_dir))


def request_plan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Plan the requests needed to bring every series up to ``now`` and backfill its gaps."""
    landing = Landing(spark, data_dir)
    return repairs.plan_requests(landing.history_or_empty(), landing.register(), now)
