"""Lake jobs exposed as queries over a data directory.

Queries that write tables create a new lake in the session's shared scratch directory, run the job
there and return the result read back from storage. The data directory is never modified.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.documents import json_string
from gridtide.functions.times import audit_timestamp
from gridtide.operators.columns import number_column
from gridtide.operators.joins import null_safe_join
from gridtide.plans import bronze, merges, silver, views
from gridtide.plans.reporting import report
from gridtide.plans.rollback import roll_back_loads
from gridtide.plans.schedule import catch_up
from gridtide.schemas import INTERVAL_KEY, MEASURES, READING_ORDER
from gridtide.sources.landing import Landing
from gridtide.sources.readings import filter_timed_readings, parse_numbers, parse_times
from gridtide.sources.snapshots import inspect_snapshots, explode_snapshot_members
from gridtide.sources.verdicts import quarantine_responses
from gridtide.storage.compaction import compact, get_partition_stats
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import materialize

# Default run time for these queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 4, 8, 12, tzinfo=timezone.utc)


def read_refined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed history and transform it to silver detail without writing it."""
    return silver.refine_intervals(Landing(spark, data_dir).history())


def count_history_rows(spark: SparkSession, data_dir: str) -> int:
    """Count the landed history rows, including duplicate keys, without reading any columns."""
    return Landing(spark, data_dir).history().count()


def read_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed readings that identify an interval, with parsed timestamps and measures."""
    return filter_timed_readings(Landing(spark, data_dir).readings())


def create_lake_with_history(landing: Landing) -> Lake:
    """Create a scratch lake and seed its bronze table with the landed history."""
    lake = Lake.scratch(landing.spark)
    bronze.import_history(lake, landing.history())
    return lake


def read_bronze_intervals(lake: Lake) -> DataFrame:
    """Read the bronze intervals, selecting only the columns common to all loads."""
    bronze_df = lake.bronze_intensity.read()
    return bronze_df.select(*INTERVAL_KEY, *MEASURES, "date_part", "ingestion_ts")


def scan_factor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fuel and factor in the landed snapshots, quarantining invalid snapshots."""
    inspected = inspect_snapshots(Landing(spark, data_dir).snapshots())
    return explode_snapshot_members(
        quarantine_responses(inspected, Lake.scratch(spark).rejected_snapshots)
    )


def type_readings_strict(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Convert readings to bronze rows, quarantining those with an unparseable timestamp."""
    readings = Landing(spark, data_dir).readings()
    return bronze.type_readings(readings, now, Lake.scratch(spark).rejected_readings)


def type_factor_entries(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Convert the long-format catalogue to bronze rows."""
    return bronze.type_catalogue(Landing(spark, data_dir).factor_entries(), now)


def catch_up_scheduled_loads(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, num_runs: int = 8
) -> DataFrame:
    """Replay daily loads up to ``now`` into an empty lake and return the bronze intervals."""
    lake = Lake.scratch(spark)
    schedule = [now - timedelta(days=days_ago) for days_ago in range(num_runs)]
    catch_up(lake, Landing(spark, data_dir).responses(), schedule)
    return read_bronze_intervals(lake).drop("date_part")


def upsert_keep_existing(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the same readings twice to simulate a collector retry, and return bronze."""
    landing = Landing(spark, data_dir)
    lake = create_lake_with_history(landing)
    readings = landing.readings()
    merges.insert_readings(lake, readings, now)
    merges.insert_readings(lake, readings, now)
    return read_bronze_intervals(lake)


def upsert_new_columns(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load responses with schema evolution and return bronze with three of the new columns."""
    landing = Landing(spark, data_dir)
    lake = create_lake_with_history(landing)
    merges.insert_responses(lake, landing.responses(), now)
    bronze_df = lake.bronze_intensity.read()
    return bronze_df.select(*INTERVAL_KEY, *MEASURES, *_evolved_columns(bronze_df))


def compact_bronze(spark: SparkSession, data_dir: str, appends: int = 4) -> DataFrame:
    """Append in batches, compact, and return bronze with per-day file counts before and after."""
    table = Lake.scratch(spark).bronze_intensity
    history = bronze.with_day_key(Landing(spark, data_dir).history())
    sized_table = table.expecting(history.count() // max(appends, 1))
    for batch_index in range(appends):
        sized_table.append(
            history.filter(F.pmod("row_id", F.lit(appends)) == batch_index)
        )

    def get_file_counts(alias: str) -> DataFrame:
        return get_partition_stats(table).select(
            "date_part", F.col("file_count").alias(alias)
        )

    counts_before = materialize(get_file_counts("files_before"))
    compact(table, min_files=2)
    file_counts = null_safe_join(
        counts_before, get_file_counts("files_after"), ["date_part"]
    )
    return null_safe_join(
        table.read(), F.broadcast(materialize(file_counts)), ["date_part"]
    )


def upsert_revisions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert late actuals and corrections, and return bronze with each interval's merge action."""
    landing = Landing(spark, data_dir)
    lake = create_lake_with_history(landing)
    changes = merges.apply_revisions(lake, landing.readings(), now)
    bronze_df = read_bronze_intervals(lake)
    # Only rows with this run's ingestion timestamp can have changed, so the rest skip the join.
    is_current_run = F.col("ingestion_ts").eqNullSafe(audit_timestamp(now))
    return (
        null_safe_join(
            bronze_df.filter(is_current_run),
            changes.hint("merge"),
            INTERVAL_KEY,
            "left",
        )
        .unionByName(bronze_df.filter(~is_current_run), allowMissingColumns=True)
        .select(*INTERVAL_KEY, *MEASURES, "merge_action")
        .fillna({"merge_action": "unchanged"})
    )


def backfill_missed_intervals(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backfill late-arriving intervals behind the watermarks and return the inserted rows."""
    landing = Landing(spark, data_dir)
    return merges.backfill(create_lake_with_history(landing), landing.readings(), now)


def silver_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver detail directly from raw readings. Unparseable timestamps become null."""
    parsed = parse_numbers(parse_times(Landing(spark, data_dir).readings()))
    readings = materialize(parsed.select(*INTERVAL_KEY, *READING_ORDER, *MEASURES))
    return silver.refine_intervals(readings, READING_ORDER).drop(
        "received_at", *MEASURES
    )


def daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max and count of values per series and UTC day without writing tables."""
    return silver.summarize_days(read_refined_history(spark, data_dir))


def describe_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact intensity statistics, per series and overall."""
    return views.describe_series(read_refined_history(spark, data_dir))


def describe_intensity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intensity statistics with approximate quartiles, per series and overall."""
    return views.describe_series_approx(read_refined_history(spark, data_dir))


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five silver intervals."""
    return views.preview(read_refined_history(spark, data_dir))


def view_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset for the daily intensity chart."""
    return views.daily_series(daily_intensity(spark, data_dir))


def view_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset for the level distribution chart."""
    return views.level_distribution(read_refined_history(spark, data_dir))


def view_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset for the fuel ranking chart."""
    return views.factor_ranking(Landing(spark, data_dir).factor_sheets())


def _text_column(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null string column if it is missing from the schema."""
    return (F.col(name) if name in df.columns else F.lit(None).cast("string")).alias(
        name
    )


def _evolved_columns(df: DataFrame) -> list[Column]:
    numeric_cols = (
        number_column(df, c).alias(c) for c in ("intensity_spread", "intensity_basis")
    )
    return [*numeric_cols, _text_column(df, "source_method")]


def _store_raw_history(lake: Lake, history: DataFrame) -> None:
    lake.bronze_intensity.expecting(history.count()).replace(
        bronze.with_day_key(history)
    )
