"""Validation verdicts and quarantine handling for landed responses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.functions.documents import allow_duplicate_json_keys
from gridtide.functions.times import day_key
from gridtide.operators.columns import with_columns_no_pushdown
from gridtide.storage.merge import insert_new
from gridtide.storage.scratch import materialize_with_aggregate
from gridtide.storage.tables import Table

log = logging.getLogger(__name__)

OK = "ok"
EMPTY = "empty"
FAILED = "failed"
MALFORMED = "malformed"
BAD_TIME = "bad_time"
NO_TIME = "no_time"
NAME_CLASH = "name_clash"

MIN_ERROR_STATUS = 400


def is_successful() -> Column:
    """Check that a request neither timed out (null status) nor returned an HTTP error."""
    return F.coalesce(F.col("http_status") < MIN_ERROR_STATUS, F.lit(False))


def is_usable() -> Column:
    """Check that an inspected response has records that can be loaded."""
    return F.col("verdict") == OK


def with_verdict(
    responses_df: DataFrame, records: Column, invalid_verdict: str, is_invalid: Column
) -> DataFrame:
    """Add the parsed ``records`` (null for failed or malformed responses) and the ``verdict``.

    ``is_invalid`` is a feed-specific predicate on ``records`` that yields ``invalid_verdict``.
    """
    allow_duplicate_json_keys(responses_df.sparkSession)
    parsed_df = with_columns_no_pushdown(
        responses_df, {"records": F.when(is_successful(), records)}
    )
    verdict = (
        F.when(~is_successful(), FAILED)
        .when(F.col("records").isNull(), MALFORMED)
        .when(F.size("records") == 0, EMPTY)
        .when(is_invalid, invalid_verdict)
        .otherwise(OK)
    )
    return parsed_df.withColumn("verdict", verdict)


def quarantine_rows(
    inspected_df: DataFrame,
    is_rejected: Column,
    arrival_col: str,
    quarantine: Table,
    *output_cols: str,
) -> DataFrame:
    """Quarantine the rejected rows and return ``output_cols`` for all rows.

    Both outputs are materialized in one pass to avoid parsing twice. Quarantined rows are stored
    by the month of ``arrival_col`` and deduplicated across redeliveries.
    """
    raw_cols = [
        name
        for name in StructType.fromDDL(quarantine.schema).names
        if name != "arrival_month"
    ]
    projected_df = inspected_df.select(
        *output_cols, F.when(is_rejected, F.struct(*raw_cols)).alias("_rejected")
    )
    materialized_df, rejected_count = materialize_with_aggregate(
        projected_df, F.count("_rejected"), quarantine.spark
    )
    if rejected_count:
        log.warning("%d rejected rows are kept in %s", rejected_count, quarantine.path)
    if rejected_count or not quarantine.exists():
        month = day_key(F.col(arrival_col)).substr(1, len("yyyy-MM"))
        rejected_df = materialized_df.filter(F.col("_rejected").isNotNull()).select(
            "_rejected.*"
        )
        quarantine_df = rejected_df.withColumn("arrival_month", month)
        insert_new(
            quarantine,
            quarantine_df.dropDuplicates(list(quarantine.keys)),
            origin=quarantine_df,
        )
    return materialized_df.select(*output_cols)


def quarantine_responses(inspected_df: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine the rejected responses and return all responses without the ``body`` column."""
    is_rejected = ~F.col("verdict").isin(OK, EMPTY)
    output_cols = inspected_df.drop("body").columns
    return quarantine_rows(
        inspected_df, is_rejected, "fetched_at", quarantine, *output_cols
    )
