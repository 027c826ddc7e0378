"""Helpers to start streams that write to the lake and to replay archived feeds through them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtide.sources.landing import Landing
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import new_scratch_path, scratch_scope

ARRIVAL_TIME_COLUMNS = {
    "interval_readings": "received_at",
    "interval_responses": "fetched_at",
    "factor_responses": "fetched_at",
}


def start(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or changed rows and a batch tag.

    The checkpoint is stored in the lake under ``job_name``. After an interruption, the last batch
    is retried with the same tag, so ``process_batch`` must be idempotent. If ``every`` sets a
    trigger interval, such as ``"5 minutes"``, the query keeps running; otherwise it stops after
    processing the available data.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep tags unique.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(lake.spark):
            process_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", lake.path("checkpoints", job_name))
        .trigger(**trigger)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


def replay(
    archive: Landing,
    feed: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_chunks: int = 2,
) -> None:
    """Replay an archived feed through a streaming job in chunks ordered by arrival time.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = archive.spark
    feed_df = archive.read_spread(feed)
    arrival = F.unix_seconds(ARRIVAL_TIME_COLUMNS[feed])
    probabilities = [i / n_chunks for i in range(1, n_chunks)]
    boundaries = (
        archive.read(feed)
        .select(arrival.alias("at"))
        .approxQuantile("at", probabilities, 0.01)
    )
    with scratch_scope(spark):
        landing = Landing(spark, new_scratch_path(spark, "inbox"))
        for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
            chunk_df = feed_df.filter((arrival > lower) & (arrival <= upper))
            chunk_df.write.mode("append").parquet(landing.path(feed))
            start_job(landing.stream(feed)).awaitTermination()
