"""Compaction of the small files produced by frequent loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.operators.joins import null_safe_join
from gridtide.session import MAX_TASK_ROWS
from gridtide.storage.merge import (
    REWRITE,
    get_journal,
    recover,
    read_matching_partitions,
)
from gridtide.storage.scratch import materialize, scratch_scope
from gridtide.storage.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_stats(table: Table) -> DataFrame:
    """Return the ``file_count``, ``file_bytes`` and ``row_count`` of each partition."""
    metadata_df = table.read().select(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        metadata_df.groupBy(*metadata_df.columns)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*table.partition_by)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("file_bytes"),
            F.sum("row_count").alias("row_count"),
        )
    )


def compact(
    table: Table,
    min_files: int = 8,
    target_bytes: int = TARGET_FILE_BYTES,
    reduce_rows: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Rewrite only the fragmented partitions, into files of about ``target_bytes``.

    A partition is fragmented if it has at least ``min_files`` files and twice as many as it needs.
    The data is unchanged unless ``reduce_rows`` is given to drop superseded rows.
    Output files are sorted, unless any would exceed ``MAX_TASK_ROWS``. In that case the sort is
    skipped and they contain the concatenated sorted runs of the input files.
    """
    if not table.exists():
        return
    recover(table)
    target_file_count = F.ceil(F.col("file_bytes") / target_bytes)
    is_fragmented = F.col("file_count") >= F.greatest(
        F.lit(min_files), 2 * target_file_count
    )
    first_file_id = (
        F.sum(target_file_count).over(Window.orderBy(*table.partition_by))
        - target_file_count
    )
    rows_per_file = (F.col("row_count") / target_file_count).alias("rows")
    file_layout = F.struct(
        first_file_id.alias("first"), target_file_count.alias("count"), rows_per_file
    ).alias("_files")
    plan_df = (
        get_partition_stats(table)
        .filter(is_fragmented)
        .select(*table.partition_by, file_layout)
    )
    with scratch_scope(table.spark):
        plan_df = materialize(plan_df)
        num_files, max_rows_per_file = plan_df.agg(
            F.sum("_files.count"), F.max("_files.rows")
        ).first()
        if not num_files:
            return
        target_table = (
            table if max_rows_per_file <= MAX_TASK_ROWS else table.keeping_ranges()
        )

        def write_compacted(df: DataFrame) -> None:
            file_offset = F.pmod(
                F.xxhash64(*map(quoted_col, df.columns)), F.col("_files.count")
            )
            file_id = (F.col("_files.first") + file_offset).cast("int")
            planned_df = null_safe_join(df, F.broadcast(plan_df), table.partition_by)
            # Use one task per file; hash partitioning could send several large files to one task.
            repartitioned_df = planned_df.repartitionById(num_files, file_id).drop(
                "_files"
            )
            target_table.replace_partitions(repartitioned_df, spread=False)

        existing_df = read_matching_partitions(table, plan_df)
        get_journal(table, REWRITE).write(
            reduce_rows(existing_df) if reduce_rows else existing_df, write_compacted
        )
