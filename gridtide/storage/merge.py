"""Merge a batch into a stored table by key.

A merge reads and writes only the partitions present in the batch, so its cost scales with the
batch rather than the table's history. This requires a row's key to determine its partition. Every
merge is idempotent, and key comparisons are null-safe.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.operators.interval_sets import has_timestamp_bounds, anti_join_intervals
from gridtide.operators.joins import null_safe_join
from gridtide.operators.ranges import upsert_rows
from gridtide.storage.journal import Journal
from gridtide.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_scope,
)
from gridtide.storage.tables import UNFINISHED_WRITE_MESSAGE, Table, build_isin_filter

log = logging.getLogger(__name__)

INSERT, REWRITE = "insert", "rewrite"


def get_journal(table: Table, kind: str) -> Journal:
    """Return the insert or rewrite journal. Table reads skip it; replacing the table drops it."""
    return Journal(table.spark, f"{table.path}/_journal", kind)


def recover(table: Table) -> None:
    """Complete any interrupted writes. A table's writer must call this first."""
    table.finish_replacing()
    get_journal(table, REWRITE).finish(table.replace_partitions)
    get_journal(table, INSERT).finish(lambda df: _append_new_rows(table, df, df))


def read_committed(table: Table) -> DataFrame:
    """Read a table written by another job, raising an error if a write is incomplete."""
    if any(get_journal(table, kind).open_entries() for kind in (INSERT, REWRITE)):
        raise RuntimeError(f"{table.path} {UNFINISHED_WRITE_MESSAGE}")
    return table.read()


def read_matching_partitions(table: Table, batch: DataFrame) -> DataFrame:
    """Read the table partitions present in the batch. This triggers evaluation of the batch."""
    if not table.partition_by or not table.exists():
        return table.read_or_empty()
    top_level_col, *subpartition_cols = table.partition_by
    partition_values = {
        row[0]
        for row in batch.select(F.col(top_level_col).cast("string"))
        .distinct()
        .collect()
    }
    existing_df = table.read_folders(lambda value: value in partition_values)
    if subpartition_cols:
        return existing_df.filter(
            build_isin_filter(
                batch, F.struct(top_level_col, *subpartition_cols).cast("string")
            )
        )
    return existing_df


def find_new_rows(
    table: Table, batch: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return the batch rows whose keys are not in the table.

    ``origin`` is an optional DataFrame that covers the batch's partitions and is cheaper to read.
    """
    existing_df = read_matching_partitions(table, batch if origin is None else origin)
    return anti_join_on_keys(batch, existing_df, table.keys)


def anti_join_on_keys(
    batch: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows with no matching key in ``existing_df``."""
    existing_df = existing_df.select(*keys)
    if has_timestamp_bounds(existing_df) and has_timestamp_bounds(batch):
        return anti_join_intervals(batch, existing_df, keys)
    # Force a sort-merge join: sorted keys compress so well that Spark would broadcast millions.
    return null_safe_join(batch, existing_df.hint("merge"), keys, "left_anti")


def insert_new(table: Table, batch: DataFrame, origin: DataFrame | None = None) -> None:
    """Append rows with new keys, keeping the existing row on conflict. No stored file is modified.

    The batch must have one row per key. Retrying an interrupted insert adds only the missing rows.
    Passing ``origin`` (see :func:`find_new_rows`) avoids materializing the batch.
    """
    recover(table)
    if not table.exists():
        table.append(batch)
        return
    with scratch_scope(table.spark):
        if origin is None:
            batch = origin = materialize(batch, table.spark)
        _append_new_rows(table, batch, origin)


def append_durably(table: Table, batch: DataFrame) -> None:
    """Journal and append rows whose keys are known to be new, so :func:`recover` can resume.

    Use this for a batch that was selected based on the recovered table's contents, and that a
    rerun could not reproduce after a partial write.
    """
    get_journal(table, INSERT).write(batch, table.append)


def rewrite_partitions(table: Table, df: DataFrame) -> None:
    """Overwrite the partitions present in ``df``, with no data loss if the run is interrupted.

    ``df`` may be derived from the table itself, provided :func:`recover` was called first.
    """
    if not table.partition_by:
        raise ValueError(f"{table.path} has no partitions to rewrite")
    get_journal(table, REWRITE).write(df, table.replace_partitions)


def restate_partitions(
    table: Table, affected_df: DataFrame, replacement_df: DataFrame
) -> None:
    """Replace the contents of the partitions present in ``affected_df`` with ``replacement_df``.

    Spark's dynamic partition overwrite cannot drop a partition, so the whole table is replaced if
    one becomes empty. Otherwise, no other partitions are written.
    """
    partition_cols = table.partition_by
    affected_partitions, nonempty_partitions = (
        df.select(*partition_cols).distinct() for df in (affected_df, replacement_df)
    )
    if null_safe_join(
        affected_partitions, nonempty_partitions, partition_cols, "left_anti"
    ).isEmpty():
        rewrite_partitions(table, replacement_df)
        return
    log.warning(
        "A partition of %s has no rows left, so the table is written anew", table.path
    )
    unaffected_df = null_safe_join(
        table.read(), affected_partitions, partition_cols, "left_anti"
    )
    table.replace(unaffected_df.unionByName(replacement_df, allowMissingColumns=True))


def upsert(table: Table, batch: DataFrame) -> None:
    """Insert the batch, replacing existing rows on conflict. It must have one row per key."""
    recover(table)
    with scratch_scope(table.spark):
        batch = materialize(batch, table.spark)
        keys = list(dict.fromkeys([*table.partition_by, *table.keys]))
        rewrite_partitions(
            table.keeping_ranges(),
            upsert_rows(batch, read_matching_partitions(table, batch), keys),
        )


def _append_new_rows(table: Table, batch: DataFrame, origin: DataFrame) -> None:
    with scratch_scope(table.spark):
        new_rows_df, row_count = materialize_with_aggregate(
            find_new_rows(table, batch, origin), F.count("*")
        )
        if row_count:
            table.expecting(row_count).append(new_rows_df)
        log.info("Added %d rows to %s", row_count, table.path)
