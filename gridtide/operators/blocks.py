"""Window operations for groups that are too large for a single task.

A standard window sends an entire group to one task. These operators split each group into ordered
blocks, process the blocks in parallel, and exchange only a few rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.session import MAX_TASK_ROWS, estimate_sort_partitions

BLOCK_SIZE = 4096


def repartition_for_sort(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int | None
) -> DataFrame:
    """Repartition by ``keys`` into partitions small enough to sort in memory.

    ``n_rows`` is a rough upper bound on the row count. Without it, Spark sizes partitions by
    compressed bytes, and they grow with the table. Spark also picks the partition count when the
    data fits in one task.
    """
    if n_rows is None or n_rows <= MAX_TASK_ROWS:
        return df.repartition(*keys)
    return df.repartition(
        estimate_sort_partitions(df.sparkSession, n_rows, MAX_TASK_ROWS), *keys
    )


def with_bounded_windows(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    *stages: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
    block_size: int = BLOCK_SIZE,
    n_rows: int | None = None,
) -> DataFrame:
    """Add window columns that look at most ``before`` positions back and ``after`` ahead.

    ``position`` is an integer column that is unique within each group. Each stage receives a window
    ordered by it and returns columns that later stages may use; the bounds must cover all stages
    combined. Rows near a block boundary are replicated to the adjacent block. ``n_rows`` sizes the
    partitions, as in :func:`repartition_for_sort`.
    """
    position_col = F.col(position)
    block_ids = F.sequence(
        floor_div(position_col - after, block_size),
        floor_div(position_col + before, block_size),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    blocked_df = repartition_for_sort(
        df.withColumn("_block", F.explode(block_ids)), [*keys, "_block"], n_rows
    )
    for stage in stages:
        blocked_df = blocked_df.withColumns(dict(stage(window)))
    return blocked_df.filter(
        F.col("_block") == floor_div(position_col, block_size)
    ).drop("_block")


def with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Sequence[str],
    block_size: int = BLOCK_SIZE,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``next_<name>`` for each of ``columns`` from the group's next row, regardless of gaps.

    ``position`` is an integer column that is unique within each group. ``n_rows`` sizes the
    partitions, as in :func:`repartition_for_sort`.
    """
    payload = F.struct(*(F.col(name).alias(f"next_{name}") for name in columns))
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    blocked_df = df.withColumn("_block", floor_div(F.col(position), block_size))
    lead_df = repartition_for_sort(blocked_df, [*keys, "_block"], n_rows).withColumns(
        {
            "_next": F.lead(payload).over(block_window),
            "_opens": F.lag(position).over(block_window).isNull(),
        }
    )
    is_block_end = F.col("_next").isNull()
    block_ends_df = (
        lead_df.filter(F.col("_opens") | is_block_end)
        .withColumn(
            "_beyond", F.lead(payload).over(Window.partitionBy(*keys).orderBy(position))
        )
        .filter(is_block_end)
        .select(*df.columns, "_beyond.*")
    )
    return (
        lead_df.filter(~is_block_end)
        .select(*df.columns, "_next.*")
        .unionByName(block_ends_df)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total``: sums over a group's preceding and all rows.

    ``order`` must be unique within each group, and ``block`` must be non-decreasing in ``order``.
    """
    blocked_df = df.withColumn("_block", F.struct(*keys, block.alias("number")))
    group_window = Window.partitionBy(*(F.col("_block")[key] for key in keys))
    running_window = group_window.orderBy(F.col("_block")["number"])
    offsets_df = (
        blocked_df.groupBy("_block")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            "_block",
            *(
                (F.sum(w).over(running_window) - F.col(w)).alias(f"{w}_before")
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
    )
    block_window = Window.partitionBy("_block").orderBy(order)
    prefix_sums = {
        f"{w}_before": F.col(f"{w}_before") + F.sum(w).over(block_window) - F.col(w)
        for w in weights
    }
    return blocked_df.join(offsets_df, "_block").withColumns(prefix_sums).drop("_block")


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Ranges longer than ``block_size`` are split into blocks and repartitioned before being exploded.
    The partition count is explicit because Spark would coalesce such small input into one partition.
    """
    start = F.col("_start")
    is_long = last - first >= block_size
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short_ranges_df = df.filter(~is_long).withColumn(
        name, F.explode(F.sequence(first, last, F.lit(1)))
    )
    return short_ranges_df.unionByName(
        df.filter(is_long)
        .withColumn("_start", F.explode(F.sequence(first, last, F.lit(block_size))))
        .repartition(n_partitions)
        .withColumn(
            name, F.explode(F.sequence(start, F.least(start + block_size - 1, last)))
        )
        .drop("_start")
    )
