"""Row numbering and ranking for groups of any size, in any sort order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.functions.numbers import magnitude_band
from gridtide.operators.blocks import with_running_totals
from gridtide.operators.joins import null_safe_join
from gridtide.storage.scratch import materialize

ROWS_PER_TASK = 100_000


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``ordinary`` to groups of up to ``rows_per_task`` rows and ``crowded`` to larger ones.

    Both must compute the same result. ``ordinary`` may process a whole group in one task, which is
    the cheaper plan; ``crowded`` must not.
    """
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys_df = materialize(
        sizes_df.filter(F.col("_size") > rows_per_task).select(*keys)
    )
    if hot_keys_df.isEmpty():
        return ordinary(df)
    return ordinary(null_safe_join(df, hot_keys_df, keys, "left_anti")).unionByName(
        crowded(null_safe_join(df, hot_keys_df, keys, "left_semi"))
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group in the given order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return route_by_group_size(
        df,
        keys,
        ordinary=lambda small_df: small_df.withColumn(
            "position", row_number.cast("long")
        ),
        crowded=lambda large_df: with_position_by_ranges(large_df, keys, order),
        rows_per_task=rows_per_task,
    )


def with_position_by_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Compute :func:`with_position` using range partitioning to spread a group over many tasks.

    Range boundaries are sampled and can differ between evaluations, so the sorted rows are
    materialized before they are counted.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_size")
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.min("_row").alias("_first_row"), F.count("*").alias("_size"))
        .select(
            *keys,
            "_range",
            (preceding_count - F.col("_first_row") + 1).alias("_offset"),
        )
    )
    return null_safe_join(sorted_df, offsets_df, [*keys, "_range"]).select(
        *map(quoted_col, df.columns),
        (F.col("_row") + F.col("_offset")).alias("position"),
    )


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank`` (one plus the number of rows in the group with a lower value) and ``group_size``.

    ``df`` is evaluated twice and joined on ``value_col``, so it must be deterministic.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    ranks_df = with_running_totals(
        value_counts_df, keys, value_col, magnitude_band(F.col(value_col)), ["ties"]
    ).select(
        *keys,
        value_col,
        (F.col("ties_before") + 1).alias("rank"),
        F.col("ties_total").alias("group_size"),
    )
    return null_safe_join(df, ranks_df, [*keys, value_col])
