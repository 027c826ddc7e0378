"""Blockwise exponential smoothing of long sequences.

The recurrence is linear: the level at a row is its block's contribution up to that row, plus the
level carried into the block times the cumulative decay. Blocks are therefore smoothed in parallel,
and the sequential step only processes one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.operators.blocks import BLOCK_SIZE, repartition_for_sort

# Upper bound on the inverse decay factor used to scale values within a block.
_MAX_SCALE = 1e100


def with_exponential_mean(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    weight: float,
    block_size: int = BLOCK_SIZE,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``smoothed_value``, computed as ``weight * value + (1 - weight) * previous_level``.

    A group's initial level is its first value. ``position_col`` must hold integers that are unique
    within each group, and values must be non-null. ``n_rows`` sizes the partitions, as in
    :func:`repartition_for_sort`.
    """
    if not 0 < weight < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    decay_factor = 1 - weight
    block_size = min(block_size, int(math.log(_MAX_SCALE) / -math.log(decay_factor)))
    block = F.struct(*keys, floor_div(F.col(position_col), block_size).alias("number"))
    # Spark sorts much faster on a leading numeric column than on a struct.
    block_keys = {"_hash": F.xxhash64(block), "_block": block}
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decay, base = F.col("_decay"), F.col("_base")
    partitioned = repartition_for_sort(
        df.withColumns(block_keys), list(block_keys), n_rows
    ).withColumns(
        {
            "_decay": F.pow(F.lit(decay_factor), F.row_number().over(running_window)),
            "_base": F.first(value_col).over(running_window),
        }
    )
    # Smoothing the offset from the block's first value keeps a constant sequence exact.
    scaled_sum = F.sum((F.col(value_col) - base) / decay)
    summary = F.struct(
        (base + weight * decay * F.col("_sum")).alias("_own"), decay, base
    )

    key_columns = {key: F.col("_block")[key] for key in keys}
    prior_blocks_window = (
        Window.partitionBy(*key_columns.values())
        .orderBy(F.col("_block")["number"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_levels = (
        partitioned.groupBy(*block_keys)
        .agg(
            scaled_sum.alias("_sum"),
            F.min(decay).alias("_decay"),
            F.first(base).alias("_base"),
        )
        .withColumn("_ends", F.collect_list(summary).over(prior_blocks_window))
        .withColumn(
            "_carried",
            F.aggregate("_ends", F.lit(None).cast("double"), _smoothed_level),
        )
        .select(*block_keys, "_carried")
    )
    # Read the keys from the block so both join sides need the same columns and reuse one shuffle.
    return (
        partitioned.withColumn("_sum", scaled_sum.over(running_window))
        .join(carried_levels.hint("merge"), list(block_keys))
        .withColumns(key_columns)
        .select(
            *df.columns,
            _smoothed_level(F.col("_carried"), summary).alias("smoothed_value"),
        )
    )


def _smoothed_level(carried: Column, row: Column) -> Column:
    """Compute a row's level from the level carried into its block (null for the first block)."""
    return row["_own"] + F.coalesce(
        row["_decay"] * (carried - row["_base"]), F.lit(0.0)
    )
