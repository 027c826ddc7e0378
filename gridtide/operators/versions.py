"""Build a version history (SCD Type 2) from repeated observations of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div
from gridtide.operators.blocks import BLOCK_SIZE, with_running_totals, with_next_values
from gridtide.operators.positions import (
    ROWS_PER_TASK,
    route_by_group_size,
    with_position_by_ranges,
)
from gridtide.operators.spans import merge_spans
from gridtide.storage.scratch import materialize


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe) into one version.

    The first ``order`` column is the observation time. Returns the key and value columns,
    ``version_no``, ``observation_count``, ``valid_from`` and ``valid_to``, which is the start of
    the next version or null.
    """

    def build_for_small_groups(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state = F.struct(*value_columns)
        changes = small_groups.withColumns(
            {
                "_place": F.row_number().over(window),
                "_end": F.count("*").over(full_window) + 1,
                "_same": state.eqNullSafe(F.lag(state).over(window)),
            }
        ).filter(~F.col("_same"))
        run_length = F.coalesce(F.lead("_place").over(window), F.col("_end")) - F.col(
            "_place"
        )
        return changes.select(
            *keys,
            F.row_number().over(window).cast("long").alias("version_no"),
            *value_columns,
            run_length.alias("observation_count"),
            F.col(order[0]).alias("valid_from"),
            F.lead(order[0]).over(window).alias("valid_to"),
        )

    def build_for_large_groups(large_groups: DataFrame) -> DataFrame:
        numbered = with_position_by_ranges(
            large_groups.select(*keys, *value_columns, *order), keys, order
        )
        return build_versions_by_position(
            with_validity(numbered, keys, order[0]), keys, value_columns
        )

    return route_by_group_size(
        df, keys, build_for_small_groups, build_for_large_groups, rows_per_task
    )


def with_validity(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add a validity period from each row's time to that of the next row by ``position``."""
    return with_next_values(df, keys, "position", [time_col]).withColumnsRenamed(
        {time_col: "valid_from", f"next_{time_col}": "valid_to"}
    )


def build_versions_by_position(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Build versions from rows that already have ``position``, ``valid_from`` and ``valid_to``.

    Like :func:`build_version_history`, but a gap in a key's positions also ends a version.
    """
    position = F.col("position")
    runs = merge_spans(
        df.withColumn("_last", F.struct("position", "valid_to")),
        [*keys, *value_columns],
        position,
        position + 1,
        {"valid_from": F.min, "_last": F.max},
    )
    runs = materialize(runs.withColumn("runs", F.lit(1)))
    block = floor_div(F.col("span_from"), BLOCK_SIZE)
    return with_running_totals(runs, keys, "span_from", block, ["runs"]).select(
        *keys,
        (F.col("runs_before") + 1).alias("version_no"),
        *value_columns,
        (F.col("span_to") - F.col("span_from")).alias("observation_count"),
        "valid_from",
        F.col("_last.valid_to").alias("valid_to"),
    )
