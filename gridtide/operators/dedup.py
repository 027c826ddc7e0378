"""Deduplication to one row, or one value, per key.

Everything here is a plain aggregation, so duplicates are combined map-side and each task shuffles
only one row per key. Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by the ``order`` columns, which must not be null."""
    return _deduplicate(rows, keys, order, F.min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by the ``order`` columns, which must not be null."""
    return _deduplicate(rows, keys, order, F.max_by)


def last_non_null(value: Column, order: Sequence[str]) -> Column:
    """Return an aggregate expression for the last non-null value by the ``order`` columns."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # One aggregate per column lets Catalyst prune unused columns and hash-aggregate numeric ones.
        deduped_df = grouped.agg(
            *(
                agg_func(quoted_col(name), quoted_col(order[0])).alias(name)
                for name in value_cols
            )
        )
    else:
        selected_row = agg_func(
            F.struct(*map(quoted_col, value_cols)), F.struct(*order)
        )
        deduped_df = grouped.agg(selected_row.alias("_winner")).select(
            *keys, "_winner.*"
        )
    return deduped_df.select(*map(quoted_col, rows.columns))
