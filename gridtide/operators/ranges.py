"""Per-key operations on range partitions, so that one shuffle also clusters rows for writing.

Range partitioning keeps adjacent rows together, which compresses about twice as well as hash
partitioning. A key cannot span partitions, so hot keys are detected first and processed separately.
The sample used to detect them only affects routing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.operators.dedup import keep_first
from gridtide.operators.joins import null_safe_join
from gridtide.session import MAX_TASK_ROWS, estimate_sort_partitions
from gridtide.storage.scratch import materialize

HOT_KEY_THRESHOLD = 100_000
SAMPLE_FRACTION = 0.001

# Below MANY_RANGES, Spark scans the range bounds linearly for every row, so partitioning time
# grows quadratically with the row count. That is only cheap for a few ranges.
FEW_RANGES, MANY_RANGES = 32, 144


def keep_first_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`gridtide.operators.dedup.keep_first`, into sorted key ranges."""
    split = _split_hot_keys(rows, keys)
    partitioned = _repartition_by_key_range(
        split.collapsed(keys, order), keys, split.usual_count
    )
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return partitioned.withColumn("_winner", is_first).filter("_winner").drop("_winner")


def keep_first_bounded(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, for input that is cheap to read and has few duplicates.

    Aggregation holds every key a task reads in memory, and compressed files can contain millions
    of them. Input that exceeds the per-task row limit is therefore range-partitioned first.
    """
    deduplicate = keep_first if rows.count() <= MAX_TASK_ROWS else keep_first_in_ranges
    return deduplicate(rows, keys, order)


def with_first_match(
    batch: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Left-join the batch to the first row per key in ``rows``, flagging matches in ``_stored``.

    The batch must have one row per key, be cheap to read and share only key columns with ``rows``.
    """
    split = _split_hot_keys(rows, keys)
    combined = _union_in_key_ranges(
        batch, split.collapsed(keys, order), keys, split.usual_count
    )
    is_stored = F.col("_stored")
    window = Window.partitionBy(*keys).orderBy("_stored", *order)
    is_match = ~F.lag(is_stored, 1, True).over(window)
    is_unmatched = ~is_stored & ~F.lead(is_stored, 1, False).over(window)
    batch_columns = {
        name: F.when(is_stored, F.lag(name).over(window)).otherwise(F.col(name))
        for name in batch.drop(*keys).columns
    }
    matched = combined.withColumns(
        {**batch_columns, "_winner": is_match | is_unmatched}
    )
    return matched.filter("_winner").drop("_winner")


def upsert_rows(batch: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch plus all rows whose key is not in it, range-partitioned by key.

    The batch must have one row per key and be cheap to read.
    """
    split = _split_hot_keys(rows, keys)
    combined = _union_in_key_ranges(batch, split.usual, keys, split.usual_count)
    is_preferred = F.rank().over(Window.partitionBy(*keys).orderBy("_stored")) == 1
    merged = (
        combined.withColumn("_winner", is_preferred)
        .filter("_winner")
        .drop("_winner", "_stored")
    )
    if split.frequent is None:
        return merged
    hot_rows = null_safe_join(
        split.frequent, batch.select(*keys).hint("merge"), keys, "left_anti"
    )
    return merged.unionByName(hot_rows, allowMissingColumns=True)


class _HotKeySplit(NamedTuple):
    """Rows with regular keys, their estimated count, and rows with hot keys, if any."""

    usual: DataFrame
    usual_count: float
    frequent: DataFrame | None = None

    def collapsed(self, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Return all rows with regular keys plus the first row of each hot key."""
        if self.frequent is None:
            return self.usual
        return self.usual.unionByName(keep_first(self.frequent, keys, order))


def _split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> _HotKeySplit:
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    estimated_count = F.col("_copies")
    counts = sample.groupBy(*keys).agg(
        (F.count("*") / SAMPLE_FRACTION).alias("_copies")
    )
    is_hot = estimated_count >= HOT_KEY_THRESHOLD
    regular_total = F.coalesce(F.sum(F.when(~is_hot, estimated_count)), F.lit(0))
    n_regular_rows, n_hot_keys = counts.agg(regular_total, F.count_if(is_hot)).first()
    if not n_hot_keys:
        return _HotKeySplit(rows, n_regular_rows)
    # Small enough to broadcast: there is at most one hot key per HOT_KEY_THRESHOLD rows.
    hot_keys = F.broadcast(materialize(counts.filter(is_hot).select(*keys)))
    regular, hot = (
        null_safe_join(rows, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return _HotKeySplit(regular, n_regular_rows, hot)


def _union_in_key_ranges(
    batch: DataFrame, rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    stored = rows.withColumn("_stored", F.lit(True))
    combined = stored.unionByName(
        batch.withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    return _repartition_by_key_range(combined, keys, n_rows + batch.count())


def _repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    n_partitions = estimate_sort_partitions(rows.sparkSession, n_rows, MAX_TASK_ROWS)
    if n_rows > FEW_RANGES * MAX_TASK_ROWS:
        n_partitions = max(n_partitions, MANY_RANGES)
    return rows.repartitionByRange(n_partitions, *keys)
