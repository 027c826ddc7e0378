"""Per-interval state that is kept in the lake instead of in Spark's state store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.operators.joins import null_safe_join
from gridtide.plans.bronze import with_day_key
from gridtide.schemas import INTERVAL_KEY, READING_ORDER
from gridtide.storage.compaction import compact
from gridtide.storage.lake import Lake
from gridtide.storage.merge import recover, read_matching_partitions
from gridtide.storage.scratch import materialize
from gridtide.storage.tables import Table

READING_FIELDS = ("actual", "forecast")


def build_ordered_value(value_col: str, condition: Column | bool = True) -> Column:
    """Wrap a value in a struct that sorts by arrival order.

    The result is null if the value is null or ``condition`` is not met.
    """
    ordered_value = F.struct(*READING_ORDER, F.col(value_col).alias("number"))
    return F.when(F.col(value_col).isNotNull() & condition, ordered_value)


@dataclass(frozen=True)
class IntervalStateStore:
    """State store for each interval's earliest or latest ``actual`` and ``forecast``.

    Both are structs from :func:`build_ordered_value`. ``pick`` is ``F.min`` or ``F.max``. Neither
    is affected by row order or duplicates, so a batch only appends the intervals that it changes,
    and even data that arrives weeks late needs no rewrite.
    """

    lake: Lake
    name: str
    pick: Callable[[Column | str], Column]

    @property
    def table(self) -> Table:
        """The backing table, with one row per interval and change since the last compaction."""
        value_type = (
            "struct<received_at: timestamp, reading_id: bigint, number: double>"
        )
        schema = f"""series_id bigint, from_ts timestamp, to_ts timestamp,
            actual {value_type}, forecast {value_type}, date_part string"""
        return self.lake.table(
            "live", self.name, schema, keys=INTERVAL_KEY, partition_by=("date_part",)
        )

    def read(self) -> DataFrame:
        """Return the current state, one row per interval."""
        return self._fold(self.table.read())

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the new and ``previous`` state of each interval that the batch changes."""
        table = self.table
        recover(table)
        incoming_df = materialize(self._fold(with_day_key(batch_df)), table.spark)
        keys_df = incoming_df.select(*INTERVAL_KEY)
        stored_df = self._fold(
            null_safe_join(
                read_matching_partitions(table, incoming_df),
                keys_df,
                INTERVAL_KEY,
                "left_semi",
            )
        )
        state = F.struct(*READING_FIELDS)
        previous = F.col("previous")
        combined_df = stored_df.withColumn("previous", state).unionByName(
            incoming_df, allowMissingColumns=True
        )
        merged_df = self._fold(combined_df, F.max(previous).alias("previous"))
        return materialize(merged_df.filter(~state.eqNullSafe(previous)))

    def record(self, changes_df: DataFrame) -> None:
        """Append the result of :meth:`changes` to the backing table."""
        self.table.append(changes_df.drop("previous"))

    def compact(self, **thresholds: int) -> None:
        """Compact fragmented partitions to one row per interval. The stream must not be running."""
        compact(self.table, reduce_rows=self._fold, **thresholds)

    def _fold(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        value_aggs = (self.pick(name).alias(name) for name in READING_FIELDS)
        return df.groupBy(*INTERVAL_KEY, "date_part").agg(*value_aggs, *extra_aggs)
