"""Versioned live tables where each micro-batch writes only its own changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.storage import files
from gridtide.storage.lake import Lake
from gridtide.storage.merge import recover
from gridtide.storage.scratch import materialize_with_aggregate
from gridtide.storage.tables import Table


@dataclass(frozen=True)
class RevisionLog:
    """A change log with one partition per batch, which ``fold`` reduces to the current state.

    A batch is committed once a marker file records its ``version`` and tag, so readers never see a
    partial batch, and a retry overwrites its uncommitted output. Commits alternate between two
    marker files, so a crash while writing one leaves the other intact.
    """

    lake: Lake
    name: str
    columns: str
    keys: tuple[str, ...]
    fold: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> Table:
        """The backing table, with the rows of all batches since the last compaction."""
        schema = f"{self.columns}, version bigint"
        return self.lake.table(
            "live", self.name, schema, keys=self.keys, partition_by=("version",)
        )

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the state computed from the committed rows that match ``predicate``."""
        committed_df = self.table.read_or_empty().filter(
            F.col("version") <= self._last()[0]
        )
        return self.fold(committed_df.filter(predicate)).drop("version")

    def add(self, batch_tag: str, compute_changes: Callable[[], DataFrame]) -> None:
        """Write and commit a batch's changes, unless ``batch_tag`` matches the last commit."""
        table, (version, last_tag) = self.table, self._last()
        recover(table)
        if batch_tag == last_tag:
            return
        changes_df, row_count = materialize_with_aggregate(
            compute_changes(), F.count("*"), table.spark
        )
        if row_count:
            version += 1
            table.replace_partitions(
                changes_df.withColumn("version", F.lit(version).cast("long"))
            )
            files.write_text(
                table.spark, self._marker(version), f"{version} {batch_tag}\n"
            )

    def compact(self) -> None:
        """Compact all batches into the current state. The stream must not be running."""
        if version := self._last()[0]:
            recover(self.table)
            self.table.replace(
                self.read().withColumn("version", F.lit(version).cast("long"))
            )

    def _marker(self, version: int) -> str:
        return f"{self.lake.path('markers', self.name)}/{version % 2}"

    def _last(self) -> tuple[int, str]:
        markers = (
            files.read_text(self.lake.spark, self._marker(version))
            for version in (0, 1)
        )
        commits = (marker.split() for marker in markers if marker.endswith("\n"))
        return max(((int(version), tag) for version, tag in commits), default=(0, ""))
