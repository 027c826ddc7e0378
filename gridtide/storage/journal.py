"""A write-ahead journal that lets a later run complete an interrupted write.

Plain files have no transactions. A write that must be recoverable therefore stages its rows in a
journal directory first, and keeps an entry open there while it modifies the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.session import codec
from gridtide.storage import files

WriteFn = Callable[[DataFrame], object]


@dataclass(frozen=True)
class Journal:
    """A journal for one ``kind`` of write, with entries and staged rows directly in ``folder``."""

    spark: SparkSession
    folder: str
    kind: str

    def write(self, df: DataFrame, write_fn: WriteFn) -> None:
        """Stage the rows, then pass them to ``write_fn``, which must be idempotent."""
        write_id = uuid.uuid4().hex
        staging_dir = files.OwnedFolder(
            self.spark, f"{self.folder}/_{self.kind}.rows.{write_id}"
        )
        try:
            df.write.mode("append").parquet(
                staging_dir.path, compression=codec(self.spark)
            )
        except Exception:
            staging_dir.remove()
            raise
        self.write_unsaved(
            self.spark.read.schema(df.schema).parquet(staging_dir.path),
            write_fn,
            write_id,
        )
        staging_dir.remove()

    def write_unsaved(
        self, df: DataFrame, write_fn: WriteFn, write_id: str | None = None
    ) -> None:
        """Run ``write_fn`` without staging, keeping an entry open so a failure can be detected."""
        write_id = write_id or uuid.uuid4().hex
        entry = files.OwnedFolder(
            self.spark, f"{self.folder}/_{self.kind}.entry.{write_id}"
        )
        write_fn(df)
        entry.remove()

    def finish(self, write_fn: WriteFn) -> None:
        """Replay the pending writes that have staged rows, and close their entries."""
        for entry in self.open_entries():
            staging_path = ".rows.".join(entry.rsplit(".entry.", 1))
            if files.exists(self.spark, staging_path):
                write_fn(self.spark.read.parquet(staging_path))
                self.close(entry)

    def open_entries(self) -> list[str]:
        """Return the entry paths of writes that have started but not completed."""
        paths = files.list_children(self.spark, f"{self.folder}/")
        entry_marker = f"/_{self.kind}.entry"
        entries = [
            path for path in paths if path.rpartition(".")[0].endswith(entry_marker)
        ]
        return [
            entry for entry in entries if not files.exists(self.spark, f"{entry}/done")
        ]

    def close(self, entry: str) -> None:
        """Mark an earlier run's entry as resolved."""
        files.write_text(self.spark, f"{entry}/done", "")
