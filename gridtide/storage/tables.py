"""A file-based table with a declared schema, key and partition columns."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from gridtide.functions.names import quoted_col
from gridtide.session import (
    SCAN_TASK_BYTES,
    codec,
    limit_scan_partition_size,
    estimate_sort_partitions,
    concurrent_output_writers,
)
from gridtide.storage import files
from gridtide.storage.journal import Journal

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNFINISHED_WRITE_MESSAGE = "has an unfinished write; let its job end or run it again"


@dataclass(frozen=True)
class Table:
    """A table stored in a directory. Assumes a single writer at a time.

    ``schema`` is a DDL string. Declaring it prevents type inference on partition columns and
    preserves the columns of an empty table. A table without one is always written in full and
    infers its schema from its files.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    spread: bool = True
    tasks: int | None = None

    def expecting(self, num_rows: int) -> Table:
        """Return a copy with enough write tasks to sort about ``num_rows`` rows in memory."""
        return replace(self, tasks=estimate_sort_partitions(self.spark, num_rows))

    def keeping_ranges(self) -> Table:
        """Return a copy for writing data that is already range-partitioned and sorted.

        Writes skip the shuffle and sort, so a task may write any number of rows.
        """
        return replace(self, spread=False)

    def exists(self) -> bool:
        """Return whether the table directory exists, even if it is unreadable."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, raising if it is missing. Columns absent from a file are read as null."""
        self._require_whole()
        return self._load(self.spark.read, [self.path])

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but treat a missing table as empty. An unreadable one still fails."""
        if self.exists():
            return self.read()
        if not self.schema:
            raise ValueError(f"{self.path} is missing and has no declared schema")
        return self._no_rows(StructType.fromDDL(self.schema))

    def folders(self) -> dict[str | None, str]:
        """Map each value of the first partition column, as a string, to its directory."""
        self._require_whole()
        partition_paths = {}
        for path in files.list_children(self.spark, self.path):
            name, _, value = path.rsplit("/", 1)[1].partition("=")
            if name == self.partition_by[0]:
                partition_paths[None if value == NULL_PARTITION else unquote(value)] = (
                    path
                )
            elif not name.startswith(("_", ".")):
                raise ValueError(f"{path} is no partition of {self.path}")
        return partition_paths

    def read_folders(self, predicate: Callable[[str | None], bool]) -> DataFrame:
        """Read the rows whose first partition column, as a string, satisfies ``predicate``.

        A filter on :meth:`read` would still list every file in the table; this lists only those
        in the matching directories. A missing table is treated as empty.
        """
        partition_paths = [
            path for value, path in self.folders().items() if predicate(value)
        ]
        if not partition_paths:
            return self._no_rows(self._full_schema())
        return self._load(
            self.spark.read.option("basePath", self.path), partition_paths
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, dropping all existing partitions.

        Existing data is kept until all new rows are staged next to the table. If the write fails
        after that, reads fail until :meth:`finish_replacing` or another replacement has run.
        """
        self._require_only_table_files()
        journal = self._replacements
        self.finish_replacing()
        stale_entries = journal.open_entries()
        journaled_write = journal.write if self.exists() else journal.write_unsaved
        journaled_write(df, self._overwrite)
        for entry in stale_entries:
            journal.close(entry)

    def finish_replacing(self) -> None:
        """Complete a replacement that was interrupted after its rows were staged."""
        self._replacements.finish(self._overwrite)

    def replace_partitions(self, df: DataFrame, spread: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        With ``spread=False``, the caller's partitioning of ``df`` is preserved.
        """
        self._record_new_columns(df)
        self._save(
            self._laid_out(df, spread),
            "overwrite",
            {"partitionOverwriteMode": "dynamic"},
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table or adding new columns to its schema as needed."""
        self._record_new_columns(df)
        # With the default attempt ID, the commit would also publish the files that a
        # killed job left in the table's temporary directory.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        self._save(
            self._laid_out(df),
            "append",
            {"mapreduce.job.application.attempt.id": attempt_id},
        )

    @property
    def _replacements(self) -> Journal:
        """The replacement journal, kept next to the table as an overwrite clears its directory."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return Journal(self.spark, parent if separator else ".", f"{name}.replace")

    def _require_whole(self) -> None:
        if self._replacements.open_entries():
            raise RuntimeError(f"{self.path} {UNFINISHED_WRITE_MESSAGE}")

    def _overwrite(self, df: DataFrame) -> None:
        self._save(
            self._laid_out(df), "overwrite", {"partitionOverwriteMode": "static"}
        )
        self._record_new_columns(df)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        limit_scan_partition_size(self.spark)
        if not self.schema:
            return reader.load(paths, self.format)
        schema = self._full_schema()
        return reader.load(paths, self.format, schema).select(
            *map(quoted_col, schema.names)
        )

    def _require_only_table_files(self) -> None:
        """Raise if the directory holds unrelated files, so a wrong path cannot overwrite them."""
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *(f"{name}=" for name in self.partition_by[:1]),
        )
        for path in files.list_children(self.spark, self.path):
            if not path.rsplit("/", 1)[1].startswith(allowed_prefixes):
                raise FileExistsError(
                    f"Not replacing {self.path}: {path} is no part of a table"
                )

    def _laid_out(self, df: DataFrame, spread: bool = True) -> DataFrame:
        """Range-partition and sort ``df`` for balanced tasks and few files, even with skew."""
        if not (self.partition_by and self.spread):
            return df
        sort_cols = [name for name in self.sort_by or self.keys if name in df.columns]
        if spread:
            num_partitions_arg = [self.tasks] if self.tasks else []
            df = df.repartitionByRange(
                *num_partitions_arg, *self.partition_by, *sort_cols
            )
        return df.sortWithinPartitions(*self.partition_by, *sort_cols)

    def _save(self, df: DataFrame, mode: str, options: dict[str, str | int]) -> None:
        # A scan can split a large file only at row group boundaries.
        writer = df.write.options(**options).option(
            "parquet.block.size", SCAN_TASK_BYTES
        )
        if compression := codec(self.spark, self.format):
            writer = writer.option("compression", compression)
        with concurrent_output_writers(df.sparkSession):
            writer.partitionBy(*self.partition_by).save(self.path, self.format, mode)

    @property
    def _columns_path(self) -> str:
        """The directory of empty files that record added columns.

        These let reads resolve the schema without opening the footer of every data file.
        """
        return f"{self.path}/_columns/added"

    def _full_schema(self) -> StructType:
        fields = list(StructType.fromDDL(self.schema))
        paths = files.list_children(self.spark, self._columns_path)
        if schema_files := tuple(path for path in paths if path.endswith(".parquet")):
            fields += _read_merged_schema(self.spark, schema_files)
        return StructType(fields)

    def _record_new_columns(self, df: DataFrame) -> None:
        if not self.schema:
            return
        existing_cols = {name.lower() for name in self._full_schema().names}
        new_fields = StructType(
            [field for field in df.schema if field.name.lower() not in existing_cols]
        )
        if new_fields:
            self._no_rows(new_fields).write.mode("append").parquet(self._columns_path)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


@lru_cache(maxsize=64)
def _read_merged_schema(spark: SparkSession, paths: tuple[str, ...]) -> StructType:
    """Return the files' merged schema. Safe to cache because Spark never reuses file names."""
    return spark.read.option("mergeSchema", "true").parquet(*paths).schema


def build_isin_filter(df: DataFrame, column: Column) -> Column:
    """Build a literal ``isin`` filter from the values of ``column`` in ``df``, including null.

    Distinct values are collected to the driver, so use low-cardinality columns like day or month.
    """
    distinct_values = [row[0] for row in df.select(column).distinct().collect()]
    condition = column.isin([value for value in distinct_values if value is not None])
    return condition | column.isNull() if None in distinct_values else condition
