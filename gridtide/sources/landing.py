"""Batch and streaming readers for the landing directory that collectors write to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridtide.schemas import FEED_SCHEMAS
from gridtide.session import limit_scan_partition_size
from gridtide.storage import files
from gridtide.storage.tables import Table

Reader = DataFrameReader | DataStreamReader

BYTES_PER_CORE = 2 * 2**20


@dataclass(frozen=True)
class Landing:
    """Reader for feeds at ``<folder>/<feed>.<format>``, each a single file or a directory."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def path(self, feed: str) -> str:
        """Return the path of a feed."""
        return f"{self.folder.rstrip('/')}/{feed}.{self.format}"

    def read(self, feed: str) -> DataFrame:
        """Read a feed, using its declared schema if it has one. A corrupt file fails the job."""
        return self._load(self.spark.read, feed)

    def read_spread(self, feed: str) -> DataFrame:
        """Like :meth:`read`, but repartition feeds that are too small to split across all cores.

        Text compresses so well that even a few megabytes can be expensive to parse.
        """
        return self._spread(self.read(feed), feed)

    def listing(self, feed: str) -> DataFrame:
        """List a feed's files as ``landed_file`` (path, size and mtime) without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.path(feed)).select(_landed_file_column())

    def read_files(self, feed: str, file_ids: list[str] | None = None) -> DataFrame:
        """Like :meth:`read_spread`, but add ``landed_file`` and open only ``file_ids``, if given."""
        df = self.read(feed).select("*", _landed_file_column())
        if file_ids is not None:
            df = df.filter(F.col("landed_file").isin(file_ids))
        return self._spread(df, feed)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's files as they arrive, oldest first."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, feed)

    def register(self) -> DataFrame:
        """Read the series to poll, with their area and time zone."""
        return self.read("grid_series")

    def history(self) -> DataFrame:
        """Read the typed intervals stored by earlier loads, including duplicate keys."""
        return self.read("bronze_intervals")

    def history_or_empty(self) -> DataFrame:
        """Like :meth:`history`, but return an empty DataFrame if no history exists."""
        feed = "bronze_intervals"
        return Table(
            self.spark, self.path(feed), FEED_SCHEMAS[feed], format=self.format
        ).read_or_empty()

    def readings(self) -> DataFrame:
        """Read the raw readings, one per row, with their values still as strings."""
        return self.read_spread("interval_readings")

    def responses(self) -> DataFrame:
        """Read the responses to range requests, one JSON body per attempt."""
        return self.read_spread("interval_responses")

    def snapshots(self) -> DataFrame:
        """Read the responses to catalogue requests, one JSON body per attempt."""
        return self.read_spread("factor_responses")

    def factor_entries(self) -> DataFrame:
        """Read long-format catalogues, one row per load and fuel."""
        return self.read("factor_entries")

    def factor_sheets(self) -> DataFrame:
        """Read wide-format catalogues, one row per load and one column per fuel."""
        return self.read("factor_sheets")

    def _spread(self, df: DataFrame, feed: str) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        if files.is_smaller_than(
            self.spark, self.path(feed), cores, cores * BYTES_PER_CORE
        ):
            return df.repartition(cores)
        return df

    def _load(self, reader: Reader, feed: str) -> DataFrame:
        if feed in FEED_SCHEMAS:
            limit_scan_partition_size(self.spark)
            reader = reader.schema(FEED_SCHEMAS[feed])
        path = self.path(feed)
        if isinstance(reader, DataStreamReader) and files.is_file(self.spark, path):
            # Streaming sources reject a single file path, so use a glob matching only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.format(self.format).option("mode", "FAILFAST").load(path)


def _landed_file_column() -> Column:
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    file_id = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_ms
    )
    return file_id.alias("landed_file")
