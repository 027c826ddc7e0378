"""The data lake layout: ``<root>/<layer>/<source>/<entity>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridtide import schemas
from gridtide.schemas import INTERVAL_KEY
from gridtide.storage.scratch import new_scratch_path
from gridtide.storage.tables import Table


@dataclass(frozen=True)
class Lake:
    """The tables of one source. Bronze holds ingested data and silver holds derived data."""

    spark: SparkSession
    root: str
    source: str = "grid_feed"
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, layer: str, entity: str) -> str:
        """Return the directory of an entity."""
        return f"{self.root.rstrip('/')}/{layer}/{self.source}/{entity}"

    def table(
        self, layer: str, entity: str, schema: str | None = None, **layout
    ) -> Table:
        """Return a table in this lake. ``layout`` sets its keys, partitioning and sort order."""
        return Table(
            self.spark, self.path(layer, entity), schema, format=self.format, **layout
        )

    @property
    def bronze_intensity(self) -> Table:
        """Typed intervals, partitioned by UTC start date."""
        return self.table(
            "bronze",
            "intensity",
            schemas.BRONZE_INTENSITY,
            keys=INTERVAL_KEY,
            partition_by=("date_part",),
            sort_by=(*INTERVAL_KEY, "row_id"),
        )

    @property
    def bronze_factors(self) -> Table:
        """The fuel catalogue, in wide or long format."""
        return self.table("bronze", "factors")

    @property
    def silver_intensity(self) -> Table:
        """One row per interval, with calendar columns, a unified value and its level."""
        return self.table(
            "silver",
            "intensity",
            schemas.SILVER_INTENSITY,
            keys=INTERVAL_KEY,
            partition_by=("year", "month"),
            sort_by=("date", *INTERVAL_KEY),
        )

    @property
    def silver_daily(self) -> Table:
        """Mean, maximum and count of values per series and UTC day."""
        return self.table(
            "silver",
            "intensity_daily",
            schemas.SILVER_DAILY,
            keys=("series_id", "date"),
            partition_by=("year", "month"),
        )

    @property
    def silver_factors(self) -> Table:
        """The fuel catalogue, classified if it is in long format."""
        return self.table("silver", "factors")

    @property
    def rejected_responses(self) -> Table:
        """Quarantined interval responses, unmodified, with their rejection reason."""
        return self._quarantine("interval_responses", "response_id")

    @property
    def rejected_snapshots(self) -> Table:
        """Quarantined catalogue snapshots, unmodified, with their rejection reason."""
        return self._quarantine("factor_responses", "snapshot_id")

    @property
    def rejected_readings(self) -> Table:
        """Quarantined readings, unmodified, with their rejection reason."""
        return self._quarantine("interval_readings", "reading_id")

    def _quarantine(self, feed: str, key: str) -> Table:
        schema = f"{schemas.FEED_SCHEMAS[feed]}, verdict string, arrival_month string"
        return self.table(
            "quarantine", feed, schema, keys=(key,), partition_by=("arrival_month",)
        )
