"""Reader for a landing directory of raw response bodies, one per file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.schemas import FEED_SCHEMAS
from gridtide.sources.landing import Landing, Reader


@dataclass(frozen=True)
class SavedBodies(Landing):
    """Reader for bodies at ``<folder>/<feed>/series_id=<n>/<any name>.json``, in any JSON layout.

    Single-series sources may omit the ``series_id`` directory, in which case the ID is 0. Each file
    is treated as a successful first attempt, with its modification time as ``fetched_at``.
    """

    format: str = "text"

    def path(self, feed: str) -> str:
        return f"{self.folder.rstrip('/')}/{feed}"

    def _load(self, reader: Reader, feed: str) -> DataFrame:
        schema = StructType.fromDDL(FEED_SCHEMAS[feed])
        if "body" not in schema.names:
            raise ValueError(f"The feed {feed} does not consist of response bodies")
        series_id = F.regexp_extract(
            "_metadata.file_path", r"/series_id=(\d+)/", 1
        ).try_cast("long")
        column_exprs = {
            schema.names[0]: F.xxhash64("_metadata.file_path"),
            "series_id": F.coalesce(series_id, F.lit(0)),
            "attempt": F.lit(1),
            "fetched_at": F.col("_metadata.file_modification_time"),
            "http_status": F.lit(200),
            "body": F.col("value"),
        }
        bodies_df = reader.text(
            self.path(feed), wholetext=True, recursiveFileLookup=True
        )
        return bodies_df.select(
            *(
                column_exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema
            )
        )
