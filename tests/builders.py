"""Test data builders and helpers for inspecting results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.schemas import FEED_SCHEMAS
from gridtide.storage.tables import Table

HALF_HOUR = timedelta(minutes=30)

_FACTOR_ENTRIES_SCHEMA = (
    "entry_id bigint, series_id bigint, fuel string, gco2perkwh string"
)


def at(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOW = at("2024-04-08 12:00")


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Dicts may omit columns."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or a feed name."""
    return spark.createDataFrame(
        make_arrow_table(FEED_SCHEMAS.get(schema, schema), rows)
    )


def write_feeds(data_dir: Path, **feeds: Iterable[Sequence | Mapping]) -> str:
    """Write each feed to a Parquet file in ``data_dir`` and return the directory path."""
    schemas = FEED_SCHEMAS | {"factor_entries": _FACTOR_ENTRIES_SCHEMA}
    for feed, rows in feeds.items():
        pq.write_table(
            make_arrow_table(schemas[feed], rows), data_dir / f"{feed}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(table: Table) -> set[Path]:
    """Return a table's non-hidden data files. Their names change whenever they are rewritten."""
    root = Path(table.path)
    paths = (path.relative_to(root) for path in root.rglob("part-*"))
    return {path for path in paths if not any(part[0] in "._" for part in path.parts)}


def stored(
    row_id: int,
    series_id: int,
    start: datetime | None,
    actual=None,
    forecast=None,
    **overrides,
) -> dict:
    """Build an exported history row that spans half an hour unless ``to_ts`` is given."""
    return {
        "row_id": row_id,
        "series_id": series_id,
        "from_ts": start,
        "to_ts": start and start + HALF_HOUR,
        "intensity_actual": actual,
        "intensity_forecast": forecast,
        "ingestion_ts": "2024-01-01T00:00:00+00:00",
        **overrides,
    }


def slot(index: float) -> datetime:
    """Return the timestamp ``index`` half hours after 2024-01-01 00:00 UTC, a Monday."""
    return at("2024-01-01 00:00") + index * HALF_HOUR


def make_history_rows(
    series_id: int, actuals: Mapping[int, float | None]
) -> list[dict]:
    """Build history rows from a mapping of :func:`slot` index to actual intensity."""
    return [
        stored(10**6 * series_id + n, series_id, slot(n), value)
        for n, value in actuals.items()
    ]


def record(start: datetime, actual=None, forecast=None, **overrides) -> dict:
    """Build a half-hour interval record for a response body."""
    return {
        "from": f"{start:%Y-%m-%dT%H:%MZ}",
        "to": f"{start + HALF_HOUR:%Y-%m-%dT%H:%MZ}",
        "intensity": {"actual": actual, "forecast": forecast},
        **overrides,
    }


def _serialize_body(content: list | str | None) -> str | None:
    return json.dumps({"data": content}) if isinstance(content, list) else content


def response(
    response_id: int, series_id: int, content: list | str | None, **overrides
) -> dict:
    """Build a landed API response row from a list of records or a raw body."""
    return {
        "response_id": response_id,
        "series_id": series_id,
        "requested_from": NOW - timedelta(days=1),
        "requested_to": NOW,
        "attempt": 1,
        "fetched_at": NOW,
        "http_status": 200,
        "body": _serialize_body(content),
        **overrides,
    }


def make_snapshot(
    snapshot_id: int, series_id: int, content: list | str | None, **overrides
) -> dict:
    """Build a landed catalogue snapshot row from a list of records or a raw body."""
    envelope = {
        "snapshot_id": snapshot_id,
        "series_id": series_id,
        "fetched_at": NOW,
        "http_status": 200,
    }
    return {**envelope, "body": _serialize_body(content), **overrides}


def make_reading(
    reading_id: int,
    series_id: int,
    start: datetime,
    actual=None,
    forecast=None,
    **overrides,
) -> dict:
    """Build a half-hour reading. IDs determine arrival order unless ``received_at`` is given."""
    interval = record(start)
    intensities = {"actual": actual, "forecast": forecast}
    return {
        "reading_id": reading_id,
        "series_id": series_id,
        "received_at": NOW,
        "from_text": interval["from"],
        "to_text": interval["to"],
        "intensity": {
            name: None if n is None else str(n) for name, n in intensities.items()
        },
        **overrides,
    }
