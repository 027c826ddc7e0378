"""Tests for bronze ingestion. The malformed response bodies and files are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from gridtide.plans import merges
from gridtide.plans.bronze import import_history, type_readings
from gridtide.sources.flat_records import records_to_history
from gridtide.storage.lake import Lake
from tests.builders import (
    HALF_HOUR,
    NOW,
    make_arrow_table,
    list_data_files,
    make_dataframe,
    make_reading,
    record,
    response,
    stored,
    collect_sorted_rows,
)
from tests.failures import inject_write_failure

DAY = timedelta(days=1)


def seed(lake: Lake, *rows: dict) -> None:
    import_history(lake, make_dataframe(lake.spark, "bronze_intervals", rows))


def read_bronze_actuals(lake: Lake) -> list[tuple]:
    return collect_sorted_rows(
        lake.bronze_intensity.read(), "series_id", "from_ts", "intensity_actual"
    )


def test_interrupted_import_can_be_retried_without_changing_existing_rows(lake):
    seed(lake, stored(1, 1, NOW, 1))
    history = [stored(0, 1, NOW, 9), stored(2, 2, NOW, 2), stored(3, 3, NOW, 3)]
    with inject_write_failure("append", lake.bronze_intensity, written="series_id = 2"):
        seed(lake, *history)
    seed(lake, *history)
    assert read_bronze_actuals(lake) == [(1, NOW, 1), (2, NOW, 2), (3, NOW, 3)]


def test_imports_flattened_single_series_table(spark, lake):
    schema = "`from` string, `to` timestamp, `intensity.actual` long, `intensity.index` string"
    rows = [("2024-04-08T12:00Z", NOW + HALF_HOUR, actual, "low") for actual in (5, 6)]
    import_history(
        lake, records_to_history(make_dataframe(spark, schema, rows), series_id=3)
    )
    assert read_bronze_actuals(lake) == [(3, NOW, 5)]
    assert dict(lake.bronze_intensity.read().dtypes)["intensity_index"] == "double"


def test_import_deduplicates_by_file_order_regardless_of_file_size(
    spark, lake, tmp_path
):
    schema = "`from` timestamp, `to` timestamp, `intensity.actual` long"
    for part, values in enumerate([[-1], range(5000)]):
        rows = [(NOW, NOW + HALF_HOUR, value) for value in values]
        pq.write_table(
            make_arrow_table(schema, rows), tmp_path / f"part-{part}.parquet"
        )
    import_history(lake, records_to_history(spark.read.parquet(f"{tmp_path}/part-*")))
    assert read_bronze_actuals(lake) == [(0, NOW, -1)]


def test_type_readings_quarantines_or_raises_on_invalid_timestamp(spark, lake):
    rows = [
        make_reading(1, 1, NOW),
        make_reading(2, 1, NOW, from_text=None),
        make_reading(3, 1, NOW, to_text="??"),
    ]
    readings_df = make_dataframe(spark, "interval_readings", rows * 2)
    typed_df = type_readings(readings_df, NOW, lake.rejected_readings)
    assert collect_sorted_rows(typed_df, "reading_id") == [(1,), (2,)]
    assert "from_text" not in spark.read.parquet(*typed_df.inputFiles()).columns
    assert collect_sorted_rows(
        lake.rejected_readings.read(), "reading_id", "to_text"
    ) == [(3, "??")]
    with pytest.raises(SparkRuntimeException, match="Unreadable time"):
        type_readings(readings_df, NOW).collect()


def test_non_numeric_intensity_fields_become_null_unless_in_keep_text(spark):
    readings_df = make_dataframe(
        spark,
        "interval_readings",
        [make_reading(1, 1, NOW, intensity={"basis": "metered"})],
    )
    assert collect_sorted_rows(type_readings(readings_df, NOW), "intensity_basis") == [
        (None,)
    ]
    with_text_df = type_readings(readings_df, NOW, keep_text=["intensity_basis"])
    assert collect_sorted_rows(with_text_df, "intensity_basis") == [("metered",)]


def test_insert_readings_in_batches_never_updates_existing_rows(spark, lake):
    seed(lake, stored(1, 1, NOW, None, 50))
    rows = [
        make_reading(1, 1, NOW, 5),
        make_reading(2, 2, NOW, 6),
        make_reading(3, 2, NOW, 7),
        make_reading(4, 2, NOW, 8),
    ]
    rows.append(make_reading(5, 3, NOW, 9, from_text=None))
    for batch in (rows[:3], rows[3:]):
        merges.insert_readings(
            lake, make_dataframe(spark, "interval_readings", batch), NOW
        )
    assert read_bronze_actuals(lake) == [(1, NOW, None), (2, NOW, 6)]
    assert collect_sorted_rows(
        lake.rejected_readings.read(), "reading_id", "verdict"
    ) == [(5, "no_time")]


def test_schema_evolution_preserves_all_fields_after_revision(spark, lake):
    seed(lake, stored(1, 1, NOW, 1))
    extended_record = record(
        NOW, 2, source={"method": "model", "run": {"id": 7}}, flags=["a"], series_id="x"
    )
    merges.insert_responses(
        lake,
        make_dataframe(
            spark, "interval_responses", [response(1, 2, [extended_record])]
        ),
        NOW,
    )
    merges.apply_revisions(
        lake,
        make_dataframe(spark, "interval_readings", [make_reading(1, 2, NOW, 3)]),
        NOW,
    )
    bronze_df = lake.bronze_intensity.read()
    added_columns = ("source_method", "source_run_id", "flags")
    assert collect_sorted_rows(
        bronze_df, "series_id", "intensity_actual", *added_columns
    ) == [
        (1, 1, None, None, None),
        (2, 3, "model", "7", '["a"]'),
    ]
    raw_series_id = F.get_json_object("raw_record", "$.series_id")
    assert collect_sorted_rows(bronze_df.select(raw_series_id)) == [("x",), (None,)]


def test_revisions_rewrite_only_changed_partitions_and_recover_from_write_failure(
    spark, lake
):
    seed(
        lake,
        stored(1, 1, NOW, None, 50),
        stored(2, 2, NOW, 9),
        stored(3, 1, NOW - DAY, 4),
    )
    unchanged_files = {
        path
        for path in list_data_files(lake.bronze_intensity)
        if "04-07" in path.parent.name
    }
    rows = [
        make_reading(1, 1, NOW, 5),
        make_reading(2, 1, NOW, 6),
        make_reading(3, 1, NOW),
        make_reading(4, 1, NOW - DAY, 4),
    ]
    readings_df = make_dataframe(spark, "interval_readings", rows)
    with inject_write_failure(
        "replace_partitions", lake.bronze_intensity, written="series_id = 1"
    ):
        merges.apply_revisions(lake, readings_df, NOW)
    assert merges.apply_revisions(lake, readings_df, NOW).isEmpty()
    assert read_bronze_actuals(lake) == [(1, NOW - DAY, 4), (1, NOW, 6), (2, NOW, 9)]
    assert unchanged_files and unchanged_files < list_data_files(lake.bronze_intensity)


def test_backfill_preserves_watermarks_and_is_idempotent(spark, lake):
    seed(lake, stored(1, 1, NOW, 1))
    files_before = list_data_files(lake.bronze_intensity)
    rows = [
        make_reading(1, 1, NOW - DAY, 2),
        make_reading(2, 1, NOW + DAY, 3),
        make_reading(3, 2, NOW - DAY, 4),
    ]
    readings_df = make_dataframe(spark, "interval_readings", rows)
    inserted_df = merges.backfill(lake, readings_df, NOW)
    assert collect_sorted_rows(inserted_df, "reading_id", "minutes_behind") == [
        (1, 1440)
    ]
    assert merges.backfill(lake, readings_df, NOW).isEmpty()
    assert read_bronze_actuals(lake) == [(1, NOW - DAY, 2), (1, NOW, 1)]
    assert files_before < list_data_files(lake.bronze_intensity)
