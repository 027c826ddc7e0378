"""Test table I/O, merges, failure recovery and scratch storage."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gridtide.session import MAX_TASK_ROWS, OPEN_FILES_SETTING
from gridtide.storage import compaction, merge
from gridtide.storage.compaction import compact
from gridtide.storage.files import OwnedFolder
from gridtide.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from gridtide.storage.tables import Table
from tests.builders import (
    list_data_files,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
)
from tests.failures import inject_write_failure

SCHEMA = "key int, day string, value int"
MONDAY, TUESDAY = "2024-01-01", "2024-01-02"
FIRST_ROWS = [(1, MONDAY, None), (2, MONDAY, 20), (3, TUESDAY, 30), (None, None, 40)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, keys=("key",), partition_by=("day",)
    )


@pytest.fixture
def filled(spark, table) -> Table:
    table.append(make_dataframe(spark, SCHEMA, FIRST_ROWS))
    return table


def test_missing_table_raises_on_read_but_not_on_read_or_empty(table):
    assert table.read_or_empty().columns == ["key", "day", "value"]
    assert table.read_or_empty().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_rows_and_string_partition_type(spark, table, file_format):
    table = replace(table, format=file_format)
    table.replace(make_dataframe(spark, SCHEMA, FIRST_ROWS))
    assert collect_sorted_rows(table.read()) == FIRST_ROWS


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, filled, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    filled.replace(make_dataframe(spark, SCHEMA, [(9, MONDAY, 9)]))
    assert collect_sorted_rows(filled.read()) == [(9, MONDAY, 9)]


def test_replace_preserves_existing_rows_on_write_failure(spark, filled):
    failing_df = spark.range(8).selectExpr(
        "int(id) key", "'x' day", "int(1 / (7 - id)) value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        filled.replace(failing_df)
    assert collect_sorted_rows(merge.read_committed(filled)) == FIRST_ROWS


def test_interrupted_replace_fails_reads_until_recovered(spark, filled):
    rows = [(8, MONDAY, 8), (9, TUESDAY, 9)]
    with inject_write_failure("_overwrite", filled, written="key = 8"):
        filled.replace(make_dataframe(spark, SCHEMA, rows))
    with pytest.raises(RuntimeError, match="unfinished write"):
        filled.read()
    merge.recover(filled)
    assert collect_sorted_rows(filled.read()) == rows


def test_interrupted_initial_write_fails_reads_until_retried(spark, table):
    with inject_write_failure("_overwrite", table):
        table.replace(make_dataframe(spark, SCHEMA, FIRST_ROWS))
    with pytest.raises(RuntimeError, match="unfinished write"):
        table.read_or_empty()
    table.replace(make_dataframe(spark, SCHEMA, FIRST_ROWS))
    assert collect_sorted_rows(table.read()) == FIRST_ROWS


def test_write_distributes_hot_key_across_files(spark, lake, many_tasks):
    series_expr = "if(id % 2 = 0, 0, id) series_id"
    df = spark.range(8000).selectExpr("id row_id", series_expr, "'d' date_part")
    lake.bronze_intensity.replace(df)
    rows_per_file = lake.bronze_intensity.read().groupBy("_metadata.file_path").count()
    assert max(collect_sorted_rows(rows_per_file, "count")) < (2000,)


def test_replace_rejects_directory_with_unrelated_files(spark, table):
    notes_path = Path(table.path, "notes.txt")
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        table.replace(make_dataframe(spark, SCHEMA, FIRST_ROWS))
    assert notes_path.read_text() == "keep me"


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.sets(st.none() | st.integers(0, 8)), min_size=1, max_size=3))
def test_insert_new_keeps_first_row_per_key_across_batches(
    spark, tmp_path_factory, batches
):
    path = str(tmp_path_factory.mktemp("table"))
    table = Table(spark, path, SCHEMA, keys=("key",), partition_by=("day",))
    expected = {}
    for batch_id, keys in enumerate(batches):
        rows = [(key, f"day {key % 3}" if key else None, batch_id) for key in keys]
        merge.insert_new(table, make_dataframe(spark, SCHEMA, rows))
        expected = {row[0]: row for row in rows} | expected
    assert collect_sorted_rows(table.read()) == sort_rows(expected.values())


def test_insert_new_is_idempotent_and_preserves_existing_rows_and_files(spark, filled):
    files_before = list_data_files(filled)
    batch_df = make_dataframe(
        spark, SCHEMA, [(1, MONDAY, 5), (4, TUESDAY, 6), (None, None, 7)]
    )
    merge.insert_new(filled, batch_df)
    files_after = list_data_files(filled)
    merge.insert_new(filled, batch_df)
    assert collect_sorted_rows(filled.read(), "key", "value") == [
        (1, None),
        (2, 20),
        (3, 30),
        (4, 6),
        (None, 40),
    ]
    assert files_before < files_after == list_data_files(filled)


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    files_before = list_data_files(filled)
    merge.upsert(
        filled, make_dataframe(spark, SCHEMA, [(1, MONDAY, 5), (None, None, 7)])
    )
    assert collect_sorted_rows(filled.read(), "key", "value") == [
        (1, 5),
        (2, 20),
        (3, 30),
        (None, 7),
    ]
    assert {path.parent.name for path in files_before & list_data_files(filled)} == {
        f"day={TUESDAY}"
    }


def test_schema_evolution_adds_columns_and_preserves_them_on_rewrite(spark, filled):
    merge.insert_new(
        filled,
        make_dataframe(spark, f"{SCHEMA}, `a.note` string", [(4, MONDAY, 1, "new")]),
    )
    merge.insert_new(
        filled, make_dataframe(spark, "key int, day string, more int", [(5, MONDAY, 8)])
    )
    merge.upsert(filled, make_dataframe(spark, SCHEMA, [(1, MONDAY, 5)]))
    assert collect_sorted_rows(
        filled.read().filter(f"day = '{MONDAY}'"), "key", "value", "`a.note`", "more"
    ) == [
        (1, 5, None, None),
        (2, 20, None, None),
        (4, 1, "new", None),
        (5, None, None, 8),
    ]


def test_interrupted_rewrite_is_recovered_exactly_once(spark, filled):
    with inject_write_failure("replace_partitions", filled, written="key = 1"):
        merge.upsert(filled, make_dataframe(spark, SCHEMA, [(1, MONDAY, 5)]))
    assert (2, 20) not in collect_sorted_rows(filled.read(), "key", "value")
    merge.upsert(filled, make_dataframe(spark, SCHEMA, [(1, MONDAY, 6)]))
    merge.recover(filled)
    assert collect_sorted_rows(filled.read(), "key", "value") == [
        (1, 6),
        (2, 20),
        (3, 30),
        (None, 40),
    ]


def test_orphaned_files_from_killed_append_are_not_committed(spark, filled):
    root = Path(filled.path)
    shutil.copytree(
        root / f"day={TUESDAY}",
        root / "_temporary/0/task_0_0000_m_000000/day=2024-01-03",
    )
    filled.append(make_dataframe(spark, SCHEMA, [(4, MONDAY, 1)]))
    assert filled.read().count() == len(FIRST_ROWS) + 1


def test_compaction_rewrites_only_partitions_with_at_least_min_files(spark, filled):
    for key in (4, 5):
        filled.append(make_dataframe(spark, SCHEMA, [(key, MONDAY, key)]))
    rows_before = collect_sorted_rows(filled.read())
    files_before = list_data_files(filled)
    compact(filled, min_files=3)
    assert collect_sorted_rows(filled.read()) == rows_before
    assert (
        len(files_before),
        len(list_data_files(filled)),
        len(files_before & list_data_files(filled)),
    ) == (5, 3, 2)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scope_dir = Path(new_scratch_path(spark, "probe")).parent
        assert materialize(spark.range(2)).count() == 2
        assert scope_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir")) and any(
            scope_dir.iterdir()
        )
    assert not scope_dir.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_journaled_rewrite_preserves_order_of_range_partitioned_rows(spark, filled):
    df = make_dataframe(
        spark, SCHEMA, [(9, TUESDAY, 0), (8, TUESDAY, 1), (7, MONDAY, 0)]
    ).coalesce(1)
    merge.rewrite_partitions(filled.keeping_ranges(), df)
    written_df = filled.read().filter("day is not null")
    assert collect_sorted_rows(written_df, "key", "_metadata.row_index") == [
        (7, 0),
        (8, 1),
        (9, 0),
    ]
    assert all(path.name.endswith(".zstd.parquet") for path in list_data_files(filled))
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_write_parallelism_scales_with_expected_rows_regardless_of_byte_size(
    spark, table
):
    df = spark.range(4000).selectExpr("int(id) key", f"'{MONDAY}' day", "0 value")
    table.expecting(20 * MAX_TASK_ROWS).replace(df)
    assert len(list_data_files(table)) >= 20
    assert table.read().count() == 4000


@pytest.mark.parametrize(("task_rows", "is_sorted"), [(4, True), (3, False)])
def test_compaction_sorts_only_within_task_row_limit(
    spark, table, monkeypatch, task_rows, is_sorted
):
    monkeypatch.setattr(compaction, "MAX_TASK_ROWS", task_rows)
    for keys in ((1, 3), (2, 4)):
        table.append(make_dataframe(spark, SCHEMA, [(key, MONDAY, 0) for key in keys]))
    compact(table, min_files=2)
    keys = [
        key
        for _, key in collect_sorted_rows(table.read(), "_metadata.row_index", "key")
    ]
    assert (len(list_data_files(table)), sorted(keys)) == (1, [1, 2, 3, 4])
    assert (keys == sorted(keys)) == is_sorted
