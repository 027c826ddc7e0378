"""Tests for name-based column projections and reshaping between long and wide formats."""

from __future__ import annotations

import pytest

from gridtide.operators import columns
from gridtide.operators.reshape import (
    MAX_PIVOT_COLUMNS,
    collect_column_names,
    unpivot_columns,
    map_to_columns,
)
from tests.builders import at, make_dataframe, collect_sorted_rows


def test_clean_column_names_preserves_inner_characters(spark):
    df = make_dataframe(spark, "` Gas (Peak) ` int, `Link No. 2` int", [])
    assert columns.clean_column_names(df).columns == ["gas (peak)", "link no. 2"]


def test_clean_column_names_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="coal"):
        columns.clean_column_names(make_dataframe(spark, "`Coal` int, `coal ` int", []))


def test_flatten_structs_handles_nested_structs(spark):
    df = make_dataframe(
        spark,
        "id int, a struct<b: struct<c: int>, d: int>",
        [(1, {"b": {"c": 2}}), (2, None)],
    )
    flat_df = columns.flatten_structs(df)
    assert flat_df.columns == ["id", "a_b_c", "a_d"]
    assert collect_sorted_rows(flat_df) == [(1, 2, None), (2, None, None)]


def test_flatten_structs_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        columns.flatten_structs(make_dataframe(spark, "a_b int, a struct<b: int>", []))


def test_coerce_numbers_handles_mixed_types_and_missing_columns(spark):
    df = make_dataframe(
        spark, "`x.text` string, whole int, flag boolean", [(" 2.5", 3, True)]
    )
    assert collect_sorted_rows(columns.coerce_numbers(df, [*df.columns, "absent"])) == [
        (2.5, 3, None, None)
    ]


def test_coerce_times_parses_only_existing_string_columns(spark):
    timestamp = at("2024-01-01 00:30")
    df = make_dataframe(
        spark,
        "a string, b timestamp, c string",
        [("2024-01-01T00:30Z", timestamp, "text")],
    )
    assert collect_sorted_rows(columns.coerce_times(df, ["a", "b", "absent"])) == [
        (timestamp, timestamp, "text")
    ]


def test_map_to_columns_and_unpivot_round_trip(spark):
    maps = {
        1: {"coal": "9", "a`b.c": "x", "id": "3", "": "4"},
        2: {"coal": "8", "ſ": "5", "s": "6"},
    }
    df = make_dataframe(spark, "id int, cells map<string, string>", maps.items())
    wide_df = map_to_columns(df, "cells", {*maps[1], *maps[2]})
    assert wide_df.columns == ["id", "a`b.c", "coal", "s", "cells"]
    long_df = unpivot_columns(wide_df, ["id"]).dropna(subset="text")
    expected = sorted(
        (row_id, *entry)
        for row_id, entries in maps.items()
        for entry in entries.items()
    )
    assert collect_sorted_rows(long_df, "id", "name", "text") == expected


def test_map_to_columns_drops_map_when_all_keys_are_extracted(spark):
    df = make_dataframe(
        spark, "id int, cells map<string, string>", [(1, {"wind": "0", "coal": "9"})]
    )
    assert map_to_columns(df, "cells", ["wind", "coal"]).columns == [
        "id",
        "coal",
        "wind",
    ]


def test_collect_column_names_raises_at_pivot_limit(spark):
    with pytest.raises(ValueError, match="long form"):
        collect_column_names(spark.range(MAX_PIVOT_COLUMNS))
