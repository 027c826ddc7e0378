"""Test deduplication, key matching and upserts within sorted range partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gridtide.operators import ranges
from tests.builders import make_dataframe, collect_sorted_rows

SCHEMA = "key bigint, place bigint, `a.note` string"
COPIES = 2 * ranges.HOT_KEY_THRESHOLD


@pytest.fixture(params=[2, COPIES], ids=["few copies", "very many copies"])
def copies(request) -> int:
    return request.param


@pytest.fixture
def rows(spark, copies):
    """Return `copies` rows each for keys 0 and null, and two rows each for keys 1 and 2."""
    duplicates_df = spark.range(2 * copies).selectExpr(
        "nullif(id % 2, 1)", "id", "'copy'"
    )
    pairs_df = make_dataframe(
        spark, SCHEMA, [(1, 7, "late"), (1, 6, None), (2, 8, "a"), (2, 9, "b")]
    )
    return pairs_df.union(duplicates_df)


def test_dedup_keeps_entire_first_row_per_key(rows):
    deduped_df = ranges.keep_first_in_ranges(rows, ["key"], ["place"])
    assert collect_sorted_rows(deduped_df) == [
        (0, 0, "copy"),
        (1, 6, None),
        (2, 8, "a"),
        (None, 1, "copy"),
    ]


def test_only_hot_keys_are_aggregated_before_range_partitioning(rows, copies, capsys):
    ranges.keep_first_in_ranges(rows, ["key"], ["place"]).explain()
    assert ("partial_min_by" in capsys.readouterr().out) == (copies == COPIES)


def test_batch_matches_only_first_row_per_key(spark, rows):
    batch_df = make_dataframe(
        spark, "key bigint, offer int", [(None, 10), (1, None), (3, 30)]
    )
    matched_df = ranges.with_first_match(batch_df, rows, ["key"], ["place"])
    assert collect_sorted_rows(matched_df, "key", "offer", "place", "_stored") == [
        (1, None, 6, True),
        (3, 30, None, False),
        (None, 10, 1, True),
    ]


def test_upsert_replaces_all_rows_of_matching_keys_only(spark, rows, copies):
    batch_df = make_dataframe(
        spark, "key bigint, place bigint", [(None, -1), (1, -1), (3, -1)]
    )
    result = (
        ranges.upsert_rows(batch_df, rows, ["key"])
        .groupBy("key")
        .agg(F.count("*"), F.min("place"))
    )
    assert collect_sorted_rows(result) == [
        (0, copies, 0),
        (1, 1, -1),
        (2, 2, 8),
        (3, 1, -1),
        (None, 1, -1),
    ]


def test_partition_count_scales_with_row_count_regardless_of_session_config(
    spark, capsys
):
    large_df = spark.range(40 * ranges.MAX_TASK_ROWS).withColumn("place", F.lit(0))
    ranges.keep_first_in_ranges(large_df, ["id"], ["place"]).explain()
    num_partitions = re.search(
        r"rangepartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )[1]
    assert int(num_partitions) >= 39


def test_large_input_uses_enough_range_partitions_for_binary_search(spark, capsys):
    large_df = spark.range(40 * ranges.MAX_TASK_ROWS).withColumn("place", F.lit(0))
    ranges.keep_first_in_ranges(large_df, ["id"], ["place"]).explain()
    num_partitions = re.search(
        r"rangepartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )[1]
    assert int(num_partitions) > 129
