"""Test the block-wise operators against plain Python reference implementations.

Block sizes and row limits are deliberately small so that groups span many blocks and tasks.
"""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtide.operators import blocks
from gridtide.operators.dedup import keep_first, keep_last, last_non_null
from gridtide.operators.joins import null_safe_join
from gridtide.operators.positions import with_position, with_rank
from gridtide.operators.quantiles import QUARTILES, describe_histogram, build_histogram
from gridtide.operators.smoothing import with_exponential_mean
from gridtide.operators.spans import merge_spans
from gridtide.operators.versions import build_version_history
from tests.builders import make_dataframe, sort_rows, collect_sorted_rows

SCHEMA = "key int, place long, value double"


@pytest.fixture(scope="module")
def groups() -> dict[int | None, list[tuple[int, float]]]:
    """Return sorted (place, value) pairs by key: a large group, a null key and a single row."""
    rng = random.Random(7)
    return {
        key: [
            (place, float(rng.randint(-1, 2)))
            for place in sorted(rng.sample(range(-90, 90), n))
        ]
        for key, n in {1: 150, None: 20, 3: 1}.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    return make_dataframe(spark, SCHEMA, random.Random(1).sample(records, len(records)))


@pytest.mark.parametrize("order", [["place"], ["place", "tie"]])
def test_dedup_preserves_entire_row_including_nulls(spark, order):
    duplicates = [
        (None, 2, 0, 5.0, "b"),
        (None, 1, 0, None, "a"),
        (None, 3, 0, 6.0, None),
    ]
    df = make_dataframe(
        spark, "key int, place int, tie int, value double, `a.b` string", duplicates
    )
    assert collect_sorted_rows(keep_first(df, ["key"], order)) == [duplicates[1]]
    assert collect_sorted_rows(keep_last(df, ["key"], order)) == [duplicates[2]]


def test_last_non_null_skips_nulls(spark):
    df = make_dataframe(
        spark, SCHEMA, [(1, 1, 4.0), (1, 2, 3.0), (1, 3, None), (2, 1, None)]
    )
    latest_df = df.groupBy("key").agg(last_non_null(F.col("value"), ["place"]))
    assert collect_sorted_rows(latest_df) == [(1, 3), (2, None)]


def test_null_safe_join_matches_null_keys(spark):
    left = make_dataframe(spark, "key int", [(1,), (None,)])
    right = make_dataframe(spark, "key int, note string", [(None, "x")])
    assert collect_sorted_rows(null_safe_join(left, right, ["key"], "left")) == [
        (1, None),
        (None, "x"),
    ]
    assert collect_sorted_rows(null_safe_join(left, right, ["key"], "left_anti")) == [
        (1,)
    ]


@pytest.mark.parametrize("block_size", [2, 16])
def test_bounded_windows_cross_block_boundaries(rows, groups, block_size):
    def build_window_sum(window):
        return {"total": F.sum("value").over(window.rangeBetween(-5, 2))}

    result = blocks.with_bounded_windows(
        rows,
        ["key"],
        "place",
        build_window_sum,
        before=5,
        after=2,
        block_size=block_size,
    )
    assert collect_sorted_rows(result, "key", "place", "total") == sort_rows(
        (
            key,
            place,
            sum(value for other, value in group_rows if -5 <= other - place <= 2),
        )
        for key, group_rows in groups.items()
        for place, _ in group_rows
    )


def test_next_values_skip_empty_blocks(rows, groups):
    result = blocks.with_next_values(
        rows, ["key"], "place", ["place", "value"], block_size=4
    )
    assert collect_sorted_rows(result) == sort_rows(
        (key, *row, *next_row)
        for key, group_rows in groups.items()
        for row, next_row in zip(group_rows, [*group_rows[1:], (None, None)])
    )


def test_running_totals_accumulate_across_blocks(rows, groups):
    result = blocks.with_running_totals(
        rows, ["key"], "place", F.floor(F.col("place") / 8), ["value"]
    )
    assert collect_sorted_rows(
        result, "key", "place", "value_before", "value_total"
    ) == sort_rows(
        (key, place, prefix_sum, sum(value for _, value in group_rows))
        for key, group_rows in groups.items()
        for (place, _), prefix_sum in zip(
            group_rows, accumulate((v for _, v in group_rows), initial=0)
        )
    )


def test_explode_range_emits_every_value_including_bounds(spark):
    df = make_dataframe(spark, "first long, last long", [(-3, 8), (20, 20)])
    result = blocks.explode_range(
        df, "each", F.col("first"), F.col("last"), block_size=4
    )
    assert collect_sorted_rows(result, "each") == [
        (number,) for number in [*range(-3, 9), 20]
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-60, 60), st.integers(1, 14)), max_size=25),
    st.integers(1, 12),
)
def test_merge_spans_preserves_coverage_and_counts_each_span_once(
    spark, spans, block_size
):
    expected = []
    for start, length in sorted(spans):
        if expected and start <= expected[-1][1]:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, start + length), count + 1))
        else:
            expected.append((start, start + length, 1))
    df = make_dataframe(spark, "start long, length long", spans).withColumn(
        "spans", F.lit(1)
    )
    start = F.col("start")
    merged_df = merge_spans(
        df, [], start, start + F.col("length"), {"spans": F.sum}, block_size
    )
    assert collect_sorted_rows(merged_df) == expected


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_positions_are_independent_of_task_count(
    rows, groups, many_tasks, rows_per_task
):
    result = with_position(rows, ["key"], [F.desc("value"), "place"], rows_per_task)
    assert collect_sorted_rows(result) == sort_rows(
        (key, *row, position)
        for key, group_rows in groups.items()
        for position, row in enumerate(
            sorted(group_rows, key=lambda row: (-row[1], row[0])), 1
        )
    )


def test_ties_share_a_rank(rows, groups):
    assert collect_sorted_rows(with_rank(rows, ["key"], "value")) == sort_rows(
        (
            key,
            place,
            value,
            1 + sum(other < value for _, other in group_rows),
            len(group_rows),
        )
        for key, group_rows in groups.items()
        for place, value in group_rows
    )


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_version_history_is_independent_of_task_count(
    rows, groups, many_tasks, rows_per_task
):
    expected = []
    for key, group_rows in groups.items():
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[1])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, ends), 1):
            expected.append((key, version, run[0][1] or None, len(run), run[0][0], end))
    df_with_nulls = rows.withColumn("value", F.nullif("value", F.lit(0.0)))
    result = build_version_history(
        df_with_nulls, ["key"], ["value"], ["place"], rows_per_task
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_histogram_statistics_match_numpy(spark):
    rng = np.random.default_rng(3)
    samples = {
        1: [1, 2, 3, 4],
        2: rng.normal(0, 50, 501),
        3: 1e9 + rng.integers(0, 4, 200),
        None: [-2, 7],
    }
    values = [
        (key, float(value)) for key, sample in samples.items() for value in sample
    ]
    df = make_dataframe(
        spark, "key int, value double", [*values, (1, None), (4, None), (5, 8.0)]
    )
    result = describe_histogram(
        build_histogram(df, ["key"], F.col("value")), ["key"], QUARTILES
    )
    actual = {key: stats for key, *stats in collect_sorted_rows(result)}
    assert actual.pop(4) == [0, *[None] * 7]
    assert actual.pop(5) == [1, 8, None, 8, 8, 8, 8, 8]
    assert actual[1][4:7] == [1.75, 2.5, 3.25]
    for key, sample in samples.items():
        quantiles = np.quantile(sample, [0, 0.25, 0.5, 0.75, 1])
        expected = [len(sample), np.mean(sample), np.std(sample, ddof=1), *quantiles]
        assert actual[key] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("weight", "block_size"), [(0.1, 5), (0.1, 4096), (0.999, 4096)]
)
def test_exponential_mean_matches_recurrence(rows, groups, weight, block_size):
    result = with_exponential_mean(rows, ["key"], "place", "value", weight, block_size)
    actual = defaultdict(list)
    for key, _, _, level in collect_sorted_rows(result):
        actual[key].append(level)
    for key, group_rows in groups.items():
        expected_levels = accumulate(
            (v for _, v in group_rows),
            lambda level, v: weight * v + (1 - weight) * level,
        )
        assert actual[key] == pytest.approx(list(expected_levels), abs=1e-12)


def test_exponential_mean_preserves_constant_series_exactly(rows):
    constant_df = rows.withColumn("value", F.lit(123.4))
    result = with_exponential_mean(
        constant_df, ["key"], "place", "value", 0.1, block_size=7
    )
    assert set(collect_sorted_rows(result, "smoothed_value")) == {(123.4,)}


def test_explode_range_distributes_long_range_across_partitions(spark):
    exploded_df = blocks.explode_range(
        spark.range(1), "each", F.col("id"), F.lit(7999), block_size=100
    )
    assert (
        collect_sorted_rows(
            exploded_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        == [(1000,)] * 8
    )
