"""Tests for optimizations that limit task size and shuffles on large tables."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import DataFrame

from gridtide.analytics import queries as analytics
from gridtide.models import day_ahead, days
from gridtide.models import queries as models
from gridtide.operators import blocks, ranges
from gridtide.plans import silver
from gridtide.plans import queries as plans
from gridtide.plans.bronze import duplicate_days_filter, with_day_key
from gridtide.quality.repairs import find_stale_days
from gridtide.schemas import INTERVAL_KEY, READING_ORDER
from gridtide.storage.merge import anti_join_on_keys
from gridtide.streaming import queries as streaming
from tests.builders import (
    at,
    make_dataframe,
    make_history_rows,
    make_reading,
    record,
    response,
    slot,
    stored,
    collect_sorted_rows,
    write_feeds,
)

READINGS = [
    make_reading(2, 1, slot(0), 90),
    make_reading(1, 1, slot(0), 10),
    make_reading(3, 1, slot(1), 30),
]


@pytest.fixture
def ranged_orders(monkeypatch) -> list[tuple[str, ...]]:
    """Limit tasks to two rows and record the sort order of each range-partitioned deduplication."""
    sort_orders = []
    original = ranges.keep_first_in_ranges

    def spy(df, keys, order):
        sort_orders.append(tuple(order))
        return original(df, keys, order)

    monkeypatch.setattr(ranges, "MAX_TASK_ROWS", 2)
    monkeypatch.setattr(ranges, "keep_first_in_ranges", spy)
    return sort_orders


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function, recording ``capture(*args)`` for each call."""

    def install_spy(module, name: str, capture) -> list:
        captured, original = [], getattr(module, name)

        def spy(*args):
            captured.append(capture(*args))
            return original(*args)

        monkeypatch.setattr(module, name, spy)
        return captured

    return install_spy


@pytest.fixture
def four_days(tmp_path, monkeypatch) -> str:
    """Return a directory with 192 intervals and limit tasks to eight rows, forcing 24 tasks."""
    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 8)
    history = make_history_rows(1, {n: float(n % 48) for n in range(4 * 48)})
    return write_feeds(tmp_path, bronze_intervals=history)


def parse_shuffle_partition_counts(plan_text: str) -> set[int]:
    """Return the explicit partition counts of the hash shuffles in a query plan."""
    return set(
        map(
            int,
            re.findall(r"hashpartitioning.*, (\d+)\), REPARTITION_BY_NUM", plan_text),
        )
    )


def test_range_partitioning_orders_by_day_and_key_without_date_string(spark, plan):
    keys = [
        (series_id, start)
        for start in (slot(0), slot(48))
        for series_id in (-9, -1, 5, 2**40)
    ]
    rows = [
        stored(n, *key) for n, key in enumerate([(1, None), *keys, (1, None), *keys])
    ]
    deduplicated_df = silver.deduplicate_intervals(
        make_dataframe(spark, "bronze_intervals", rows[::-1]), in_ranges=True
    )
    assert "rangepartitioning(date_part" not in plan(deduplicated_df)
    assert [row.row_id for row in deduplicated_df.collect()] == list(range(9))


def test_only_days_with_duplicate_keys_are_deduplicated(spark):
    unique_keys = [(1, slot(0), slot(1)), (2, slot(0), slot(1)), (1, slot(0), slot(2))]
    unique_keys += [
        (1, slot(0.5), slot(1.5)),
        (1, slot(47), slot(48)),
        (1, slot(0), None),
    ]
    duplicate_keys = [
        (1, None, None),
        (1, None, slot(0)),
        (1, slot(48.5), None),
        (1, slot(143), slot(144)),
    ]
    rows = [
        stored(n, *key, to_ts=end)
        for n, (*key, end) in enumerate(unique_keys + duplicate_keys + duplicate_keys)
    ]
    bronze_df = with_day_key(make_dataframe(spark, "bronze_intervals", rows))
    assert collect_sorted_rows(
        bronze_df.filter(~duplicate_days_filter(bronze_df)), "row_id"
    ) == [(n,) for n in range(6)]
    assert collect_sorted_rows(
        silver.deduplicate_intervals(bronze_df, in_ranges=True), "row_id"
    ) == [(n,) for n in range(10)]


def test_refine_intervals_without_duplicates_skips_shuffle_and_preserves_columns(
    spark, plan
):
    df = make_dataframe(
        spark, "bronze_intervals", make_history_rows(1, {0: 5.0, 1: 6.0})
    )
    bronze_df = with_day_key(df).selectExpr("*", "'metered' source_method")
    detail_df = silver.refine_intervals(bronze_df, in_ranges=True)
    assert "Exchange" not in plan(detail_df)
    assert collect_sorted_rows(detail_df, "intensity_value", "source_method") == [
        (5, "metered"),
        (6, "metered"),
    ]


def test_large_micro_batch_uses_range_deduplication(answer, ranged_orders):
    columns = "intensity_mean", "interval_count"
    assert answer(
        streaming.stream_silver_daily, *columns, interval_readings=READINGS
    ) == [(20, 2)]
    assert READING_ORDER in ranged_orders


def test_responses_with_duplicate_ids_keep_their_own_payloads(answer):
    responses = [
        response(1, 1, [record(slot(n), n, source={"method": f"m{n}"})]) for n in (1, 2)
    ]
    feeds = {"bronze_intervals": [], "interval_responses": responses}
    result = answer(
        plans.upsert_new_columns, "intensity_actual", "source_method", **feeds
    )
    assert result == [(1, "m1"), (2, "m2")]


def test_find_stale_days_avoids_aggregating_every_key(spark, plan):
    bronze_df = with_day_key(
        make_dataframe(
            spark, "bronze_intervals", make_history_rows(1, {0: 5.0, 48: 6.0})
        )
    )
    daily_df = silver.summarize_days(
        silver.enrich_intervals(bronze_df.filter("intensity_actual = 5"))
    )
    stale_df = find_stale_days(bronze_df, daily_df)
    assert "min_by" not in plan(stale_df)
    assert collect_sorted_rows(stale_df, "date", "problem") == [
        ("2024-01-02", "missing")
    ]


@pytest.mark.parametrize(
    ("query", "figure", "expected"),
    [
        (analytics.smoothed_intensity, "sum(intensity_value)", 4 * sum(range(48))),
        (analytics.cleanest_window, "max(window_mean)", 1.5),
        (models.day_ahead_forecast, "sum(intensity_value)", sum(range(48))),
        (models.day_shape_clusters, "count(*)", 4),
        (plans.describe_intensity_approx, "max(value_max)", 47),
        (analytics.duration_curve, "max(above_count)", 4 * 47),
        (analytics.fill_short_gaps, "sum(intensity_value)", 4 * sum(range(48))),
    ],
)
def test_large_history_uses_range_deduplication(
    spark, tmp_path, monkeypatch, ranged_orders, query, figure, expected
):
    monkeypatch.setattr(ranges, "MAX_TASK_ROWS", 100)
    originals = [stored(n, 1, slot(n), float(n % 48)) for n in range(4 * 48)]
    duplicates = [stored(1000 + n, 1, slot(n), 999.0) for n in range(4 * 48)]
    result_df = query(
        spark, write_feeds(tmp_path, bronze_intervals=duplicates + originals)
    )
    assert collect_sorted_rows(result_df.selectExpr(figure)) == [(expected,)]
    assert ranged_orders


def test_large_upsert_inserts_first_readings_and_preserves_existing_rows(
    answer, ranged_orders
):
    feeds = {
        "bronze_intervals": make_history_rows(1, {1: 50.0}),
        "interval_readings": READINGS,
    }
    result = answer(plans.upsert_keep_existing, "intensity_actual", **feeds)
    assert result == [(10,), (50,)]
    assert READING_ORDER in ranged_orders


def test_large_backfill_inserts_first_reading_per_missing_interval(
    answer, ranged_orders
):
    feeds = {
        "bronze_intervals": make_history_rows(1, {1: 50.0}),
        "interval_readings": READINGS,
    }
    result = answer(
        plans.backfill_missed_intervals, "reading_id", "minutes_behind", **feeds
    )
    assert result == [(1, 30)]
    assert READING_ORDER in ranged_orders


@pytest.mark.parametrize("every", [2, 3, 7])
def test_anti_join_encodes_intervals_as_bitmaps_without_collisions(spark, plan, every):
    timestamps = [
        None,
        at("1970-01-01 00:00"),
        at("1969-12-31 23:30"),
        at("1969-12-31 23:59:59.999999"),
    ]
    timestamps += [slot(n) for n in (0, 0.5, 1, 1.5, 2, 32, 33, 47, 48, 49)]
    keys = list(product((None, 0, 1), timestamps, timestamps))
    rows = [
        stored(n, series_id, start, to_ts=end)
        for n, (series_id, start, end) in enumerate(keys)
    ]
    batch_df = make_dataframe(spark, "bronze_intervals", rows + rows)
    unmatched_df = anti_join_on_keys(
        batch_df, batch_df.filter(f"row_id % {every} = 0"), INTERVAL_KEY
    )
    assert "partial_bit_or" in plan(unmatched_df)
    assert unmatched_df.columns == batch_df.columns
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        batch_df.filter(f"row_id % {every} > 0")
    )


def test_smoothing_scales_partitions_with_row_count(spark, four_days, plan):
    smoothed_df = analytics.smoothed_intensity(spark, four_days)
    assert parse_shuffle_partition_counts(plan(smoothed_df)) == {24}
    smoothed_values = [
        value
        for _, value in collect_sorted_rows(smoothed_df, "from_ts", "smoothed_value")
    ]
    assert smoothed_values[:3] == pytest.approx([0, 0.1, 0.29])


@pytest.mark.parametrize(
    ("query", "figure", "expected"),
    [
        (analytics.cleanest_window, "sum(candidate_count)", 4 * 48 - 3),
        (analytics.rolling_day_mean, "max(rolling_mean)", 23.5),
        (analytics.level_transitions, "sum(transition_count)", 4 * 48 - 1),
    ],
)
def test_window_queries_scale_partitions_with_row_count(
    spark, four_days, plan, query, figure, expected
):
    result_df = query(spark, four_days)
    assert parse_shuffle_partition_counts(plan(result_df)) == {24}
    assert collect_sorted_rows(result_df.selectExpr(figure)) == [(expected,)]


def test_forecast_medians_scale_partitions_with_row_count(
    spark, four_days, watch, plan
):
    captured_plans = watch(day_ahead, "materialize", plan)
    predictions = collect_sorted_rows(
        models.day_ahead_forecast(spark, four_days), "from_ts", "predicted_value"
    )
    assert [
        parse_shuffle_partition_counts(plan_text) for plan_text in captured_plans
    ] == [{24}, {24}]
    assert [value for _, value in predictions] == pytest.approx(list(range(48)))


@pytest.mark.parametrize(
    ("query", "count"), [(models.day_shape_clusters, 4), (models.similar_days, 3)]
)
def test_day_vector_aggregation_scales_partitions_with_row_count(
    spark, four_days, watch, plan, query, count
):
    captured_plans = watch(days, "materialize", plan)
    assert query(spark, four_days).count() == count
    assert parse_shuffle_partition_counts(captured_plans[0]) == {24}


def test_gap_filling_scales_partitions_with_row_count(spark, four_days, plan):
    filled_df = analytics.fill_short_gaps(spark, four_days)
    assert parse_shuffle_partition_counts(plan(filled_df)) == {24}
    assert collect_sorted_rows(filled_df, "from_ts", "intensity_value") == [
        (slot(n), n % 48) for n in range(192)
    ]
