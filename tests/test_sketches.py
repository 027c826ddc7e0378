"""Test the approximate queries against exact results."""

from __future__ import annotations

import numpy as np
import pytest

from gridtide.analytics.duckdb_sql import AREA_MONTH_VALUES
from gridtide.analytics.queries import monthly_quantiles_approx
from gridtide.plans.duckdb_sql import SERIES_VALUES
from gridtide.plans.queries import describe_intensity_approx
from gridtide.quality.duckdb_sql import EXACT_DELIVERY_VOLUME
from gridtide.quality.queries import distinct_intervals_approx
from tests.builders import sort_rows, collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()
    )


def assert_rank_error_within(
    values: list[float], estimates: dict[float, float], error: float
) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert values[0] <= estimate <= values[-1]
        assert (
            np.searchsorted(values, estimate, "left")
            <= (quantile + error) * len(values) + 1
        )
        assert (
            np.searchsorted(values, estimate, "right")
            >= (quantile - error) * len(values) - 1
        )


def test_approx_quartiles_are_within_tolerance_and_other_statistics_are_exact(
    spark, data
):
    actual = collect_sorted_rows(describe_intensity_approx(spark, data))
    for row, (series_id, values) in zip(
        actual, run_exact_query(SERIES_VALUES, data), strict=True
    ):
        if not values:
            assert row == (series_id, 0, *[None] * 7)
            continue
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        expected = (
            series_id,
            len(values),
            np.mean(values),
            stddev,
            values[0],
            values[-1],
        )
        assert (*row[:5], row[-1]) == pytest.approx(expected)
        assert_rank_error_within(
            values, dict(zip((0.25, 0.5, 0.75), row[5:8])), error=0.01
        )


def test_monthly_quantiles_from_stored_sketches_are_within_tolerance(spark, data):
    actual = collect_sorted_rows(monthly_quantiles_approx(spark, data))
    for row, (*group_key, values) in zip(
        actual, run_exact_query(AREA_MONTH_VALUES, data), strict=True
    ):
        assert row[:4] == (*group_key, len(values))
        assert_rank_error_within(
            values, dict(zip((0.05, 0.5, 0.95), row[4:])), error=0.02
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    actual = collect_sorted_rows(distinct_intervals_approx(spark, data))
    for row, expected in zip(
        actual, run_exact_query(EXACT_DELIVERY_VOLUME, data), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
