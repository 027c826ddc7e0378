"""Test nearest-neighbour search against brute force, using small cells to force multiple levels."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from gridtide.operators.neighbours import find_nearest_earlier
from tests.builders import make_dataframe, collect_sorted_rows


def search(
    spark, vectors: np.ndarray, times: np.ndarray, **options
) -> dict[int, list[tuple]]:
    rows = zip(range(len(vectors)), times.tolist(), vectors.tolist())
    points_df = make_dataframe(spark, "key long, time int, vector array<double>", rows)
    neighbours = defaultdict(list)
    for key, _, match, distance in collect_sorted_rows(
        find_nearest_earlier(points_df, points_df, 5, **options)
    ):
        neighbours[key].append((match, distance))
    return neighbours


def test_multilevel_search_returns_k_near_optimal_neighbours_with_exact_distances(
    spark,
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (900, 3)) @ rng.normal(0, 5, (3, 12))
    vectors += rng.normal(0, 0.3, (900, 12))
    vectors[::3] = vectors[0]
    times = rng.permutation(900)
    neighbours = search(spark, vectors, times, cell_size=60, fanout=8)
    is_close = []
    for key, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        nearest_distances = np.sort(distances[times < times[key]])[:5]
        matches = [match for match, _ in neighbours[key]]
        assert len(set(matches)) == len(matches) == len(nearest_distances)
        assert all(times[match] < times[key] for match in matches)
        assert [distance for _, distance in neighbours[key]] == pytest.approx(
            sorted(distances[matches])
        )
        is_close.extend(distances[matches] <= 1.2 * nearest_distances)
    assert np.mean(is_close) >= 0.95


def test_points_with_equal_times_have_no_neighbours(spark):
    assert search(spark, np.eye(4), np.zeros(4, dtype=int)) == {}
