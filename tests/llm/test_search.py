"""Tests for exact top-k search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from gridtide.llm import ball_tree, queries
from gridtide.llm.duckdb_sql import NEAREST_EMBEDDINGS
from gridtide.llm.search import quantize, top_k
from tests.builders import make_dataframe, collect_sorted_rows
from tests.comparison import assert_matches_sql

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, shard string, query string"


def test_top_k_matches_brute_force_with_ties_across_shards_and_blocks(spark):
    points = np.random.default_rng(1).integers(-3, 4, (300, 4))
    points[::3] = points[0]
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    expected = []
    for query_id in range(0, 300, 2):
        scores = [
            (-int(points[query_id] @ p), vec_id)
            for vec_id, p in enumerate(points)
            if vec_id != query_id
        ]
        top_hits = enumerate(sorted(scores)[:5], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_hits
        ]
    result = top_k(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        shard_components=200,
        leaf_size=4,
    )
    assert collect_sorted_rows(result) == expected


def test_bounds_prune_search_and_score_threshold_prunes_further():
    rng = np.random.default_rng(2)
    points = rng.integers(-99, 99, (16, 8)).repeat(128, axis=0) + rng.integers(
        -2, 3, (2048, 8)
    )
    ids, query_vectors = np.arange(2048), points[::64]

    def run_search(min_score: int) -> tuple[int, ball_tree.TopKHits]:
        hits = ball_tree.TopKHits(
            np.full(32, min_score), np.full(32, ball_tree.HIGHEST), 3
        )
        return ball_tree.search(ids, points, query_vectors, None, hits, 16), hits

    baseline_dot_products, hits = run_search(ball_tree.LOWEST)
    assert np.array_equal(hits.scores, -np.sort(-query_vectors @ points.T)[:, :3])
    assert run_search(10**6)[0] < baseline_dot_products < 32 * 2048 / 3


def test_edge_case_rows(spark):
    large_value = 2**30 + 1
    candidates = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    candidates += [(None, [9, 9]), (6, [-large_value, 0, 7]), (7, [2**62, 0])]
    queries_df = make_dataframe(
        spark, VECTORS_SCHEMA, [(2, [1, 1]), (2, [1, 1]), (8, [large_value]), (9, None)]
    )
    assert collect_sorted_rows(
        top_k(queries_df, make_dataframe(spark, VECTORS_SCHEMA, candidates), k=9)
    ) == [
        (2, 1, 7, 2**62),
        (2, 2, 1, 3),
        (2, 3, 1, 3),
        (2, 4, 3, 0),
        (2, 5, 6, -large_value),
        (8, 1, 7, 2**63 - 1),
        (8, 2, 2, 3 * large_value),
        (8, 3, 1, large_value),
        (8, 4, 1, large_value),
        (8, 5, 3, 0),
        (8, 6, 6, -large_value * large_value),
    ]


def test_empty_tables(spark):
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_dataframe(spark, VECTORS_SCHEMA, [])
    assert (
        collect_sorted_rows(top_k(vectors_df, empty_df))
        == collect_sorted_rows(top_k(empty_df, vectors_df))
        == []
    )


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None]
    embeddings_df = make_dataframe(
        spark, "id int, embedding array<float>", enumerate(vectors)
    )
    result = collect_sorted_rows(
        embeddings_df.select("id", quantize(F.col("embedding")))
    )
    assert result == [(0, [128, -1]), (1, None), (2, None), (3, None), (4, None)]


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.nearest_embeddings(spark, medium_data)
    assert_matches_sql(result, NEAREST_EMBEDDINGS, medium_data)
