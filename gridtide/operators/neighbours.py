"""Approximate nearest neighbour search restricted to earlier points.

Uses cluster pruning (Chierichetti et al., PODS 2007). Oversized cells are split recursively around
sampled pivots until every cell is small enough. Each query descends the tree by beam search and is
compared exactly with the points in the leaf cells it reaches. The cost is O(n log n), and no task
holds more than one cell and one chunk of queries.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridtide.operators.joins import null_safe_join
from gridtide.storage.scratch import materialize

CELL_KEY = ("cell",)
PROBES_PER_TASK = 1024


def find_nearest_earlier(
    queries_df: DataFrame,
    points_df: DataFrame,
    k: int,
    cell_size: int = 4096,
    fanout: int = 256,
    beam: int = 12,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest points with an earlier ``time``, or all if fewer.

    Both inputs need a unique ``key``, an integer ``time`` and a ``vector`` of doubles. Returns
    ``key``, ``position``, ``match_key`` and the exact Euclidean ``distance``. A query only probes
    cells containing an earlier point and the beam width is at least ``k``, so it never returns too
    few results. Each level can miss a neighbour, so the width grows by ``beam`` per level.
    """
    if min(cell_size, fanout) < 2:
        raise ValueError("A cell must hold, and split into, at least two")
    beam = max(beam, k)
    root_cell = F.lit(0).cast("long")
    members_df = points_df.withColumn("cell", root_cell)
    probes_df = queries_df.withColumn("cell", root_cell)
    cells_df = _summarize_cells(members_df)
    leaf_dfs = []
    while not (
        oversized_df := cells_df.filter(F.col("size") > cell_size).drop("time")
    ).isEmpty():
        leaf_dfs.append(null_safe_join(members_df, oversized_df, CELL_KEY, "left_anti"))
        pivots_df = _sample_pivots(
            null_safe_join(members_df, oversized_df, CELL_KEY), cell_size, fanout
        )
        members_df = materialize(
            _assign_to_child_cells(members_df, pivots_df, 1, earlier_only=False).drop(
                "distance"
            )
        )
        cells_df = _summarize_cells(members_df)
        children_df = pivots_df.drop("time").join(
            cells_df.select(F.col("cell").alias("key"), "time"), "key"
        )
        leaf_probes_df = null_safe_join(probes_df, oversized_df, CELL_KEY, "left_anti")
        beam_width = beam * len(leaf_dfs)
        next_probes_df = _assign_to_child_cells(
            probes_df, children_df, beam_width
        ).unionByName(leaf_probes_df, allowMissingColumns=True)
        probes_df = materialize(
            _keep_top_k(next_probes_df, "cell", beam_width).drop("position")
        )
    leaf_points_df = reduce(DataFrame.unionByName, leaf_dfs, members_df)
    candidates_df = _find_nearest_in_cell(probes_df, leaf_points_df, k, carry=("key",))
    return _keep_top_k(candidates_df, "match_key", k).select(
        "key", "position", "match_key", "distance"
    )


def _summarize_cells(members_df: DataFrame) -> DataFrame:
    stats_df = members_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("size"), F.min("time").alias("time")
    )
    return materialize(stats_df)


def _sample_pivots(members_df: DataFrame, cell_size: int, fanout: int) -> DataFrame:
    """Sample enough pivots to leave child cells a quarter full. A pivot's key is its child cell ID."""
    sample_rank = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy("key"))
    ranked_df = members_df.withColumn("key", F.xxhash64("key", "cell")).withColumn(
        "draw", sample_rank
    )
    is_pivot = (F.col("draw") <= fanout) & (
        F.col("draw") <= 4 * F.col("size") / cell_size
    )
    return materialize(ranked_df.filter(is_pivot).drop("draw", "size"))


def _assign_to_child_cells(
    df: DataFrame, pivots_df: DataFrame, k: int, earlier_only: bool = True
) -> DataFrame:
    assigned_df = _find_nearest_in_cell(
        df, pivots_df, k, ("key", "time", "vector"), earlier_only
    )
    return assigned_df.withColumnRenamed("match_key", "cell")


def _keep_top_k(candidates_df: DataFrame, tie_breaker: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy("distance", tie_breaker)
    )
    return candidates_df.withColumn("position", rank).filter(F.col("position") <= k)


def _find_nearest_in_cell(
    probes_df: DataFrame,
    targets_df: DataFrame,
    k: int,
    carry: tuple[str, ...],
    earlier_only: bool = True,
) -> DataFrame:
    """Find each probe's ``k`` nearest targets in its cell. Probes in hot cells are split into chunks."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_knn(left: pa.Table, right: pa.Table) -> pa.Table:
        def to_matrix(table: pa.Table) -> np.ndarray:
            return (
                table["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )

        left_vectors = to_matrix(left)
        right_vectors = to_matrix(right)
        left_clipped = left_vectors.clip(-1e100, 1e100)
        right_clipped = right_vectors.clip(-1e100, 1e100)
        # Add jitter just above rounding error to spread duplicate vectors across identical pivots.
        scores = np.outer(left["dice"], right["dice"]) % 1_000_003 * 1e-18
        scores *= 1 + (left_clipped * left_clipped).sum(axis=1, keepdims=True)
        scores += (right_clipped * right_clipped).sum(
            axis=1
        ) - 2 * left_clipped @ right_clipped.T
        if earlier_only:
            scores[np.less_equal.outer(left["time"], right["time"])] = np.inf
        n_neighbours = min(k, len(right))
        top_k_idx = np.argpartition(scores, n_neighbours - 1, axis=1)[:, :n_neighbours]
        row_idx, col_idx = np.nonzero(
            np.take_along_axis(scores, top_k_idx, axis=1) < np.inf
        )
        match_idx = top_k_idx[row_idx, col_idx]
        distance = np.linalg.norm(
            left_vectors[row_idx] - right_vectors[match_idx], axis=1
        )
        pairs = (
            left.select(carry)
            .take(row_idx)
            .append_column("match_key", right["key"].take(match_idx))
        )
        return pairs.append_column("distance", pa.array(distance))

    point_cols = ("cell", "key", "time", "vector")
    jitter_seed = (F.pmod(F.xxhash64("key"), F.lit(2**31)) + 1).alias("dice")
    chunk_counts_df = probes_df.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("chunks")
    )
    chunk_counts_df = materialize(
        null_safe_join(
            chunk_counts_df,
            targets_df.select(*CELL_KEY).distinct(),
            CELL_KEY,
            "left_semi",
        )
    )
    salted_probes_df = null_safe_join(probes_df, chunk_counts_df, CELL_KEY).select(
        *point_cols, jitter_seed, F.pmod(F.hash("key"), F.col("chunks")).alias("chunk")
    )
    replicated_targets_df = null_safe_join(
        targets_df, chunk_counts_df, CELL_KEY
    ).select(
        *point_cols,
        jitter_seed,
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
    )
    schema = StructType(
        [
            *(probes_df.schema[name] for name in carry),
            StructField("match_key", targets_df.schema["key"].dataType),
            StructField("distance", DoubleType()),
        ]
    )
    # Assign fresh attribute IDs to avoid ambiguous columns, since both sides may share lineage.
    grouped = [
        df.toDF(*df.columns).groupBy("cell", "chunk")
        for df in (salted_probes_df, replicated_targets_df)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(compute_knn, schema)
