"""Connected components, computed with NumPy within a task and with joins across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.storage.scratch import materialize


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a[i]`` and ``b[i]`` in place; ``roots`` holds each node's component minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. In each iteration, a node's
    smallest neighbour becomes its parent, its parent edge is redirected to the grandparent, and its
    other edges move to the parents of their endpoints. Path halving keeps the iteration count low.
    Only aggregations and joins are used, so a component of any size stays distributed across tasks.
    """
    edges = materialize(edges.distinct())
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "low")
        updated_edges = materialize(
            edges.join(parents, "high")
            .join(parents.toDF("low", "above"), "low", "left")
            .filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(
                F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("changed")
            )
        )
        if updated_edges.filter("changed").isEmpty():
            return parents.toDF("node", "root")
        edges = updated_edges.drop("changed")
