"""Exact top-k inner product search using a ball tree over each task's shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Relative tolerance added to floating-point bounds so that rounding never prunes a hit.
_EPSILON = 1e-9


class TopKHits:
    """Running top ``k`` hits per query, ordered by descending score and then ascending id.

    Each query starts from a threshold (score and id) already met by ``k`` hits in other shards.
    """

    def __init__(
        self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int
    ) -> None:
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.is_hit = np.zeros(self.ids.shape, bool)

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-candidate mask of the candidates that outrank each query's kth hit."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge hits, given as three parallel arrays, into the current top k."""
        updated_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        is_hit = np.concatenate(
            [self.is_hit[updated_idx].ravel(), np.ones(len(ids), bool)]
        )
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]
        self.is_hit[updated_idx] = is_hit[top_idx]


@dataclass(frozen=True)
class BallNode:
    """Tree node whose ``rows`` lie within ``radius`` of ``centre``.

    ``halves`` holds the child nodes and is empty for a leaf.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> BallNode:
        """Build a subtree by splitting at the median along a high-spread axis.

        Median splits keep the tree balanced even with duplicate points.
        """
        node_points = points[rows].astype(float)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        radius = distances.max() + _EPSILON * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= leaf_size:
            return cls(rows, centre, radius, ())
        pivot = node_points[distances.argmax()]
        axis = node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()] - pivot
        splits = np.array_split(rows[np.argsort(node_points @ axis)], 2)
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(points, s, leaf_size) for s in splits),
        )

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in this node."""
        return np.maximum(queries @ self.centre + norms * self.radius, LOWEST)


def search(
    ids: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    top_hits: TopKHits,
    leaf_size: int,
) -> int:
    """Add a shard's hits to ``top_hits`` and return the number of inner products computed.

    Uses branch and bound. Each query first descends greedily to one leaf, following the higher
    bound, to get an initial kth score. Nodes are then visited best-first and pruned for queries
    whose kth score exceeds the node's bound. Each query skips rows whose id matches its entry
    in ``exclude_ids``.
    """
    root = BallNode.around(points, np.arange(len(points)), leaf_size)
    float_queries = queries.astype(float)
    norms = np.linalg.norm(float_queries, axis=1)
    exact_dtype = _select_exact_dtype(
        norms.max() * (np.linalg.norm(root.centre) + root.radius)
    )
    first_leaf = np.empty(len(queries), np.int64)

    def scan_leaf(leaf: BallNode, query_idx: np.ndarray) -> int:
        products = (
            queries[query_idx].astype(exact_dtype)
            @ points[leaf.rows].astype(exact_dtype).T
        )
        scores = products.clip(LOWEST, HIGHEST).astype(np.int64)
        leaf_ids = ids[leaf.rows]
        hit_mask = top_hits.beaten_by(query_idx, scores, leaf_ids)
        if exclude_ids is not None:
            hit_mask &= exclude_ids[query_idx, None] != leaf_ids
        hit_rows, hit_cols = np.nonzero(hit_mask)
        top_hits.add(
            query_idx[hit_rows], scores[hit_rows, hit_cols], leaf_ids[hit_cols]
        )
        return scores.size

    def descend(node: BallNode, query_idx: np.ndarray) -> int:
        if not node.halves:
            first_leaf[query_idx] = node.rows[0]
            return scan_leaf(node, query_idx)
        best_child = np.argmax(
            [c.bound(float_queries[query_idx], norms[query_idx]) for c in node.halves],
            axis=0,
        )
        return sum(
            descend(node.halves[i], query_idx[best_child == i])
            for i in np.unique(best_child)
        )

    all_query_idx = np.arange(len(queries))
    tiebreaker = count()
    n_products = descend(root, all_query_idx)
    heap = [
        (0.0, next(tiebreaker), root, all_query_idx, root.bound(float_queries, norms))
    ]
    while heap:
        _, _, node, query_idx, bounds = heapq.heappop(heap)
        query_idx = query_idx[bounds >= top_hits.scores[query_idx, -1]]
        if not len(query_idx):
            continue
        if not node.halves:
            n_products += scan_leaf(
                node, query_idx[first_leaf[query_idx] != node.rows[0]]
            )
        for child in node.halves:
            bounds = child.bound(float_queries[query_idx], norms[query_idx])
            heapq.heappush(
                heap, (-bounds.mean(), next(tiebreaker), child, query_idx, bounds)
            )
    return n_products


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that represents sums up to ``max_product`` exactly."""
    if max_product < 2**52:
        return float
    return np.int64 if max_product < 2**62 else object
