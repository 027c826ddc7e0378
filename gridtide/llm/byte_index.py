"""Link 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight bytes.
The index has a posting list for each byte position and value. Scanning the lists counts each pair's
matching bytes. Pairs that reach the minimum become candidates and are verified by Hamming distance.

Each list holds 1/256 of all fingerprints, which is far too many to scan. The index is therefore
split into *shards*, each the intersection of the lists at a few positions, chosen so that every
candidate pair shares at least one shard. A pair's match count is the number of those positions plus
its matches in the shard's own short lists. A shard skewed by near-duplicates is split into blocks,
and each pair of blocks forms a *tile*, which limits memory per task without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import (
    offsets,
    configure_workers,
    concat_ranges,
    slices_by_weight,
)
from gridtide.llm.components import union_edges
from gridtide.storage.scratch import materialize

N_BYTES = 8
BLOCK_SIZE = 512
PAIRS_PER_BATCH = 2**18


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_bytes: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` holds distinct ``fingerprint`` values and is read more than once. Each task
    reduces its verified pairs to a spanning forest, so the edge count is not quadratic in cluster
    size. ``shard_bytes`` is the number of byte positions in a shard key; the default fits a typical
    shard in one block. Neither it nor ``block_size`` affects the connected components.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(f"The distance must be from 0 to {N_BYTES - 1} bits")
    min_shared = N_BYTES - max_distance
    if shard_bytes is None:
        shard_bytes = max(
            2, -(-(2 * fingerprints.count() // block_size).bit_length() // 8)
        )
    keys = covering_positions(min_shared, min(shard_bytes, min_shared - 1))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            values = tiles.flatten().to_numpy()
            sizes = tiles.value_lengths().to_numpy()
            yield _build_spanning_forest(
                values, sizes, batch["key"].to_numpy(), keys, max_distance
            )

    configure_workers(fingerprints.sparkSession)
    return _build_tiles(fingerprints, keys, block_size).mapInArrow(
        find_edges, "high long, low long"
    )


def covering_positions(min_shared: int, size: int) -> list[tuple[int, ...]]:
    """Greedily select keys of ``size`` positions so any ``min_shared`` positions contain a key."""
    uncovered = [set(shared) for shared in combinations(range(N_BYTES), min_shared)]
    selected = []
    while uncovered:
        candidates = combinations(range(N_BYTES), size)
        selected.append(
            max(candidates, key=lambda key: sum(s.issuperset(key) for s in uncovered))
        )
        uncovered = [
            shared for shared in uncovered if not shared.issuperset(selected[-1])
        ]
    return selected


def _build_tiles(
    fingerprints: DataFrame, keys: Sequence[tuple[int, ...]], block_size: int
) -> DataFrame:
    """Return each tile's ``members`` and ``key``, the index of the shard key they match on."""
    masks = np.array(
        [sum(0xFF << 8 * pos for pos in key) for key in keys], np.uint64
    ).view(np.int64)
    shard_ids = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask in masks.tolist())
    )
    postings = fingerprints.select(
        "fingerprint", F.posexplode(shard_ids).alias("key", "shard")
    )
    skewed_shards = materialize(
        postings.groupBy("key", "shard")
        .agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    return (
        postings.join(skewed_shards, ["key", "shard"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .groupBy(
            "key", "shard", F.least(block_id, "other"), F.greatest(block_id, "other")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("key", "members")
    )


def _build_spanning_forest(
    fingerprints: np.ndarray,
    tile_sizes: np.ndarray,
    tile_keys: np.ndarray,
    keys: Sequence[tuple[int, ...]],
    max_distance: int,
) -> pa.RecordBatch:
    """Link each fingerprint in a batch of tiles to the minimum of its component in that batch."""
    non_key = np.array(
        [[pos for pos in range(N_BYTES) if pos not in key] for key in keys], np.int64
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_offsets = offsets(tile_sizes)
    for chunk in slices_by_weight(tile_sizes.astype(np.int64) ** 2, PAIRS_PER_BATCH):
        rows = slice(tile_offsets[chunk.start], tile_offsets[chunk.stop])
        tiles = np.repeat(np.arange(chunk.start, chunk.stop), tile_sizes[chunk])
        positions = non_key[tile_keys[tiles]]
        byte_values = (fingerprints[rows, None] >> 8 * positions) & 0xFF
        a, b, counts = _count_cooccurrences(
            (tiles[:, None] * N_BYTES + positions) * 256 + byte_values
        )
        is_candidate = counts + len(keys[0]) >= N_BYTES - max_distance
        a = node_ids[rows][a[is_candidate]]
        b = node_ids[rows][b[is_candidate]]
        is_match = (
            np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
        )
        union_edges(roots, a[is_match], b[is_match])
    non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[non_root], "low": nodes[roots[non_root]]})


def _count_cooccurrences(
    list_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list and the number of lists each pair shares."""
    order = np.argsort(list_ids, axis=None, kind="stable")
    sorted_ids = list_ids.ravel()[order]
    rows = order // list_ids.shape[1]
    next_pos = np.arange(1, len(sorted_ids) + 1)
    n_pairs = np.searchsorted(sorted_ids, sorted_ids, side="right") - next_pos
    pairs = (
        np.repeat(rows, n_pairs) * len(list_ids)
        + rows[concat_ranges(next_pos, n_pairs)]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, len(list_ids)), counts
