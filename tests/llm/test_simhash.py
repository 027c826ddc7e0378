"""Tests for SimHash, the byte index and connected components against brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from gridtide.llm import queries
from gridtide.llm.byte_index import covering_positions, find_spanning_edges
from gridtide.llm.components import connected_components
from gridtide.llm.simhash import drop_near_duplicates, find_simhash_groups
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    make_random_text,
    read_sample_rows,
    split_on_whitespace,
)


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("shared", "size"), [(4, 2), (4, 3), (5, 3), (1, 0)])
def test_every_set_of_shared_positions_contains_a_shard_key(shared, size):
    keys = covering_positions(shared, size)
    assert all(
        any({*key} <= {*positions} for key in keys)
        for positions in combinations(range(8), shared)
    )


@pytest.mark.parametrize(
    ("distance", "shard_bytes", "block"), [(4, None, 8), (4, 3, 512), (0, 2, 4)]
)
def test_spanning_edges_preserve_near_duplicate_components(
    spark, distance, shard_bytes, block
):
    rng, fingerprints = random.Random(3), set()
    for size in (120, *[2] * 150):
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(size))
        fingerprints.update(
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        )
    fingerprints_df = make_dataframe(spark, "fingerprint long", zip(fingerprints))
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, shard_bytes, block)
    )
    pairs = find_near_duplicate_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, pairs)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(24), 24)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 130))]
    edges_df = make_dataframe(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    roots = label_connected_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        r for r in roots.items() if r[0] != r[1]
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = make_random_text(1, 70_000)
    tied_bits_text = "One two\tthree four É"
    rows = [
        (1, None),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (4, tied_bits_text),
        (5, long_text),
        (6, f"{long_text} x"),
    ]
    rows += [(None, "A  B"), (None, "alone")]
    docs = documents(spark, rows, "doc", "row", "count", "fingerprint")
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in collect_sorted_rows(find_simhash_groups(docs))
    ]
    groups = [1, 1, 3, 3, 4, 5, 5, 3, None]
    expected = [
        (doc_id, fingerprint(text), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (0, 2, 4, 5, 8)
    ]


def test_query_matches_brute_force(spark, medium_data):
    fingerprints = {
        d["doc_id"]: fingerprint(d["text"])
        for d in read_sample_rows(medium_data, "documents")
    }
    roots = label_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = sorted(
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    )
    assert (
        collect_sorted_rows(queries.simhash_components(spark, medium_data)) == expected
    )
