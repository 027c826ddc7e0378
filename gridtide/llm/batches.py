"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import gridtide

TEXT_CHUNK_BYTES = 2 * 2**20
BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The multipliers and shifts of the SplitMix64 generator.
_HASH_MIX_STEPS = (
    (0x9E3779B97F4A7C15, 30),
    (0xBF58476D1CE4E5B9, 27),
    (0x94D049BB133111EB, 31),
)


def configure_workers(spark: SparkSession) -> None:
    """Configure the session to run this package's code in Python workers.

    Adds the library's location on the driver to the workers' ``PYTHONPATH``. Caps Arrow batches
    at 8 MB unless a limit is already set, since text processing needs many times the input size
    in memory.
    """
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, "8m")
    environment = spark.sparkContext.environment
    existing_paths = filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    root = str(Path(gridtide.__file__).resolve().parents[1])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices that exceed ``target_weight`` by at most their last element."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about ``target_bytes`` each. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        texts[chunk].fill_null("") for chunk in slices_by_weight(sizes, target_bytes)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    output_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(
        lengths.sum(dtype=np.int64)
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes. Input must not have nulls."""
    lengths = pc.binary_length(strings).to_numpy()
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )[0]
    terms = concat_ranges(np.ones_like(lengths), lengths).view(np.uint64)
    terms <<= np.uint64(8)
    terms |= np.frombuffer(joined.as_py(), np.uint8)
    for multiplier, shift in _HASH_MIX_STEPS:
        terms *= np.uint64(multiplier)
        terms ^= terms >> np.uint64(shift)
    hashes = np.zeros(len(strings), np.uint64)
    non_empty = lengths > 0
    hashes[non_empty] = np.add.reduceat(terms, offsets(lengths)[:-1][non_empty])
    return hashes.view(np.int64)
