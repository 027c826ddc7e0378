"""Near-duplicate document clustering using SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridtide.functions.arrays import bind
from gridtide.functions.names import quoted_col
from gridtide.llm.batches import offsets, configure_workers
from gridtide.llm.byte_index import find_spanning_edges
from gridtide.llm.components import connected_components
from gridtide.llm.text import (
    WHITESPACE_WORD_PATTERN,
    document_key,
    key_documents,
    words,
)
from gridtide.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_BYTE_CAPACITY = 255


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row in ``docs``.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's shingles,
    so a tie gives 0. A text shorter than a shingle is treated as one shingle. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Fingerprints within a Hamming
    distance of ``max_distance`` are connected, and each connected component is labelled with its
    smallest id, or null if all its ids are null. Duplicate rows each get the same result, and
    other columns are ignored.
    """
    fingerprints, groups = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return fingerprints.join(groups, "fingerprint").select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_simhash_groups` group, unchanged.

    Null ids sort last. Ties on both id and text are broken arbitrarily.
    """
    fingerprints, groups = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_docs = fingerprints.join(groups, "fingerprint").filter(
        F.col("doc") == F.col("keeper")
    )
    canonical_keys = materialize(canonical_docs.groupBy("doc").count())
    keyed_docs = key_documents(docs, id_column, text_column)
    if not canonical_keys.filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["doc"])
    return keyed_docs.join(canonical_keys, "doc", "left_semi").select("row.*")


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's canonical document (``keeper``).

    There is one canonical document per component. Fingerprints are deduplicated before the search,
    so any number of documents with the same fingerprint become a single node.
    """
    hashed = docs.select(
        document_key(id_column, text_column).alias("doc"),
        _shingle_hashes(quoted_col(text_column), shingle_words).alias("hashes"),
    )
    configure_workers(docs.sparkSession)
    schema = StructType([hashed.schema["doc"], StructField("fingerprint", LongType())])
    fingerprints = materialize(hashed.mapInArrow(_compute_fingerprints, schema))
    first_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc")).alias("first")
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(first_doc))

    components = connected_components(find_spanning_edges(nodes, max_distance))
    node_roots = nodes.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    canonical_docs = materialize(
        node_roots.groupBy("root").agg(F.min("first")["doc"].alias("keeper"))
    )
    return fingerprints, node_roots.join(canonical_docs, "root").select(
        "fingerprint", "keeper"
    )


def _shingle_hashes(text: Column, width: int) -> Column:
    def hash_all_shingles(tokens: Column) -> Column:
        def hash_shingle(word: Column, index: Column) -> Column:
            next_words = (F.get(tokens, index + offset) for offset in range(1, width))
            return F.xxhash64(F.concat_ws(" ", word, *next_words))

        start_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - width + 1, F.lit(1))
        )
        return F.transform(start_words, hash_shingle)

    return bind(words(text, WHITESPACE_WORD_PATTERN), hash_all_shingles)


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": _majority_bits(batch["hashes"])}
        )


def _majority_bits(hashes: pa.Array) -> np.ndarray:
    """For each list of 64-bit values, return the bits that are set in more than half of them.

    Summing values masked to one bit per byte counts eight bit positions at once. The lists are
    summed in chunks small enough that a byte cannot overflow.
    """
    values = hashes.flatten().to_numpy()
    sizes = hashes.value_lengths().to_numpy()
    bounds = offsets(sizes)
    chunk_starts = np.union1d(
        bounds[:-1][sizes > 0], np.arange(0, len(values), _BYTE_CAPACITY)
    )
    counts = np.zeros((len(chunk_starts) + 1, 64), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((values >> bit) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts)
        counts[1:, bit::8] = sums.astype("<i8").view(np.uint8).reshape(-1, 8)
    votes = np.diff(
        counts.cumsum(axis=0)[np.searchsorted(chunk_starts, bounds)], axis=0
    )
    majority = np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little")
    return majority.view("<i8").ravel()
