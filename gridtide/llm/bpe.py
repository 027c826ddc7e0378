"""Byte-level BPE encoding and decoding using a published rank table.

Each text is pre-tokenized into pieces with a regex. The distinct pieces in a chunk of texts are
packed into padded matrices, one per length bucket. In each iteration, every row merges its leftmost
lowest-rank pair and shifts left, and rows with no mergeable pair are removed. No shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm.batches import (
    to_list_array,
    offsets,
    configure_workers,
    concat_ranges,
    slices_by_weight,
    iter_text_chunks,
)

# The split pattern that is published with the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits that `regex` recognizes but tiktoken's older Unicode tables do
# not. tiktoken treats them as unassigned, so they are masked with a noncharacter for splitting.
NEWER_LETTERS_AND_DIGITS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
NONCHARACTER = "\uffff"
_NEWER_CHARS_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)", r"\\x{\1}", NEWER_LETTERS_AND_DIGITS) + "]"
)

NO_RANK = np.iinfo(np.int32).max
PADDING = -1
MAX_ROW_WIDTH = 512
BYTES_AT_ONCE, IDS_AT_ONCE = 2**20, 2**19

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.int64)
        self._ranks = np.full(2**self._bits, NO_RANK, np.int32)
        keys, slots = self._address(left, right)
        while len(keys):
            is_free = self._ranks[slots] == NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, or ``NO_RANK`` if the pair does not form a token."""
        keys, slots = self._address(left.ravel(), right.ravel())
        result = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            result[pending] = ranks = self._ranks[slots]
            collided = (ranks != NO_RANK) & (self._keys[slots] != keys)
            pending = pending[collided]
            keys = keys[collided]
            slots = self._next(slots[collided])
        return result.reshape(left.shape)

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (2**self._bits - 1)


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. Every single byte must be a token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        byte_tokens = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in byte_tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array([ranks[token] for token in byte_tokens], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = PairTable(left, right, merged)
        self._forms_lower_rank = np.zeros(len(self._tokens), bool)
        self._forms_lower_rank[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        splits = [pa.array(pieces, pa.binary()) for pieces in self._split(texts)]
        pieces = (
            pa.chunked_array(splits, pa.binary()).combine_chunks().dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary.to_pylist()).take(
            pieces.indices
        )
        text_offsets = offsets(np.fromiter(map(len, splits), np.int64, len(splits)))
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id."""
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(to_list_array(tokens, _list_lengths(ids)), b"")

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        needs_mask = pc.match_substring_regex(texts, _NEWER_CHARS_PATTERN)
        masked = iter(
            pc.replace_substring_regex(
                texts.filter(needs_mask), _NEWER_CHARS_PATTERN, NONCHARACTER
            )
        )
        for text, is_masked in zip(texts.to_pylist(), needs_mask.to_pylist()):
            if is_masked:
                matches = self._pattern.finditer(next(masked).as_py())
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = offsets(sizes)[:-1]
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        ranks = np.fromiter(
            map(self._ranks.get, pieces, repeat(NO_RANK)), np.int32, len(pieces)
        )
        is_token = ranks != NO_RANK
        ids[starts[is_token]], sizes[is_token] = ranks[is_token], 1

        for piece_idx in np.flatnonzero(sizes > MAX_ROW_WIDTH):
            row = ids[starts[piece_idx] :][: sizes[piece_idx]]
            shortened = self._shorten(row)
            row[: len(shortened)], sizes[piece_idx] = shortened, len(shortened)

        buckets = np.ceil(np.log2(np.maximum(sizes, 1)))
        for bucket in np.unique(buckets[sizes > 1]):
            piece_indices = np.flatnonzero(buckets == bucket)
            mask = np.arange(sizes[piece_indices].max()) < sizes[piece_indices, None]
            matrix = np.full(mask.shape, PADDING, np.int32)
            matrix[mask] = ids[
                concat_ranges(starts[piece_indices], sizes[piece_indices])
            ]
            for rows, merged in self._merge_rows(matrix):
                finished = piece_indices[rows]
                non_padding = merged != PADDING
                sizes[finished] = non_padding.sum(axis=1)
                ids[concat_ranges(starts[finished], sizes[finished])] = merged[
                    non_padding
                ]
        return to_list_array(ids[concat_ranges(starts, sizes)], sizes)

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all merges to a padded matrix, yielding row indices and ids as rows finish."""
        rows = np.arange(len(matrix))
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=PADDING)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            active = min_rank != NO_RANK
            if not active.all():
                yield rows[~active], ids[~active]
                rows, ids, ranks, pos, min_rank = (
                    x[active] for x in (rows, ids, ranks, pos, min_rank)
                )

            in_prefix = np.arange(ranks.shape[1]) <= pos[:, None]
            ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self._pairs.ranks(ids[row_idx, pos - 1], min_rank)
            ranks[row_idx, pos] = self._pairs.ranks(min_rank, ids[row_idx, pos + 1])

    def _shorten(self, row: np.ndarray) -> np.ndarray:
        """Batch the merges of a very long piece, which would otherwise take one step per byte.

        Unless the new token can form a pair of even lower rank, all non-overlapping pairs of the
        current rank can be merged in a single left-to-right pass.
        """
        ids = np.pad(row, 1, constant_values=PADDING)
        ranks = self._pairs.ranks(ids[:-1], ids[1:])
        while len(ids) > MAX_ROW_WIDTH and (min_rank := ranks.min()) != NO_RANK:
            pos = np.flatnonzero(ranks == min_rank)
            run_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = (
                pos[:1]
                if self._forms_lower_rank[min_rank]
                else pos[(pos - run_start) % 2 == 0]
            )
            ids[pos] = min_rank
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            pos = pos - np.arange(len(pos))
            adjacent = np.concatenate([pos - 1, pos])
            ranks[adjacent] = self._pairs.ranks(ids[adjacent], ids[adjacent + 1])
        return ids[1:-1]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add or replace the ``output`` column with the token ids of each full text.

    The ids match tiktoken's without special tokens. A null or empty text produces an empty list.
    Rows are encoded independently, so duplicate rows are preserved.
    """
    configure_workers(docs.sparkSession)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(vocab_bc.value.encode, iter_text_chunks(texts, BYTES_AT_ONCE)))
        )

    # Spark would inline a deterministic UDF and re-encode the text wherever the ids are used.
    return docs.withColumn(
        output, encode_udf.asNondeterministic()(quoted_col(text_column))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add or replace the ``output`` column with the bytes decoded from each row's token ids.

    The output is binary because a list of ids may end mid-character. A null or empty list decodes
    to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    configure_workers(df.sparkSession)
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = slices_by_weight(_list_lengths(ids), IDS_AT_ONCE)
        return pa.concat_arrays([vocab_bc.value.decode(ids[chunk]) for chunk in chunks])

    return df.withColumn(output, decode_udf(quoted_col(ids_column)))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` using one Python worker per task instead of two."""
    configure_workers(docs.sparkSession)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = "token_ids", "decoded"

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoded = map(vocab_bc.value.encode, iter_text_chunks(texts, BYTES_AT_ONCE))
        pairs = ([ids, vocab_bc.value.decode(ids)] for ids in encoded)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(pair, names) for pair in pairs]
        )

    result = round_trip_udf(quoted_col(text_column))
    return docs.withColumns({name: result[name] for name in names})


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
