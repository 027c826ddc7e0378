"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import bpe, queries
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.helpers import documents, make_random_text, read_sample_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_encoders(ranks: dict[bytes, int]) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return bpe.Vocabulary(ranks), tiktoken.Encoding("test", **options)


def assert_encodings_match(encoders, texts: list[str]) -> None:
    vocabulary, reference_encoder = encoders
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def published():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return make_encoders(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_arbitrary_text_matches_tiktoken(published, texts):
    assert_encodings_match(published, texts)


def test_whitespace_and_special_text_match_tiktoken(published):
    whitespace_texts = [
        f"a{chr(code) * 3}b {chr(code)}"
        for code in (*range(33), 0x85, 0xA0, 0x180E, 0x2028)
    ]
    assert_encodings_match(
        published, [*whitespace_texts, "", "<|endoftext|>", "I'LL it's  ", "日本語 🙂"]
    )


def test_every_assigned_character_splits_like_tiktoken(published):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # The apostrophe groups with the "s" after a letter or digit, otherwise with the character.
    assert_encodings_match(
        published, [f"{character}'s" for character in assigned_chars]
    )


def test_long_pieces_match_tiktoken(published):
    letters = "".join(random.Random(1).choices("acgt", k=6000))
    assert_encodings_match(
        published, ["a" * 20_001, " " * 3000, "=-" * 4000, "é" * 2000, letters]
    )


@pytest.mark.parametrize("seed", range(10))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    sizes = (*range(40), 700, 1500)
    assert_encodings_match(
        make_encoders(ranks), ["".join(rng.choices("ab", k=size)) for size in sizes]
    )


def test_vocabulary_requires_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_handles_edge_case_rows_and_column_collisions(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"aa": 256})
    long_text = make_random_text(1, 50_000)
    rows = [(1, "aaa"), (1, "aaa"), (2, None), (3, ""), (None, long_text)]
    docs_df = documents(spark, rows, "token_ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == [
        (1, [256, 97], b"aaa"),
        (1, [256, 97], b"aaa"),
        (2, [], b""),
        (3, [], b""),
        (None, list(long_text.encode()), long_text.encode()),
    ]
    assert collect_sorted_rows(bpe.encode(documents(spark, []), vocabulary)) == []


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[0xC3], None, [97, 256], [-1], [97, None]]
    tokens_df = make_dataframe(
        spark, "id int, token_ids array<int>", enumerate(token_id_lists)
    )
    decoded = collect_sorted_rows(
        bpe.decode(tokens_df, bpe.Vocabulary(BYTE_RANKS)), "id", "decoded"
    )
    assert decoded == [(0, b"\xc3"), (1, b""), (2, None), (3, None), (4, None)]


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_corpus, published):
    expected = []
    for doc in read_sample_rows(small_corpus, "documents"):
        ids = published[1].encode_ordinary(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_corpus)) == sorted(
        expected
    )


def test_query_encodes_each_text_once(spark, small_corpus, capsys):
    queries.bpe_round_trip(spark, small_corpus).explain()
    assert capsys.readouterr().out.count("there_and_back") == 1
