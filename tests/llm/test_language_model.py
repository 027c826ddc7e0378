"""Tests for the language model: exact base metrics, normalization, and held-out improvement."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtide.llm import maxent, queries
from gridtide.llm.language_model import (
    ModelConfig,
    score_texts,
    sum_blocks,
    train_language_model,
)
from tests.builders import collect_sorted_rows
from tests.llm.helpers import (
    documents,
    make_random_text,
    read_sample_rows,
    split_on_whitespace,
)


def tokens(text: str | None) -> list:
    return [*split_on_whitespace(text), "end of text"]


def expected_base_metrics(text: str | None, counts: Counter) -> tuple:
    total = counts.total() + len(counts) + 1
    text_tokens = tokens(text)
    score = sum(log10((counts[token] + 1) / total) for token in text_tokens)
    return (
        len(text_tokens),
        sum(token in counts for token in text_tokens),
        pytest.approx(score, rel=1e-11),
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 4, 5, 60])
def test_conditional_probabilities_sum_to_one(n_symbols):
    rng = np.random.default_rng(n_symbols)
    frequencies = rng.integers(1, 99, n_symbols) ** 2
    symbols = np.arange(n_symbols)
    classes = maxent.ClassHierarchy.by_frequency(frequencies, 4)
    history = rng.integers(0, 2**64, (2, 1), np.uint64).repeat(n_symbols, axis=1)
    weights = rng.normal(size=(2, 64, 4)).astype(np.float32)
    weighted_probs = np.exp(
        maxent.log_probabilities(weights, classes, history, symbols)
    )
    untrained_probs = np.exp(
        maxent.log_probabilities(0 * weights, classes, history, symbols)
    )
    assert weighted_probs.sum() == pytest.approx(1, abs=1e-5)
    assert untrained_probs == pytest.approx(frequencies / frequencies.sum(), rel=1e-4)


def test_history_features_do_not_cross_document_boundaries():
    features = maxent.hash_history_features(
        np.array([5, 6, 7, 5, 6]), np.array([3, 2]), [(1, 2), (2,)]
    )
    assert np.array_equal(features[:, :2], features[:, 3:])


@pytest.mark.parametrize("fan_in", [2, 8])
def test_block_sums_are_independent_of_aggregation_depth(spark, fan_in):
    packed = F.array(*(F.lit(np.float32([2**task, 1]).tobytes()) for task in range(5)))
    updates = spark.range(5, numPartitions=5).select(
        F.explode(F.lit([0, 1])).alias("block"), packed[F.col("id")].alias("values")
    )
    sums = sum_blocks(
        updates.withColumn("block", F.col("block").cast("long")), 5, fan_in
    )
    assert collect_sorted_rows(sums) == [
        (block, np.float32([31, 5]).tobytes()) for block in (0, 1)
    ]


def test_skip_features_are_learned_across_tasks(spark):
    rng = random.Random(1)

    def make_text(shift: int) -> str:
        keys = rng.choices(range(8), k=20)
        return " ".join(
            f"open{k} f{rng.randrange(500)} close{(k + shift) % 8}" for k in keys
        )

    train_docs = documents(spark, [(n, make_text(0)) for n in range(300)]).repartition(
        4
    )
    model = train_language_model(
        train_docs, ModelConfig(hash_bits=12, tokens_per_task=2000)
    )
    scored = score_texts(
        documents(spark, [(0, make_text(0)), (1, make_text(1))]), model
    )
    (_, matched_gain), (_, mismatched_gain) = collect_sorted_rows(
        scored.selectExpr("doc_id", "score - base_score")
    )
    assert matched_gain > mismatched_gain + 20 * log10(8)


@pytest.mark.parametrize("pattern", ["rare{key} usual{side}", "usual{side} rare{key}"])
def test_out_of_lexicon_tokens_are_distinguished_in_histories_and_predictions(
    spark, pattern
):
    def make_text(key: int, shift: int) -> str:
        return pattern.format(key=key, side=(key + shift) % 2)

    train_docs = documents(
        spark,
        [(n, f"{make_text(n % 8, 0)} {make_random_text(n, 20)}") for n in range(2000)],
    )
    model = train_language_model(
        train_docs, ModelConfig(hash_bits=14, max_listed=3, max_symbols=3)
    )
    assert not any(
        token.startswith("rare") for token in model.lexicon.tokens.to_pylist()
    )
    rows = [(shift, make_text(key, shift)) for shift in (0, 1) for key in range(8)]
    scored = score_texts(documents(spark, rows), model)
    (_, matched_score), (_, mismatched_score) = collect_sorted_rows(
        scored.groupBy("doc_id").avg("score")
    )
    assert matched_score > mismatched_score + log10(2)


def test_base_metrics_are_exact_for_edge_case_rows_with_small_lexicon(spark):
    texts = [
        "a a A b b c\x0bEND end",
        None,
        "",
        f" É é\xa0 {'x' * 99} ",
        make_random_text(1, 60_000),
    ]
    texts += texts[:1]
    config = ModelConfig(hash_bits=8, max_listed=4, max_symbols=2, n_steps=1)
    model = train_language_model(documents(spark, enumerate(texts)), config)
    counts = Counter(token for text in texts for token in tokens(text))
    rows = [*enumerate(texts), (6, "a"), (6, "a"), (None, "never seen a")]
    scored = score_texts(documents(spark, rows, "row", "own", "score", "token"), model)
    metrics = collect_sorted_rows(
        scored, "doc_id", "n_tokens", "n_known", "base_score", "row"
    )
    assert metrics == [
        (doc_id, *expected_base_metrics(text, counts), "extra") for doc_id, text in rows
    ]
    assert all(-np.inf < score < 0 for (score,) in collect_sorted_rows(scored, "score"))


def test_empty_tables(spark):
    model = train_language_model(
        documents(spark, []), ModelConfig(hash_bits=4, n_steps=1)
    )
    assert collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_sorted_rows(score_texts(documents(spark, []), model)) == []


def test_query_outperforms_exact_base_model_on_held_out_documents(spark, medium_data):
    texts = sorted(
        (d["doc_id"], d["text"]) for d in read_sample_rows(medium_data, "documents")
    )
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in texts}
    counts = Counter(
        t for doc_id, text in texts if not held_out[doc_id] for t in tokens(text)
    )
    result = queries.language_model_scores(spark, medium_data)
    columns = "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    expected = [
        (n, held_out[n], counts.total(), *expected_base_metrics(text, counts))
        for n, text in texts
    ]
    assert collect_sorted_rows(result, *columns) == expected
    gain = result.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain.first()[0] > 0.05
