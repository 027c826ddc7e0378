"""Tests for the toxicity classifier chain: held-out accuracy, chaining, and edge cases."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from gridtide.llm import queries
from gridtide.llm.classifier_chain import ClassifierChain, FeatureSets, DiskBackedArray
from gridtide.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.helpers import documents, make_random_text

LABELS_SCHEMA = "doc_id bigint, insult int, toxic int"


def test_accuracy_on_held_out_labels(spark, medium_data):
    docs = queries.documents(spark, medium_data)
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    model = fit_toxicity(docs, labels.filter("doc_id % 4 != 0"), ["quality", "toxic"])
    scored = score_toxicity(docs, model).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    positive_rate = F.avg((F.col("toxicity.toxic") > 0.5).cast("int"))
    rates = dict(collect_sorted_rows(scored.groupBy("toxic").agg(positive_rate)))
    assert rates[0] <= 0.02
    assert rates[1] >= 0.6


def test_previous_classifier_is_weighted_by_how_well_it_generalises():
    target = np.random.default_rng(0).integers(0, 2, 600)
    labels = np.column_stack([target, target]).astype(float)
    folds = np.arange(600) % 3
    # Heavily regularize the second classifier's features so it must rely on the first's output.
    penalties = np.array([np.full(600, 0.01), np.full(600, 1e6)])

    def fit_chain_weight(features: np.ndarray) -> float:
        feature_sets = FeatureSets(features, np.ones(600, int), 600)
        return ClassifierChain.fit(feature_sets, labels, folds, penalties).links[1][-2]

    assert fit_chain_weight(features=target) > 4
    assert abs(fit_chain_weight(features=np.arange(600))) < 1


def test_fit_holds_at_most_one_extra_copy_of_features_in_memory():
    rng = np.random.default_rng(0)
    features = np.concatenate(
        [rng.permutation(4000)[:2000] for _ in range(1000)], dtype="int32"
    )
    feature_sets = FeatureSets(features, np.full(1000, 2000), 4000)
    labels = rng.integers(0, 2, (1000, 1)).astype(float)
    tracemalloc.start()
    try:
        ClassifierChain.fit(
            feature_sets, labels, np.arange(1000) % 3, np.full((1, 4000), 1e4)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * features.nbytes


def test_stemming_edge_case_rows_and_column_name_collisions(spark):
    # "grobnik" is an insult made up for this test.
    examples = [
        (n, f"{make_random_text(n, 30)} {f'Grobnik{n}!' * (n % 4 == 0)}")
        for n in range(200)
    ]
    labels = [
        (n, None if n % 8 == 0 else int(n % 4 == 0), int(n % 4 == 0))
        for n in range(200)
    ]
    examples += [examples[0], (None, "grobnik"), (200, None)]
    labels += [(0, 0, 0), (None, 1, 1), (200, 0, 0), (999, 1, 1)]
    train_data = documents(spark, examples, "labels", "id"), make_dataframe(
        spark, LABELS_SCHEMA, labels
    )
    model = fit_toxicity(*train_data, ["insult", "toxic"])
    long_text = make_random_text(500, 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} «GROBNIKS»"),
        (None, "grobniki"),
    ]
    docs = documents(spark, rows, "toxicity", "row")
    non_toxic_df = drop_toxic(docs, model, "toxic")
    assert collect_sorted_rows(non_toxic_df) == [
        (*row, "extra", "extra") for row in rows[:4]
    ]
    assert collect_sorted_rows(
        score_toxicity(docs, model).filter("toxicity.insult > 0.5"), "doc_id"
    ) == [
        (4,),
        (None,),
    ]


def test_learns_toxic_term_from_only_three_examples(spark):
    # "grobnik" and "zlumpf" are insults made up for this test.
    terms = ["zlumpf"] * 3 + ["grobnik"] * 37 + [""] * 280
    examples = documents(
        spark,
        [(n, f"{make_random_text(n, 30)} {term}") for n, term in enumerate(terms)],
    )
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(n, 0, int(bool(term))) for n, term in enumerate(terms)]
    )
    model = fit_toxicity(examples, labels, ["toxic"])
    docs = documents(
        spark,
        [
            (1, f"{make_random_text(500, 30)} zlumpf"),
            (2, make_random_text(501, 80_000)),
        ],
    )
    (_, rare_term_score), (_, clean_score) = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "toxicity.toxic"
    )
    assert rare_term_score > 0.1 > clean_score


def test_learns_thousands_of_toxic_terms(spark):
    # The numbers are synthetic placeholders for insults.
    toxic_texts = [
        " ".join(map(str, range(start, start + 100)))
        for start in range(1000, 3000, 100)
    ]
    texts = toxic_texts * 10 + [make_random_text(n, 5) for n in range(600)]
    labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, 0, int(text in toxic_texts)) for n, text in enumerate(texts)],
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels, ["toxic"])
    docs = documents(spark, enumerate(["harmless", *toxic_texts]))
    assert collect_sorted_rows(drop_toxic(docs, model, "toxic")) == [(0, "harmless")]


def test_drops_no_rows_when_trained_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = fit_toxicity(
        docs, make_dataframe(spark, LABELS_SCHEMA, []), ["insult", "toxic"]
    )
    assert collect_sorted_rows(score_toxicity(docs, model), "toxicity.toxic") == [
        (0.5,),
        (0.5,),
    ]
    assert drop_toxic(docs, model, "toxic").count() == 2


def test_fit_loads_disk_backed_features_in_small_chunks():
    rng = np.random.default_rng(0)
    chunks = [rng.permutation(4000)[:2000] for _ in range(2000)]
    on_disk = DiskBackedArray()
    in_memory = np.concatenate(chunks, dtype="int32")
    sizes = np.full(2000, 2000)
    for chunk in chunks:
        on_disk.extend(chunk)
    fit_args = (
        rng.integers(0, 2, (2000, 1)) * 1.0,
        np.arange(2000) % 3,
        np.full((1, 4000), 1e4),
    )
    tracemalloc.start()
    try:
        chain = ClassifierChain.fit(FeatureSets(on_disk, sizes, 4000), *fit_args)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < in_memory.nbytes / 4
    expected = ClassifierChain.fit(FeatureSets(in_memory, sizes, 4000), *fit_args)
    assert np.array_equal(chain.links, expected.links)
