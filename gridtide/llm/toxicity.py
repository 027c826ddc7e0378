"""Score documents for toxicity categories with a classifier chain.

Features are words and word prefixes, so an abusive stem is recognized even with suffixes not seen
in training. Every feature in the labelled examples gets a weight, with stronger regularization for
features that are less informative about a category. Features are identified by their 64-bit
hashes. The chain is fitted on the examples and then scores full texts within each partition,
without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm.batches import (
    to_list_array,
    configure_workers,
    hash_strings,
    iter_text_chunks,
)
from gridtide.llm.classifier_chain import ClassifierChain, FeatureSets, DiskBackedArray
from gridtide.storage.scratch import materialize, scratch_scope

# Each word gets a trailing space and is then truncated to each of these lengths.
FEATURE_LENGTHS = (4, 5, 6, 24)
MAX_EXAMPLES = 20_000
NUM_FETCH_PARTITIONS = 16
# Critical value of the G statistic at p = 0.0001.
EVEN_ODDS_EVIDENCE = 15.1

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted chain with its categories in prediction order and its sorted feature hashes."""

    categories: tuple[str, ...]
    features: np.ndarray
    chain: ClassifierChain


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    n_folds: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model for ``categories``, which are 0/1 columns of ``labels``, in the given order.

    Samples at most ``max_examples`` labelled documents by id hash and uses all their features.
    A null label is treated as unknown and excludes the document from that category only.
    Duplicate or conflicting labels resolve to the maximum, texts that share an id resolve to the
    minimum, and null ids are dropped. A category with no examples gets a probability of 0.5.
    """
    configure_workers(docs.sparkSession)
    examples = _sample_examples(
        docs, labels, categories, max_examples, id_column, text_column
    )
    vocabulary = _collect_distinct_features(examples)
    feature_sets, targets, folds = _build_training_set(examples, vocabulary, n_folds)
    targets = targets.reshape(-1, len(categories))
    penalties = np.array(
        [_compute_feature_penalties(feature_sets, target) for target in targets.T]
    )
    chain = ClassifierChain.fit(feature_sets, targets, folds, penalties)
    return ToxicityModel(tuple(categories), vocabulary, chain)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of per-category probabilities.

    Texts are not truncated. Null and empty texts have no features and get the model's base rates.
    Rows are scored independently, so duplicates are preserved.
    """
    configure_workers(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        batches = (
            _extract_known_features(chunk, model.features)
            for chunk in iter_text_chunks(texts)
        )
        matrix = np.concatenate([model.chain.predict(batch) for batch in batches])
        return to_list_array(
            matrix.ravel(), np.full(len(matrix), len(model.categories))
        )

    scores = predict_probabilities(quoted_col(text_column))
    score_columns = (scores[i].alias(name) for i, name in enumerate(model.categories))
    return docs.withColumn(output, F.struct(*score_columns))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    category: str,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose ``category`` probability is at most ``threshold``, unchanged."""
    rows = docs.select(
        F.struct(*map(quoted_col, docs.columns)), quoted_col(text_column)
    )
    scored = score_toxicity(rows.toDF("row", "text"), model)
    return scored.filter(F.col("toxicity")[category] <= threshold).select("row.*")


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
    )
    max_labels = (
        F.max(quoted_col(name).cast("boolean")).cast("double") for name in categories
    )
    sampled_labels = (
        labels.groupBy(quoted_col(id_column).alias("id"))
        .agg(F.array(*max_labels).alias("labels"))
        .join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "labels")
    return materialize(examples.agg(F.min("text").alias("text")))


def _collect_distinct_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all distinct features in the examples."""

    def hash_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                *_, features = _extract_word_features(chunk)
                yield pa.record_batch({"feature": hash_strings(features.unique())})

    hashes = (
        examples.select("text").mapInArrow(hash_features, "feature long").distinct()
    )
    return np.sort(hashes.toArrow()["feature"].to_numpy())


def _build_training_set(
    examples: DataFrame, vocabulary: np.ndarray, n_folds: int
) -> tuple[FeatureSets, np.ndarray, np.ndarray]:
    """Return the examples' feature indices, labels and folds, ordered by id.

    Rows are fetched one partition at a time. The indices are spilled to a file, which training
    reads in small chunks.
    """

    @F.arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        batches = (
            _extract_known_features(chunk, vocabulary)
            for chunk in iter_text_chunks(texts)
        )
        vectors = (
            v
            for batch in batches
            for v in np.split(batch.features, batch.sizes.cumsum()[:-1])
        )
        return pa.array([v.tobytes() for v in vectors], pa.binary())

    # Assign folds by text hash so that duplicates of a held-out text cannot leak into training.
    fold = F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold")
    feature_indices = DiskBackedArray()
    sizes = []
    labels = []
    folds = []
    with scratch_scope(examples.sparkSession):
        rows = materialize(
            examples.select("id", "labels", fold, vectorize("text").alias("numbers"))
        )
        ordered = rows.repartitionByRange(
            NUM_FETCH_PARTITIONS, "id"
        ).sortWithinPartitions("id")
        for row in ordered.drop("id").toLocalIterator():
            row_features = np.frombuffer(row.numbers, np.int32)
            feature_indices.extend(row_features)
            sizes.append(len(row_features))
            labels.extend(row.labels)
            folds.append(row.fold)
    feature_sets = FeatureSets(feature_indices, np.array(sizes, int), len(vocabulary))
    return feature_sets, np.array(labels, float), np.array(folds, int)


def _g_statistic(class_counts: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Compute each feature's G statistic from per-class document frequencies and totals."""

    def log_likelihood(doc_freq: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1))
            for n in (doc_freq, total - doc_freq)
        )

    pooled = log_likelihood(*map(sum, zip(*class_counts)))
    return 2 * (sum(log_likelihood(*counts) for counts in class_counts) - pooled)


def _compute_feature_penalties(
    feature_sets: FeatureSets, target: np.ndarray
) -> np.ndarray:
    """Compute regularization penalties that are lower for discriminative, significant features.

    Discriminative power is measured by the naive Bayes log ratio. This keeps the weights of common
    words too small to accumulate even over a very long text, and stops rare words specific to one
    example from outweighing its predictive features.
    """
    class_counts = [
        (feature_sets.sum_by_feature(target == label), np.sum(target == label))
        for label in (0, 1)
    ]
    (negative_freq, n_negative), (positive_freq, n_positive) = class_counts
    positive_rate = (n_positive + 1) / (n_negative + n_positive + 2)
    ratio = (positive_freq / positive_rate + 1) / (
        negative_freq / (1 - positive_rate) + 1
    )
    noise_odds = np.exp((EVEN_ODDS_EVIDENCE - _g_statistic(class_counts)) / 2)
    return (1 + noise_odds) / np.maximum(np.log(ratio) ** 2, 1e-6)


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each token's text index and dictionary index, plus the features.

    Features are grouped by prefix length: all distinct words at the first length, then at the
    second, and so on.
    """
    lowered = pc.utf8_lower(texts)
    validity, offsets, data = lowered.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    tokens = pc.utf8_split_whitespace(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [validity, offsets, cleaned_data]
        )
    )
    words = tokens.flatten().cast(pa.string()).dictionary_encode()
    padded = pc.binary_join_element_wise(
        pc.utf8_trim(words.dictionary, "¡¿«»‘’‚“”„…–—"), "", " "
    )
    features = [
        pc.utf8_slice_codeunits(padded, 0, length) for length in FEATURE_LENGTHS
    ]
    is_word = pc.not_equal(padded, " ").take(words.indices)
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    word_indices = words.indices.filter(is_word)
    return text_indices.to_numpy(), word_indices.to_numpy(), pa.concat_arrays(features)


def _extract_known_features(texts: pa.Array, vocabulary: np.ndarray) -> FeatureSets:
    """Return each text's distinct features as indices into the sorted ``vocabulary`` hashes."""
    text_indices, word_indices, features = _extract_word_features(texts)
    hashes, inverse = np.unique(hash_strings(features), return_inverse=True)
    vocab_indices = np.searchsorted(vocabulary, hashes)
    vocab_indices[vocab_indices == np.searchsorted(vocabulary, hashes, "right")] = -1
    pairs_by_length = []
    for word_to_feature in vocab_indices[inverse].reshape(len(FEATURE_LENGTHS), -1):
        feature_indices = word_to_feature[word_indices]
        matched = np.flatnonzero(feature_indices >= 0)
        pairs_by_length.append(text_indices[matched] << 32 | feature_indices[matched])
    pairs = np.sort(np.concatenate(pairs_by_length))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    sizes = np.bincount(pairs >> 32, None, len(texts))
    return FeatureSets(pairs.astype(np.int32), sizes, len(vocabulary))
