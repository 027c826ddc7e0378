"""Train a hashed maximum-entropy language model on a corpus and use it to score texts.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
All training tokens are counted in a distributed table. These counts define the *base* model: a
unigram model with add-one smoothing and one extra pseudocount shared by all unseen tokens.

The maximum-entropy model is initialized to the base model and learns adjustments from n-gram and
skip-gram features of the history. The history uses each token's own hash, even for rare tokens.
The output symbols are the most frequent tokens plus hashed tail classes for all other tokens.
A class's probability is split among its tokens by count, and the pseudocount for unseen tokens is
spread evenly across the classes.

Training makes one pass over the corpus, split into a few steps. In each step, every task runs SGD
on its own partition, the updates are averaged by tree aggregation, and the fixed-size weights are
rebroadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted_col
from gridtide.llm import maxent
from gridtide.llm.batches import (
    to_list_array,
    offsets,
    configure_workers,
    hash_strings,
    iter_text_chunks,
)
from gridtide.storage.scratch import materialize

# End-of-text token. It cannot collide with a word because words are lowercased.
END = "END"
MAX_LEXICON_TOKEN_BYTES = 64
ROWS_PER_BLOCK = 1024
MAX_BUFFERED_COUNTS = 2**20
TEXT_CHUNK_BYTES = 8 * 2**20

_SCORE_SCHEMA = "n_tokens long, n_listed long, listed_score double, gain double, unlisted array<string>"


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    A template lists the backward offsets of the words in one feature: ``(1, 2)`` is a trigram and
    ``(2,)`` is a skip-gram. Each template has a table of ``2**hash_bits`` rows of ``class_size``
    weights, and ``class_size`` must be even. At most ``max_listed`` tokens are broadcast with their
    counts; the remaining counts are looked up with a join. Up to ``max_symbols`` tokens are
    predicted individually, and the rest through at most ``tail_classes`` hashed classes. Training
    step n uses ``learning_rate / n``, and task updates are summed ``fan_in`` at a time.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    hash_bits: int = 16
    class_size: int = 16
    max_listed: int = 2**17
    max_symbols: int = 2**16
    n_steps: int = 3
    tokens_per_task: int = 4_000_000
    learning_rate: float = 0.12
    fan_in: int = 256
    tail_classes: int = 2**12


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens with their counts, and the symbols' smoothed counts and classes."""

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    classes: maxent.ClassHierarchy
    n_tail: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lexicon index, hash and output symbol of each token.

        Tokens not in the lexicon get the index ``len(self.tokens)``. The last ``n_tail`` symbols
        are the hashed tail classes.
        """
        encoded = tokens.dictionary_encode()
        n_head = len(self.masses) - self.n_tail
        token_ids = (
            pc.index_in(encoded.dictionary, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        hashes = hash_strings(encoded.dictionary)
        symbols = np.where(
            token_ids < n_head, token_ids, n_head + hashes % self.n_tail
        ).astype(np.int32)
        indices = encoded.indices.to_numpy()
        return token_ids[indices], hashes[indices], symbols[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every distinct ``token`` and its ``count``."""

    shape: ModelConfig
    counts: DataFrame
    n_tokens: int
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig(), text_column: str = "text"
) -> LanguageModel:
    """Train a model on every token in ``docs``, including duplicate rows.

    Null texts are treated as empty. An empty DataFrame produces a model with an empty vocabulary
    that scores every text as 0.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    texts = docs.select(quoted_col(text_column).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, count long"
    ).groupBy("token")
    counts = materialize(partial_counts.agg(F.sum("count").alias("count")))
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    lexicon = _build_lexicon(counts, n_tokens + n_distinct + 1, n_distinct, config)

    weights = np.zeros(
        (len(config.templates), 2**config.hash_bits, config.class_size), np.float32
    )
    n_tasks = max(1, ceil(n_tokens / config.n_steps / config.tokens_per_task))
    for step in range(config.n_steps):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(config.n_steps)) == step)
        state = spark.sparkContext.broadcast((lexicon, weights))
        learning_rate = config.learning_rate / (step + 1)
        weights = weights + _compute_mean_update(
            shard, n_tasks, state, config, learning_rate
        )
        state.destroy()
    return LanguageModel(config, counts, n_tokens, lexicon, weights)


def score_texts(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Score every row of ``docs``, replacing the text column with document-level metrics.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under the base model) and ``score`` (log10 probability under the full model).
    Existing columns with those names are overwritten. A null or empty text contains only the
    end-of-text token. Duplicate rows get the same scores.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    state = spark.sparkContext.broadcast((model.lexicon, model.weights, model.shape))

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_batch(texts: pa.Array) -> pa.Array:
        lexicon, weights, config = state.value
        weights, chunks = maxent.aligned_copy(weights), iter_text_chunks(
            texts, TEXT_CHUNK_BYTES
        )
        return pa.concat_arrays(
            [
                _compute_partial_scores(chunk, lexicon, weights, config)
                for chunk in chunks
            ]
        )

    other_columns = [name for name in docs.columns if name != text_column]
    scored = materialize(
        docs.select(
            *(
                quoted_col(name).alias(f"other_{i}")
                for i, name in enumerate(other_columns)
            ),
            score_batch(quoted_col(text_column)).alias("own"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    unlisted_scores = (
        scored.select("row", F.explode("own.unlisted").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("found_score"),
        )
    )
    partial_scores = F.col("own")
    log_count_sum = partial_scores["listed_score"] + F.coalesce("found_score", F.lit(0))
    base_score = log_count_sum - partial_scores["n_tokens"] * log10(
        model.lexicon.masses.sum()
    )
    outputs = {name: F.col(f"other_{i}") for i, name in enumerate(other_columns)} | {
        "n_tokens": partial_scores["n_tokens"],
        "n_known": partial_scores["n_listed"] + F.coalesce("n_found", F.lit(0)),
        "base_score": base_score,
        "score": base_score + partial_scores["gain"],
    }
    joined = scored.join(unlisted_scores, "row", "left")
    return joined.select(*(value.alias(name) for name, value in outputs.items()))


def sum_blocks(updates: DataFrame, n_partitions: int, fan_in: int) -> DataFrame:
    """Sum the packed float32 ``values`` of each ``block`` using tree aggregation.

    Each partition holds one row per block. There are few blocks, while the partition count grows
    with the corpus, so a single shuffle by block would create a few oversized tasks. Each level of
    the tree sums at most ``fan_in`` rows per group.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def sum_group(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer(), np.float32) for values in group["values"]
        )
        return group.select(["block", "lot"])[:1].append_column(
            "values", [[total.tobytes()]]
        )

    sums = updates.withColumn("lot", F.spark_partition_id())
    n_buckets = n_partitions
    while n_buckets > 1:
        buckets = sums.withColumn("lot", F.floor(F.col("lot") / fan_in)).groupBy(
            "block", "lot"
        )
        sums = buckets.applyInArrow(sum_group, "block long, lot long, values binary")
        n_buckets = ceil(n_buckets / fan_in)
    return sums.select("block", "values")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), END, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy()


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        yield from map(_tokenize, iter_text_chunks(batch["text"], TEXT_CHUNK_BYTES))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return (
            sums.select(["values", "counts_sum"])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    buffer = []
    for tokens, _ in _iter_token_chunks(batches):
        if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
        buffer.append(tokens.value_counts())
    if buffer:
        yield from merge_counts(buffer)


def _build_lexicon(
    counts: DataFrame, total_mass: int, n_distinct: int, config: ModelConfig
) -> Lexicon:
    """Build the lexicon using the lowest count cutoff that keeps at most ``max_listed`` tokens."""
    eligible = counts.filter(F.octet_length("token") <= MAX_LEXICON_TOKEN_BYTES)
    histogram = (
        eligible.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(config.max_listed)
    )
    sizes = accumulate(n_tied for _, n_tied in histogram)
    cutoffs = [
        count for (count, _), size in zip(histogram, sizes) if size <= config.max_listed
    ]
    entries = eligible.filter(
        F.col("count") >= min(cutoffs, default=total_mass)
    ).toArrow()
    entries = entries.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = entries["token"].combine_chunks()
    lexicon_counts = entries["count"].to_numpy()
    head_tokens = tokens[: config.max_symbols]
    n_tail = max(1, min(config.tail_classes, n_distinct - len(head_tokens)))
    masses = np.append(
        lexicon_counts[: len(head_tokens)] + 1,
        _tail_masses(counts, head_tokens, n_tail),
    )
    classes = maxent.ClassHierarchy.by_frequency(masses, config.class_size)
    return Lexicon(tokens, lexicon_counts, masses, classes, n_tail)


def _tail_masses(counts: DataFrame, head_tokens: pa.Array, n_tail: int) -> np.ndarray:
    """Return the smoothed count of each hashed class of tokens outside ``head_tokens``."""

    def sum_class_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(n_tail, np.int64)
        for batch in batches:
            tail = batch.filter(pc.invert(pc.is_in(batch["token"], head_tokens)))
            np.add.at(
                masses,
                hash_strings(tail["token"]) % n_tail,
                tail["count"].to_numpy() + 1,
            )
        yield pa.record_batch({"number": np.arange(n_tail), "mass": masses})

    masses = np.full(n_tail, 1 / n_tail)
    sums = (
        counts.mapInArrow(sum_class_masses, "number long, mass long")
        .groupBy("number")
        .sum("mass")
    )
    for class_id, mass in sums.collect():
        masses[class_id] += mass
    return masses


def _compute_mean_update(
    texts: DataFrame,
    n_tasks: int,
    state: Broadcast,
    config: ModelConfig,
    learning_rate: float,
) -> np.ndarray:
    """Return the update to each weight row, averaged over the tasks that changed that row."""
    update_shape = len(config.templates), 2**config.hash_bits, config.class_size + 1
    block_size = min(ROWS_PER_BLOCK, update_shape[1]) * update_shape[2]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, old_weights = state.value
        weights = maxent.aligned_copy(old_weights)
        for tokens, lengths in _iter_token_chunks(batches):
            _, hashes, symbols = lexicon.look_up(tokens)
            features = maxent.hash_history_features(hashes, lengths, config.templates)
            maxent.run_sgd_epoch(
                weights, lexicon.classes, features, symbols, learning_rate
            )
        weights -= old_weights
        update = np.concatenate([weights, weights.any(axis=2, keepdims=True)], axis=2)
        blocks = [block.tobytes() for block in update.reshape(-1, block_size)]
        yield pa.record_batch({"block": np.arange(len(blocks)), "values": blocks})

    total = np.zeros(update_shape, np.float32)
    updates = texts.coalesce(n_tasks).mapInArrow(
        train_partition, "block long, values binary"
    )
    for block, values in sum_blocks(updates, n_tasks, config.fan_in).collect():
        total.reshape(-1, block_size)[block] = np.frombuffer(values, np.float32)
    return total[..., :-1] / np.maximum(total[..., -1:], 1)


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray, config: ModelConfig
) -> pa.StructArray:
    """Compute task-local scores per text; counts of tokens outside the lexicon need a join."""
    tokens, lengths = _tokenize(texts)
    token_ids, hashes, symbols = lexicon.look_up(tokens)
    features = maxent.hash_history_features(hashes, lengths, config.templates)
    log_probs = maxent.log_probabilities(weights, lexicon.classes, features, symbols)
    gains = (
        log_probs / log(10) - np.log10(lexicon.masses / lexicon.masses.sum())[symbols]
    )
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)[token_ids]
    in_lexicon = token_ids < len(lexicon.tokens)
    starts = offsets(lengths)[:-1]
    n_in_lexicon = np.add.reduceat(in_lexicon, starts, dtype=np.int64)
    partial_scores = {
        "n_tokens": lengths.astype(np.int64),
        "n_listed": n_in_lexicon,
        "listed_score": np.add.reduceat(log_counts, starts),
        "gain": np.add.reduceat(gains, starts),
        "unlisted": to_list_array(tokens.filter(~in_lexicon), lengths - n_in_lexicon),
    }
    return pa.record_batch(partial_scores).to_struct_array()
