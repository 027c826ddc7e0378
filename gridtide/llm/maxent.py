"""NumPy kernels for the hashed maximum-entropy language model, run on one token batch at a time.

The model uses a hierarchical softmax: a symbol's probability is that of its class, times that of
its subclass within the class, and so on down to the symbol. Each factor is a small softmax whose
logits are a bias plus one weight row per history feature. Rows are indexed by hashing the feature
together with the class, so the model size is fixed regardless of the number of n-grams.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from gridtide.llm.batches import offsets, concat_ranges

# Padding token for history positions before the start of a text.
START = -1
TOKENS_PER_BATCH = 2048

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_LOGIT_LIMIT = 60
_CACHE_LINE = 64
# The softmax loss has a curvature of at most 1/2, so step sizes that sum to this cannot diverge.
_STABLE_STEP = 4


@dataclass(frozen=True)
class ClassHierarchy:
    """A frequency-based tree of symbol classes, in which frequent symbols have short paths.

    A symbol's path is ``steps[starts[symbol]:][:depths[symbol]]``, where each step is the flat
    index of a (class, member) pair in ``biases``. The biases alone give the unigram distribution.
    """

    biases: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    depths: np.ndarray

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray, arity: int) -> ClassHierarchy:
        """Build a Huffman tree by repeatedly merging the ``arity`` least frequent nodes."""
        n_classes = max(1, -(-(len(frequencies) - 1) // (arity - 1)))
        n_unused = n_classes * (arity - 1) + 1 - len(frequencies)
        biases = np.full((n_classes, arity), -np.inf, np.float32)
        paths = [[] for _ in frequencies]
        heap = sorted(
            (freq, [symbol]) for symbol, freq in enumerate(frequencies.tolist())
        )
        for class_id in range(n_classes):
            members = [
                heapq.heappop(heap)
                for _ in range(arity if class_id else arity - n_unused)
            ]
            weights = np.array([freq for freq, _ in members])
            biases[class_id, : len(members)] = np.log(weights / weights.sum())
            for member_idx, (_, symbols) in enumerate(members):
                for symbol in symbols:
                    paths[symbol].append(class_id * arity + member_idx)
            heapq.heappush(
                heap,
                (weights.sum().item(), [s for _, leaves in members for s in leaves]),
            )
        depths = np.array([len(path) for path in paths])
        return cls(biases, np.concatenate(paths), offsets(depths)[:-1], depths)


def hash_history_features(
    words: np.ndarray, lengths: np.ndarray, templates: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Hash the preceding words at each template's lags, for every token of concatenated texts."""
    starts, terms = offsets(lengths)[:-1], {}
    for lag in set().union(*templates):
        lagged_words = np.roll(words, lag).astype(np.int64)
        lagged_words[concat_ranges(starts, np.minimum(lengths, lag))] = START
        terms[lag] = lagged_words.view(np.uint64)
        terms[lag] *= np.uint64(pow(int(_HASH_MULTIPLIERS[0]), lag, 2**64))
    return np.stack([reduce(np.add, map(terms.get, lags)) for lags in templates])


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so a row of 16 weights spans one line instead of two."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE
    aligned = (
        buffer[start : start + weights.nbytes]
        .view(weights.dtype)
        .reshape(weights.shape)
    )
    aligned[...] = weights
    return aligned


def log_probabilities(
    weights: np.ndarray,
    classes: ClassHierarchy,
    features: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of each symbol given its history."""
    result = np.empty(len(symbols))
    for start in range(0, len(symbols), TOKENS_PER_BATCH):
        batch = slice(start, start + TOKENS_PER_BATCH)
        softmax = _HierarchicalSoftmaxBatch(
            weights, classes, features[:, batch], symbols[batch]
        )
        log_probs = np.log(softmax.odds.take(softmax.chosen)) - np.log(softmax.totals)
        result[batch] = np.bincount(softmax.tokens, log_probs)
    return result


def run_sgd_epoch(
    weights: np.ndarray,
    classes: ClassHierarchy,
    features: np.ndarray,
    symbols: np.ndarray,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place with one epoch of minibatch gradient descent.

    A softmax's step size is reduced if the batch uses one of its rows so often that the summed
    gradient would overshoot. Each batch takes every nth token, to mix the texts.
    """
    n_batches = -(-len(symbols) // TOKENS_PER_BATCH)
    max_softmaxes = TOKENS_PER_BATCH * classes.depths.max()
    last_writer = np.empty(weights.shape[1], np.min_scalar_type(max_softmaxes))
    for batch in (slice(start, None, n_batches) for start in range(n_batches)):
        softmax = _HierarchicalSoftmaxBatch(
            weights, classes, features[:, batch], symbols[batch]
        )
        writers = []
        for rows in softmax.rows:
            last_writer[rows] = np.arange(len(rows), dtype=last_writer.dtype)
            writers.append(last_writer.take(rows).astype(np.intp))
        n_updates = np.sum(
            [np.bincount(ids).take(ids) for ids in writers], axis=0, dtype=np.float32
        )
        step_sizes = np.minimum(learning_rate, _STABLE_STEP / n_updates)
        updates = np.einsum("ij,i->ij", softmax.odds, -step_sizes / softmax.totals)
        updates.ravel()[softmax.chosen] += step_sizes

        # Whole-row writes are fast but last-write-wins, so add the overwritten updates afterwards.
        for table, rows, values, writer_ids in zip(
            weights, softmax.rows, softmax.values, writers
        ):
            values += updates
            _as_records(table).put(rows, _as_records(values))
            overwritten = np.flatnonzero(writer_ids != np.arange(len(writer_ids)))
            _add_to_rows(table, rows[overwritten], updates.take(overwritten, axis=0))


class _HierarchicalSoftmaxBatch:
    """The forward pass for a batch, with one softmax per step on each symbol's path.

    For each softmax, ``tokens`` holds its token index, ``rows`` its row in every weight table and
    ``values`` those rows' weights. ``odds`` are the unnormalised probabilities of the class's
    members, ``totals`` their sums, and ``chosen`` is the flat index of the target member.
    """

    def __init__(
        self,
        weights: np.ndarray,
        classes: ClassHierarchy,
        features: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        _, n_rows, arity = weights.shape
        depths = classes.depths.take(symbols)
        steps = classes.steps.take(concat_ranges(classes.starts.take(symbols), depths))
        class_ids = steps // arity
        self.tokens = np.repeat(np.arange(len(symbols)), depths)
        self.chosen = steps + (np.arange(len(steps)) - class_ids) * arity

        hashes = (
            features.take(self.tokens, axis=1) ^ class_ids.view(np.uint64)
        ) * _HASH_MULTIPLIERS[1]
        self.rows = (hashes >> np.uint64(65 - n_rows.bit_length())).view(np.int64)
        self.values = [
            table.take(rows, axis=0) for table, rows in zip(weights, self.rows)
        ]
        logits = classes.biases.take(class_ids, axis=0)
        for values in self.values:
            logits += values
        self.odds = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        self.totals = self.odds @ np.ones(arity, np.float32)


def _add_to_rows(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Run ``np.add.at(matrix, rows, updates)`` on flat arrays, two weights at a time, for speed."""
    pairs = matrix.view(np.complex64)
    flat_indices = (rows * pairs.shape[1])[:, None] + np.arange(pairs.shape[1])
    np.add.at(
        pairs.reshape(-1), flat_indices.ravel(), updates.view(np.complex64).ravel()
    )


def _as_records(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one opaque element per row, which NumPy copies in a single operation."""
    return matrix.view(f"V{matrix.strides[0]}").reshape(-1)
