"""A classifier chain of logistic regressions over sparse binary features.

Each classifier predicts one category from the features and the probabilities of the preceding
categories. During training, those probabilities are out-of-fold predictions, so each classifier
weights its predecessors by how well they perform on unseen texts.
"""

from __future__ import annotations

import os
import tempfile
import weakref
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gridtide.llm.batches import offsets, slices_by_weight

MAX_STEPS = 200
TOLERANCE = 1e-4
FEATURES_PER_BATCH = 2**16


class DiskBackedArray:
    """An int32 array stored in an anonymous temporary file and read one slice at a time."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()
        weakref.finalize(self, self._file.close)

    def extend(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.seek(0, os.SEEK_END)
        self._file.write(values.astype(np.int32).tobytes())

    def __getitem__(self, index: slice) -> np.ndarray:
        itemsize = np.dtype(np.int32).itemsize
        self._file.seek(itemsize * index.start)
        return np.frombuffer(
            self._file.read(itemsize * (index.stop - index.start)), np.int32
        )


@dataclass(frozen=True)
class FeatureSets:
    """A sparse binary matrix stored as concatenated feature indices and a count per text."""

    features: np.ndarray | DiskBackedArray
    sizes: np.ndarray
    n_features: int

    def sum_by_text(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each text's features."""
        sums = np.zeros(len(self.sizes))
        for rows, features in self._parts():
            non_empty = self.sizes[rows] > 0
            starts = offsets(self.sizes[rows])[:-1]
            sums[rows][non_empty] = np.add.reduceat(
                weights.take(features), starts[non_empty]
            )
        return sums

    def sum_by_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the texts that contain each feature."""
        sums = np.zeros(self.n_features)
        for rows, features in self._parts():
            np.add.at(
                sums, features, values[rows].astype(float).repeat(self.sizes[rows])
            )
        return sums

    def merged(self, row_mask: np.ndarray) -> tuple[FeatureSets, np.ndarray]:
        """Select the texts in ``row_mask`` and merge the features that always co-occur in them.

        Return the reduced feature sets and each original feature's group id. The output is written
        to disk in batches, so its features are never all in memory at once.
        """
        projection = np.zeros(len(self.sizes))
        projection[row_mask] = np.random.default_rng(0).random(row_mask.sum())
        signatures = self.sum_by_feature(projection)
        _, representatives, groups = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        is_representative = representatives[groups] == np.arange(self.n_features)
        sizes = self.sum_by_text(is_representative.astype(float)).astype(int) * row_mask
        features = DiskBackedArray()
        for rows, indices in self._parts():
            selected = indices[
                is_representative[indices] & row_mask[rows].repeat(self.sizes[rows])
            ]
            features.extend(groups[selected])
        return FeatureSets(features, sizes[row_mask], len(representatives)), groups

    def _parts(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, features)`` batches sized to keep temporary arrays small."""
        return (
            (rows, self.features[feature_slice]) for rows, feature_slice in self._runs
        )

    @cached_property
    def _runs(self) -> list[tuple[slice, slice]]:
        bounds = offsets(self.sizes)
        batches = slices_by_weight(self.sizes, FEATURES_PER_BATCH)
        return [
            (batch, slice(bounds[batch.start], bounds[batch.stop])) for batch in batches
        ]


@dataclass(frozen=True)
class ClassifierChain:
    """One coefficient vector per category: features, preceding categories, then the intercept."""

    links: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        features: FeatureSets,
        labels: np.ndarray,
        folds: np.ndarray,
        penalties: np.ndarray,
    ) -> ClassifierChain:
        """Fit the chain to a texts-by-categories matrix of 0, 1, or NaN for missing labels.

        ``penalties`` holds the L2 regularization strength for each category and feature.
        """
        coefs, prev_probs = [], np.empty((len(labels), 0))
        for target, penalty in zip(labels.T, penalties):
            is_labeled = ~np.isnan(target)
            coefs.append(
                _fit_chain_classifier(features, is_labeled, prev_probs, target, penalty)
            )
            if len(coefs) == len(penalties):
                break
            oof_margins = np.empty(len(target))
            for held_out in (folds == fold for fold in np.unique(folds)):
                train_mask = is_labeled & ~held_out
                coef = _fit_chain_classifier(
                    features, train_mask, prev_probs, target, penalty
                )
                oof_margins[held_out] = _margin(coef, features, prev_probs)[held_out]
            prev_probs = np.column_stack([prev_probs, _sigmoid(oof_margins)])
        return cls(tuple(coefs))

    def predict(self, features: FeatureSets) -> np.ndarray:
        """Return the predicted probabilities as a texts-by-categories matrix."""
        probs = np.empty((len(features.sizes), 0))
        for coef in self.links:
            probs = np.column_stack([probs, _sigmoid(_margin(coef, features, probs))])
        return probs


def _margin(
    coef: np.ndarray, features: FeatureSets, prev_probs: np.ndarray
) -> np.ndarray:
    return (
        features.sum_by_text(coef)
        + prev_probs @ coef[features.n_features : -1]
        + coef[-1]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _fit_chain_classifier(
    features: FeatureSets,
    train_mask: np.ndarray,
    prev_probs: np.ndarray,
    target: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit one weight per group of identical features, then split it to minimize the L2 penalty."""
    merged, groups = features.merged(train_mask)
    group_penalty = 1 / np.bincount(groups, 1 / penalty)
    coef = _fit_logistic_regression(
        merged, prev_probs[train_mask], target[train_mask], group_penalty
    )
    weights = coef[groups] * group_penalty[groups] / penalty
    return np.concatenate([weights, coef[merged.n_features :]])


def _fit_logistic_regression(
    features: FeatureSets,
    prev_probs: np.ndarray,
    target: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    l2_penalty = np.concatenate([penalty, np.ones(prev_probs.shape[1] + 1)])

    def transpose_dot(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [features.sum_by_feature(values), values @ prev_probs, [values.sum()]]
        )

    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        margin = _margin(coef, features, prev_probs)
        loss = (
            np.logaddexp(0, margin).sum() - target @ margin + l2_penalty @ coef**2 / 2
        )
        return loss, transpose_dot(_sigmoid(margin) - target) + l2_penalty * coef

    return _minimize(objective, l2_penalty + transpose_dot(np.full(len(target), 0.01)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, given an estimated Hessian diagonal."""
    x = np.zeros(len(hessian_diag))
    history = deque(maxlen=10)
    loss, gradient = objective(x)
    for _ in range(MAX_STEPS):
        step, alphas = -gradient, []
        for x_diff, grad_diff in reversed(history):
            alphas.append(x_diff @ step / (x_diff @ grad_diff))
            step = step - alphas[-1] * grad_diff
        step = step / hessian_diag
        for (x_diff, grad_diff), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - grad_diff @ step / (x_diff @ grad_diff)) * x_diff
        if -(gradient @ step) <= TOLERANCE * max(loss, 1):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        grad_diff = trial[1] - gradient
        history.append((step, grad_diff))
        hessian_diag = (
            hessian_diag * (grad_diff @ (grad_diff / hessian_diag)) / (step @ grad_diff)
        )
        x, (loss, gradient) = x + step, trial
    return x
