"""A second-order factorisation machine for binary classification on sparse features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from brackish.llm.ragged import RaggedArray

_BATCH_SIZE = 64
_EPOCHS = 3
_MIN_STEPS = 200
_WEIGHT_STEP, _FACTOR_STEP = 0.1, 0.02
_DECAY = 1e-3


class SparseRows(NamedTuple):
    """Feature indices (`features`), unique within each row, and their corresponding `values`."""

    features: RaggedArray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        values = RaggedArray(self.values, self.features.offsets).take(indices).values
        return SparseRows(self.features.take(indices), values)


@dataclass
class FactorizationMachine:
    """A model with a linear weight and a column of latent `factors` for each feature.

    The interaction weight of two features is the dot product of their factors.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, seed: int
    ) -> FactorizationMachine:
        """Minimise log loss with AdaGrad. With no training rows, the model always predicts 1."""
        model = cls(
            math.inf, np.zeros(n_features, "f4"), np.zeros((rank, n_features), "f4")
        )
        if not len(labels):
            return model

        # Features unseen in training keep zero factors, so they add no noise to predictions.
        rng = np.random.default_rng(seed)
        seen_features = np.unique(rows.features.values)
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (rank, len(seen_features))
        )
        model.bias = math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
        squared_grad_sums = np.full((rank + 1, n_features), 1e-4, "f4")
        for _ in range(max(_EPOCHS * len(labels) // _BATCH_SIZE, _MIN_STEPS)):
            batch = rng.integers(len(labels), size=min(_BATCH_SIZE, len(labels)))
            active_features, gradients = model.gradients(
                rows.take(batch), labels[batch]
            )
            gradients += _DECAY * np.vstack(
                [model.weights[active_features], model.factors[:, active_features]]
            )
            squared_grad_sums[:, active_features] += gradients**2
            updates = gradients / np.sqrt(squared_grad_sums[:, active_features])
            model.weights[active_features] -= _WEIGHT_STEP * updates[0]
            model.factors[:, active_features] -= _FACTOR_STEP * updates[1:]
        return model

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and each factor's weighted sum over the row's features.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2, so
        runtime is linear in the number of features.
        """
        features = rows.features.values.astype(np.intp)
        values = rows.values
        feature_terms = self.weights[features] * values
        factor_sums = []
        for factor in self.factors:
            terms = factor[features] * values
            factor_sums.append(rows.features.sums(terms))
            feature_terms -= terms * terms / 2
        factor_sums = np.array(factor_sums)
        return (
            self.bias
            + rows.features.sums(feature_terms)
            + (factor_sums * factor_sums).sum(axis=0) / 2,
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean loss gradients for their weights and factors."""
        logits, factor_sums = self.log_odds(rows)
        row_indices = rows.features.owners()
        active_features, inverse = np.unique(rows.features.values, return_inverse=True)
        errors = ((_sigmoid(logits) - labels) / len(labels))[row_indices] * rows.values
        factor_grads = np.array(
            [np.bincount(inverse, errors * total[row_indices]) for total in factor_sums]
        )
        factor_grads -= self.factors[:, active_features] * np.bincount(
            inverse, errors * rows.values
        )
        return active_features, np.vstack([np.bincount(inverse, errors), factor_grads])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
