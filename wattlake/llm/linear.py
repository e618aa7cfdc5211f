"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

Based on McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

TEMPERATURE_GRID = np.geomspace(0.05, 20, 200)


class SparseRows(NamedTuple):
    """Sparse COO matrix with `count` rows. Entries are sorted by row and have unique coordinates."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by dense `weights` of shape (features, classes)."""
        product = np.zeros((self.count, weights.shape[1]))
        for class_index, class_weights in enumerate(weights.T):
            terms = class_weights[self.columns] * self.values
            product[:, class_index] = np.bincount(self.rows, terms, self.count)
        return product

    def in_batches(self, batch_size: int) -> Iterator[Self]:
        """Yield batches of up to `batch_size` rows, downcast to keep the training sample compact."""
        for start in range(0, self.count, batch_size):
            batch_slice = slice(
                *np.searchsorted(self.rows, [start, start + batch_size])
            )
            yield type(self)(
                (self.rows[batch_slice] - start).astype(np.uint16),
                self.columns[batch_slice].astype(np.int32),
                self.values[batch_slice].astype(np.float32),
                min(batch_size, self.count - start),
            )


class LinearModel(NamedTuple):
    """Linear classifier with `weights` of shape (features, classes) and a per-class `bias`."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights) + self.bias


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with elastic net: `l1` zeroes small weights and `l2` shrinks them all."""

    learning_rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int
    batch_rows: int = 16

    def fit(
        self, features: Sequence[SparseRows], targets: np.ndarray, width: int
    ) -> LinearModel:
        """Fit a model to batches of `features` and the per-row class probabilities in `targets`."""
        # The last row of each accumulator is for the bias term.
        linear_acc, squared_grad_acc = np.zeros((2, width + 1, targets.shape[1]))
        for _ in range(self.epochs):
            start = 0
            for batch in features:
                active_cols, local_cols = np.unique(batch.columns, return_inverse=True)
                active_cols = np.append(active_cols, width)
                dense_batch = np.zeros((batch.count, len(active_cols)))
                dense_batch[batch.rows, local_cols], dense_batch[:, -1] = (
                    batch.values,
                    1.0,
                )

                prev_squared_sum = squared_grad_acc[active_cols]
                weights = self._weights(linear_acc[active_cols], prev_squared_sum)
                errors = (
                    softmax(dense_batch @ weights)
                    - targets[start : start + batch.count]
                )
                gradient = dense_batch.T @ errors
                squared_grad_acc[active_cols] = new_squared_sum = (
                    prev_squared_sum + gradient**2
                )
                sigma = (
                    np.sqrt(new_squared_sum) - np.sqrt(prev_squared_sum)
                ) / self.learning_rate
                linear_acc[active_cols] += gradient - sigma * weights
                start += batch.count
        weights = self._weights(linear_acc, squared_grad_acc)
        return LinearModel(np.asfortranarray(weights[:-1], np.float32), weights[-1])

    def _weights(
        self, linear_acc: np.ndarray, squared_grad_acc: np.ndarray
    ) -> np.ndarray:
        quadratic_term = (
            self.smoothing + np.sqrt(squared_grad_acc)
        ) / self.learning_rate + self.l2
        return (np.clip(linear_acc, -self.l1, self.l1) - linear_acc) / quadratic_term


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Applies label smoothing with one pseudo-observation, so that a perfectly classified sample
    does not make the model overconfident.
    """
    num_rows, num_classes = targets.shape
    if not num_rows:
        return 1.0
    smoothed_targets = (targets * num_rows + 1 / num_classes) / (num_rows + 1)
    return float(
        min(
            TEMPERATURE_GRID,
            key=lambda t: -(smoothed_targets * log_softmax(logits / t)).sum(),
        )
    )
