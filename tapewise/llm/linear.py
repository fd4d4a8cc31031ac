"""Sparse multinomial logistic regression trained with FTRL (follow-the-regularised-leader), and score calibration."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapewise.llm.arrays import (
    from_binary_array,
    lengths_to_parent_indices,
    runs,
    to_binary_array,
)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. The distinct ``features`` of row ``i`` and their ``values`` are at ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(
        cls, row_indices: np.ndarray, features: np.ndarray, num_rows: int, bits: int
    ) -> "SparseRows":
        """Compute sublinear term frequencies, ``1 + log(count)``, per row. Feature ids must fit in ``bits`` bits."""
        dtype = np.uint32 if num_rows << bits < 2**32 else np.uint64
        keys = (
            row_indices.astype(dtype) << bits | features.astype(dtype, copy=False)
        ).ravel()
        keys.sort()
        starts, counts = runs(keys)
        offsets = np.searchsorted(
            keys[starts], np.arange(num_rows + 1, dtype=dtype) << bits
        )
        return cls(
            (keys[starts] & (2**bits - 1)).astype(np.uint32),
            1 + np.log(counts.astype(np.float32)),
            offsets,
        )

    @classmethod
    def from_arrow(
        cls, features: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
    ) -> "SparseRows":
        return cls(
            from_binary_array(features, np.uint32)[0],
            *from_binary_array(values, np.float32)
        )

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        """Serialise the features and values as two binary columns."""
        return to_binary_array(self.features, self.offsets), to_binary_array(
            self.values, self.offsets
        )

    def normalized(self, scales: np.ndarray | None = None) -> "SparseRows":
        """Return L2-normalised rows, after multiplying each feature by its entry in ``scales``, if given."""
        values = self.values if scales is None else self.values * scales[self.features]
        sizes = np.diff(self.offsets)
        norms = np.sqrt(
            np.bincount(lengths_to_parent_indices(sizes), values**2, len(sizes))
        ).astype(np.float32)
        return SparseRows(
            self.features, values / np.maximum(norms, 1e-30).repeat(sizes), self.offsets
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix or vector that has one row per feature."""
        products = np.zeros((len(self.offsets) - 1, *weights.shape[1:]))
        for row, (start, end) in enumerate(pairwise(self.offsets.tolist())):
            products[row] = self.values[start:end] @ weights.take(
                self.features[start:end], axis=0
            )
        return products


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with the elastic-net penalties ``l1`` and ``l2``.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. For each feature and
    class, the state stores the adjusted gradient sum and the sum of squared gradients. A weight is exactly zero
    while the magnitude of its adjusted gradient sum is at most ``l1``.
    """

    alpha: float = 0.5
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.01

    @staticmethod
    def new_state(num_features: int, num_classes: int) -> np.ndarray:
        return np.zeros((num_features, 2, num_classes), np.float32)

    def weights(self, state: np.ndarray) -> np.ndarray:
        sums, squares = state[:, 0], state[:, 1]
        return (sums.clip(-self.l1, self.l1) - sums) / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        rows: SparseRows,
        labels: np.ndarray,
        order: Iterable[int],
    ) -> None:
        """Update ``state`` in place, one example at a time in the given ``order``."""
        for row in order:
            row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            active_state = state.take(features, axis=0)
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[labels[row]] -= 1
            gradients = values[:, None] * errors
            prev_grad_norms = np.sqrt(active_state[:, 1])
            active_state[:, 1] += gradients**2
            active_state[:, 0] += (
                gradients
                - (np.sqrt(active_state[:, 1]) - prev_grad_norms) / self.alpha * weights
            )
            state[features] = active_state


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out ``scores``, or 1 if there are none.

    Label smoothing acts as if one extra example had been misclassified. Without it, perfect predictions would drive
    the temperature to zero and every predicted probability to one.
    """
    if not len(labels) or scores.shape[1] < 2:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.where(
        np.arange(scores.shape[1]) == labels[:, None],
        1 - smoothing,
        smoothing / (scores.shape[1] - 1),
    )
    low, high = 1e-3, 1e3
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(scores / middle) - targets) * scores).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return low


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return one slope per column of held-out ``margins``, then an intercept, mapping them to log odds of label 1.

    Fits Platt scaling with smoothed targets using Newton's method. A small L2 penalty keeps the solution defined for
    constant margins, a single class or empty input.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(labels))])
    penalty, params = np.diag([0.1] * margins.shape[1] + [1e-6]), np.zeros(
        inputs.shape[1]
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = inputs @ coefficients
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + coefficients @ penalty @ coefficients / 2

    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -inputs @ params))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + penalty @ params)
        if np.abs(step).max() < 1e-8:
            break
        params = min((params - step / 4**exponent for exponent in range(4)), key=loss)
    return params
