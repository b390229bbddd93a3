"""Sparse logistic regression, fitted on a bounded sample and applied in tasks."""

from dataclasses import dataclass

import numpy as np

_GRADIENT_TOLERANCE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A matrix as its entries that are not zero."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * amounts[self.rows], self.shape[1]
        )

    def take(self, chosen: np.ndarray) -> "SparseRows":
        """The rows that a mask chooses."""
        kept = chosen[self.rows]
        numbers = np.cumsum(chosen) - 1
        shape = int(chosen.sum()), self.shape[1]
        return SparseRows(
            numbers[self.rows[kept]], self.columns[kept], self.values[kept], shape
        )

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """This matrix with the columns of a dense one on its right."""
        rows, columns = np.nonzero(dense)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, self.shape[1] + columns]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.bias)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, l1: float, l2: float
) -> LogisticModel:
    """Minimize the summed log loss of features that are not negative, with an elastic net penalty on the weights.

    This is accelerated proximal gradient descent with restarts, run until the gradient vanishes. An upper bound
    on each weight's curvature gives a step that is always safe; longer strides are tried, and kept while the
    loss falls as promised. Half a row of each class without features keeps the bias finite: one class alone is
    predicted everywhere, and no rows give even odds.
    """
    design = features.beside(np.ones((len(labels), 1)))
    signs = 1 - 2.0 * labels
    is_weight = np.arange(design.shape[1]) < features.shape[1]
    curvature = design.transposed_times(
        design.times(np.ones(design.shape[1]))
    ) / 4 + np.where(is_weight, l2, 1 / 4)

    def loss(point: np.ndarray, log_odds: np.ndarray) -> float:
        half_rows = np.logaddexp(point[-1] / 2, -point[-1] / 2)
        return (
            np.logaddexp(0, signs * log_odds).sum()
            + half_rows
            + l2 / 2 * np.square(point[:-1]).sum()
        )

    point, ahead, speed, stride = (
        np.zeros(len(curvature)),
        np.zeros(len(curvature)),
        0,
        1.0,
    )
    while True:
        log_odds = design.times(ahead)
        penalty = np.append(l2 * ahead[:-1], _sigmoid(ahead[-1]) - 0.5)
        slopes = design.transposed_times(_sigmoid(log_odds) - labels) + penalty
        before = loss(ahead, log_odds)
        while True:
            steps = stride / curvature
            moved = ahead - steps * slopes
            moved -= np.clip(moved, -l1 * steps, l1 * steps) * is_weight
            gradient = (ahead - moved) / steps
            promised = before + ((moved - ahead) * (slopes - gradient / 2)).sum()
            if stride <= 1 or loss(moved, design.times(moved)) <= promised:
                break
            stride /= 2
        if not np.abs(gradient).max() > _GRADIENT_TOLERANCE:
            return LogisticModel(moved[:-1], float(moved[-1]))
        speed = 0 if (gradient * (moved - point)).sum() > 0 else speed + 1
        point, ahead, stride = (
            moved,
            moved + speed / (speed + 3) * (moved - point),
            stride * 1.1,
        )
