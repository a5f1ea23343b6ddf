"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector gives each row a latent score, and ordered thresholds map it to grades:
P(grade > k) = sigmoid(score - threshold[k]).
"""

from typing import NamedTuple

import numpy as np

from lotledger.llm.optimise import minimise

# L2 penalty that keeps thresholds finite when the grades are perfectly separable or a grade has no samples.
THRESHOLD_PENALTY = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score (rows) and threshold k (columns). Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood with a ridge `penalty`. Grades are zero-based."""
    n_features = features.shape[1]
    n_thresholds = int(grades.max(initial=0))
    if n_thresholds == 0:
        return np.zeros(n_features), np.zeros(0)

    def to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        raw_thresholds = params[n_features:]
        cutpoints = np.concatenate(
            [[-np.inf], to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        scores = features.times(weights)
        lower_margin = scores - cutpoints[grades]
        upper_margin = scores - cutpoints[grades + 1]
        # P(grade) = sigmoid(lower_margin) * sigmoid(-upper_margin) * (1 - exp(lower - upper)).
        # This factored form avoids catastrophic cancellation.
        gap_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), 1e-300)[grades]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, upper_margin)
            - np.log(gap_factor)
        ).sum()
        grad_lower = _sigmoid(-lower_margin) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - _sigmoid(upper_margin)
        grad_cutpoints = np.bincount(
            grades, grad_lower, n_thresholds + 2
        ) + np.bincount(grades + 1, grad_upper, n_thresholds + 2)
        grad_raw_thresholds = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
            [[1], _sigmoid(raw_thresholds[1:])]
        )
        gradient = np.concatenate(
            [features.transposed_times(-grad_lower - grad_upper), grad_raw_thresholds]
        )
        grad_ridge = np.concatenate(
            [penalty * weights, THRESHOLD_PENALTY * raw_thresholds]
        )
        return loss + grad_ridge @ params / 2, gradient + grad_ridge

    fitted_params = minimise(
        compute_loss_and_gradient, np.zeros(n_features + n_thresholds)
    )
    return fitted_params[:n_features], to_ordered_thresholds(fitted_params[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
