"""Fit a cumulative-link (proportional odds) model to a bounded sample of sparse features.

All grades share one score ``w . x``, and P(grade > k) = sigmoid(score - thresholds[k]) with
ascending thresholds (McCullagh, "Regression Models for Ordinal Data", 1980). L1 regularisation
selects the few informative features and zeroes the rest, so long texts do not accumulate noise
from rare words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-2
_STEPS_PER_PASS = 60
# Maximum features added to the active set per pass, choosing those that would reduce the loss most.
_NEW_FEATURES_PER_PASS = 200
_STEP_SIZE = 1.0
_MIN_THRESHOLD_GAP = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def take_columns(self, columns: np.ndarray) -> CooMatrix:
        """Return the submatrix containing only the given columns."""
        column_map = np.full(self.shape[1], -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        selected = np.flatnonzero(column_map[self.columns] >= 0)
        coords = self.rows[selected].astype(np.intp), column_map[
            self.columns[selected]
        ].astype(np.intp)
        return CooMatrix(*coords, self.values[selected], (self.shape[0], len(columns)))


def compute_loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower_margin = scores - cutpoints[grades]
    upper_margin = cutpoints[grades + 1] - scores
    # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)). This form avoids
    # catastrophic cancellation.
    gaps = np.diff(cutpoints)[grades]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-gaps))
    )
    prob_below = sigmoid(-lower_margin)
    prob_above = sigmoid(-upper_margin)
    gap_term = -1 - 1 / np.expm1(-gaps)
    cutpoint_grad = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return loss.sum(), prob_above - prob_below, cutpoint_grad[1:-1]


def _enforce_ascending(thresholds: np.ndarray) -> np.ndarray:
    offsets = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - offsets) + offsets


def _run_proximal_gradient(
    features: CooMatrix, grades: np.ndarray, initial_params: np.ndarray, penalty: float
) -> np.ndarray:
    """Run accelerated proximal gradient steps on a vector of weights followed by thresholds."""
    n_features = features.shape[1]
    penalties = np.where(np.arange(len(initial_params)) < n_features, penalty, 0)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        return compute_loss_and_gradients(
            features.times(params[:n_features]), params[n_features:], grades
        )

    # Precondition by per-feature curvature: rare features need much larger steps than common ones.
    abs_residuals = np.abs(evaluate(initial_params)[1]) + 1e-3
    curvature = np.full(len(initial_params), abs_residuals.sum())
    curvature[:n_features] = np.bincount(
        features.columns, features.values**2 * abs_residuals[features.rows], n_features
    )
    current = lookahead = initial_params
    step_size = _STEP_SIZE
    for step in range(_STEPS_PER_PASS):
        loss, score_grad, threshold_grad = evaluate(lookahead)
        gradient = np.concatenate(
            (features.transposed_times(score_grad), threshold_grad)
        )
        while True:
            candidate = lookahead - step_size * gradient / curvature
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * penalties / curvature, 0
            )
            candidate[n_features:] = _enforce_ascending(candidate[n_features:])
            delta = candidate - lookahead
            loss_bound = (
                loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
            )
            if evaluate(candidate)[0] <= loss_bound + 1e-9:
                break
            step_size /= 2
        lookahead = candidate + step / (step + 3) * (candidate - current)
        lookahead[n_features:] = _enforce_ascending(lookahead[n_features:])
        current, step_size = candidate, step_size * 1.1
    return current


def fit_cumulative_link(
    features: CooMatrix,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to minimise the loss plus ``penalty`` times the weights' L1 norm.

    Stops when a pass improves the objective by less than ``tolerance``. The tolerance is relative
    to the objective's value, or absolute once that value is below 1.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    weights = np.zeros(features.shape[1])
    counts = np.bincount(grades, minlength=n_grades) + 0.5
    cumulative_counts = np.cumsum(counts)[:-1]
    thresholds = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
    norms = np.sqrt(np.bincount(features.columns, features.values**2, len(weights)))
    objective = np.inf
    while True:
        loss, score_grad, _ = compute_loss_and_gradients(
            features.times(weights), thresholds, grades
        )
        prev_objective = objective
        objective = loss + penalty * np.abs(weights).sum()
        if not prev_objective - objective >= tolerance * max(objective, 1):
            return weights, thresholds
        kkt_violation = np.abs(features.transposed_times(score_grad)) - penalty
        candidates = np.flatnonzero((kkt_violation > 0) & (weights == 0))
        top_candidates = candidates[
            np.argsort(-kkt_violation[candidates] / norms[candidates])[
                :_NEW_FEATURES_PER_PASS
            ]
        ]
        active_set = np.union1d(np.flatnonzero(weights), top_candidates)
        initial_params = np.concatenate((weights[active_set], thresholds))
        fitted_params = _run_proximal_gradient(
            features.take_columns(active_set), grades, initial_params, penalty
        )
        weights[active_set], thresholds = (
            fitted_params[: len(active_set)],
            fitted_params[len(active_set) :],
        )
