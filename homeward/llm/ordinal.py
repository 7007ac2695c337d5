"""Cumulative-link ordinal regression on sparse features: P(grade > k) = sigmoid(w . x - threshold k).

All thresholds share the same weights, so the grades lie on a single latent scale.
See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-3
_MIN_THRESHOLD_GAP = 1e-3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with sorted ``grades``, increasing thresholds between adjacent grades, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: SparseRows, labels: np.ndarray, sparsity: float) -> Self:
        """Fit by maximum likelihood with non-negative weights and an L1 penalty of strength ``sparsity``.

        The problem is convex. Thresholds are parameterized as a first value plus positive gaps to keep them ordered.
        """
        grades, ranks, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        num_features = features.shape[1]
        cum_counts = np.cumsum(counts)[:-1]
        initial_params = np.concatenate(
            [
                np.zeros(num_features),
                np.diff(np.log(cum_counts / (len(ranks) - cum_counts)), prepend=0),
            ]
        )
        lower_bounds = np.concatenate(
            [
                np.zeros(num_features),
                np.where(np.arange(len(cum_counts)), _MIN_THRESHOLD_GAP, -np.inf),
            ]
        )
        hessian_diag = np.concatenate(
            [
                1 + np.bincount(features.columns, features.values**2, num_features),
                len(ranks) - cum_counts,
            ]
        )

        def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
            return _loss_and_gradient(
                features,
                ranks,
                params[:num_features],
                np.cumsum(params[num_features:]),
                sparsity,
            )

        fitted_params = _minimize(
            loss_fn,
            np.maximum(initial_params, lower_bounds),
            lower_bounds,
            hessian_diag,
        )
        return cls(
            grades,
            np.cumsum(fitted_params[num_features:]),
            fitted_params[:num_features],
        )

    def probabilities_above(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and every grade k except the highest."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def expected_grades(self, exceedance_probs: np.ndarray) -> np.ndarray:
        return self.grades[0] + (exceedance_probs * np.diff(self.grades)).sum(axis=1)

    def median_grades(self, exceedance_probs: np.ndarray) -> np.ndarray:
        return self.grades[(exceedance_probs > 0.5).sum(axis=1)]


def _loss_and_gradient(
    features: SparseRows,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    sparsity: float,
) -> tuple[float, np.ndarray]:
    """Return the regularized negative log-likelihood and its gradient.

    A grade's probability is sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
    """
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    lower = bounds[ranks]
    upper = bounds[ranks + 1]
    gap_factor = -np.expm1(lower - upper)
    nll = (
        np.logaddexp(0, scores - upper)
        + np.logaddexp(0, lower - scores)
        - np.log(gap_factor)
    ).sum()
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    gap_term = 1 / gap_factor - 1
    weight_grad = (
        features.transposed_times(prob_above - prob_below)
        + sparsity
        + _L2_PENALTY * weights
    )
    lower_terms = np.bincount(ranks, prob_below + gap_term, len(bounds))
    upper_terms = np.bincount(ranks + 1, prob_above + gap_term, len(bounds))
    gap_grad = np.cumsum((lower_terms - upper_terms)[-2:0:-1])[::-1]
    return nll + weights @ (sparsity + _L2_PENALTY / 2 * weights), np.concatenate(
        [weight_grad, gap_grad]
    )


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimize ``loss_fn`` with projected L-BFGS.

    The approximate Hessian diagonal acts as a preconditioner, so rare and frequent features converge at similar rates.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    for _ in range(_MAX_ITERATIONS):
        free_mask = (params > lower_bounds) | (gradient < 0)
        if np.abs(gradient[free_mask]).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
        free_history = [
            (step * free_mask, grad_diff * free_mask) for step, grad_diff in history
        ]
        direction = _newton_direction(gradient * free_mask, free_history, hessian_diag)
        for step_size in 0.5 ** np.arange(40):
            trial_params = np.maximum(params + step_size * direction, lower_bounds)
            trial_loss, trial_gradient = loss_fn(trial_params)
            if trial_loss < loss:
                history.append((trial_params - params, trial_gradient - gradient))
                params = trial_params
                loss = trial_loss
                gradient = trial_gradient
                break
        else:
            if not history:
                break
            history.clear()
    return params


def _newton_direction(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, ...]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    history = [
        (step, grad_diff) for step, grad_diff in history if step @ grad_diff > 1e-12
    ]
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / hessian_diag
    for step, grad_diff in history[-1:]:
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
