"""The cumulative logit model (McCullagh, 1980), fitted to sparse features with an L1 penalty.

A row's score is the dot product of its features and a shared weight vector, and
P(level > k) = sigmoid(score - thresholds[k]), where the thresholds are increasing.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def compute_exceedance_probability(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the probability of a level above the threshold."""
    return np.exp(-np.logaddexp(0, thresholds - scores))


def fit_cumulative_logit(
    features: SparseRows, n_features: int, levels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and thresholds. ``levels`` must cover 0, 1, ... with no gaps."""
    level_counts = np.bincount(levels)
    if len(level_counts) < 2:
        return np.zeros(n_features), np.empty(0)

    # Thresholds after the first are parameterised as log gaps, which keeps them increasing.
    def unpack_thresholds(params):
        return np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def loss_and_gradient(params):
        scores = features.times(params, len(levels))
        bounds = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        lower = bounds[levels]
        upper = bounds[levels + 1]
        gaps = np.diff(bounds)[1:-1]
        # A level's probability is P(above lower) * P(not above upper) * (1 - exp(lower - upper)).
        neg_log_probs = np.logaddexp(0, [lower - scores, scores - upper])
        loss = neg_log_probs.sum() - level_counts[1:-1] @ np.log(-np.expm1(-gaps))
        prob_below, prob_above = -np.expm1(-neg_log_probs)
        weight_grad_terms = features.values * (prob_above - prob_below)[features.rows]
        threshold_grad = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] = gaps * (gap_grad[1:] - level_counts[1:-1] / np.expm1(gaps))
        return loss, np.append(
            np.bincount(features.columns, weight_grad_terms, n_features), gap_grad
        )

    cumulative_counts = np.cumsum(level_counts)[:-1]
    log_odds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    initial_params = np.concatenate(
        [np.zeros(n_features), log_odds[:1], np.log(np.diff(log_odds))]
    )
    squared_norms = np.bincount(features.columns, features.values**2, n_features)
    step_sizes = 1 / np.append(squared_norms + 1, np.full(len(log_odds), len(levels)))
    penalties = np.append(np.full(n_features, l1_penalty), np.zeros(len(log_odds)))
    fitted_params = _minimize_fista(
        loss_and_gradient, initial_params, step_sizes, penalties
    )
    return fitted_params[:n_features], unpack_thresholds(fitted_params)


def _minimize_fista(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    step_sizes: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with backtracking (Beck and Teboulle, 2009).

    Momentum is restarted whenever a step improves the objective by no more than the tolerance.
    The search stops when that happens on a step without momentum.
    """
    objective = np.inf
    lookahead = params
    momentum_steps = 0
    while True:
        loss, gradient = loss_and_gradient(lookahead)
        step_sizes = step_sizes * 1.2
        while True:
            prox_input = lookahead - step_sizes * gradient
            trial = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - step_sizes * penalties, 0
            )
            delta = trial - lookahead
            trial_loss = loss_and_gradient(trial)[0]
            if (
                trial_loss
                <= loss + delta @ (gradient + delta / step_sizes / 2) + _TOLERANCE
            ):
                break
            step_sizes = step_sizes / 2
        trial_objective = trial_loss + penalties @ np.abs(trial)
        if objective - trial_objective > _TOLERANCE * (1 + trial_objective):
            momentum_steps += 1
            lookahead = trial + (trial - params) * (momentum_steps - 1) / (
                momentum_steps + 2
            )
            params, objective = trial, trial_objective
        elif momentum_steps:
            lookahead, momentum_steps = params, 0
        else:
            return params
