"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one weight vector: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``.
"""

import numpy as np

from clickrank.llm.arrays import offsets_to_parent_indices

STEPS = 600
INITIAL_STEP_SIZE = 0.2

# Adam decay rates for the moving averages of the gradient and the squared gradient.
MOMENTUM, SMOOTHING = 0.8, 0.95

# A small L2 penalty distributes weight across correlated features.
RIDGE = 0.02

MIN_THRESHOLD_GAP = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_cumulative_link(
    features: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and increasing thresholds that maximise the penalised likelihood.

    Row ``i`` occurs ``counts[i]`` times and has the features ``features[offsets[i]:offsets[i+1]]``.
    ``ranks`` encodes the grades as consecutive integers from 0. ``l1_penalties`` keep most weights
    at 0, and weights are non-negative so that benign words never offset a toxic one. The problem is
    convex and is solved by projected Adam, with the thresholds parameterised as the first threshold
    and the gaps after it.
    """
    n_features = len(l1_penalties)
    n_thresholds = int(ranks.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    row_idx = offsets_to_parent_indices(offsets)

    def compute_gradient(weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        margins = np.bincount(row_idx, weights[features], len(ranks))
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        gap_term = (1 / np.expm1(np.diff(thresholds)))[ranks]
        grad_upper = -counts * (sigmoid(margins - thresholds[ranks + 1]) + gap_term)
        grad_lower = counts * (sigmoid(thresholds[ranks] - margins) + gap_term)
        grad_thresholds = np.bincount(ranks + 1, grad_upper) + np.bincount(
            ranks, grad_lower, len(thresholds)
        )
        grad_loglik = np.bincount(
            features, (grad_upper + grad_lower)[row_idx], n_features
        )
        grad_weights = l1_penalties + RIDGE * weights - grad_loglik
        return np.concatenate([grad_weights, np.cumsum(grad_thresholds[-2:0:-1])[::-1]])

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, MIN_THRESHOLD_GAP)]
    )
    params = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step_size in np.linspace(INITIAL_STEP_SIZE, 0, STEPS):
        grad = compute_gradient(params[:n_features], params[n_features:])
        avg_grad = MOMENTUM * avg_grad + (1 - MOMENTUM) * grad
        avg_sq_grad = SMOOTHING * avg_sq_grad + (1 - SMOOTHING) * grad**2
        params = np.maximum(
            params - step_size * avg_grad / (np.sqrt(avg_sq_grad) + 1e-12), lower_bounds
        )
    return params[:n_features], np.cumsum(params[n_features:])
