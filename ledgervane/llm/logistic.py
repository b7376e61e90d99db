"""L2-regularized logistic regression, fitted with L-BFGS on a sparse training set of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_INTERCEPT_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    scales: np.ndarray,
    dense: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the sparse and dense feature weights. The last column of `dense` is the intercept.

    Sparse features are in coordinate (COO) format: example `row_ids[i]` has feature `feature_ids[i]` with value
    `values[i] * scales[feature_ids[i]]`.
    """
    n_sparse = len(scales)
    penalties = np.append(
        np.full(n_sparse + dense.shape[1] - 1, l2_penalty), _INTERCEPT_PENALTY
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(
                row_ids,
                (weights[:n_sparse] * scales)[feature_ids] * values,
                len(labels),
            )
            + dense @ weights[n_sparse:]
        )
        residuals = sigmoid(logits) - labels
        loss = (
            np.logaddexp(0, logits).sum() - logits @ labels + penalties @ weights**2 / 2
        )
        sparse_gradient = (
            np.bincount(feature_ids, residuals[row_ids] * values, n_sparse) * scales
        )
        return loss, np.append(sparse_gradient, residuals @ dense) + penalties * weights

    weights = _minimize_lbfgs(objective, np.zeros(len(penalties)))
    return weights[:n_sparse], weights[n_sparse:]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(weights)
    for _ in range(300):
        step = -_lbfgs_direction(gradient, history)
        if -step @ gradient < 1e-7 * (1 + loss):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over `history`."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
