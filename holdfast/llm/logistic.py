"""Logistic regression on a small feature set, for calibrating raw scores into probabilities."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept, using ``counts`` as per-row frequency weights.

    Uses Newton's method with a ridge ``penalty``. The intercept gets a small penalty, which keeps
    it finite when there is only one class.
    """
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights[:-1], float(weights[-1])
