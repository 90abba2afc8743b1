"""Logistic regression on a bounded in-memory sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the summed cross-entropy plus ``penalties * weights**2 / 2``.

    The features are a sparse matrix in coordinate (COO) format, and a target may be any probability.
    ``penalties`` holds one positive L2 penalty per column. With no rows, all weights are zero.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(targets))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], len(penalties))

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - targets) + penalties * weights
        variances = probabilities * (1 - probabilities)
        step = _conjugate_gradient(
            lambda v: rmatvec(variances * matvec(v)) + penalties * v, gradient
        )
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights -= step
        if gradient @ step <= _TOLERANCE * (1 + previous_loss):
            break
    return weights


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a loose tolerance suited to a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(2 * len(rhs)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual / residual_norm_sq)
    return solution
