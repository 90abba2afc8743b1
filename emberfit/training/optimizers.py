"""Optimizer update rules. All are element-wise, so they apply to any slice of any tensor."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberfit.specs import require_one_of


def _sgd(rate, turn, gradient, weights):
    return (weights - rate * gradient,)


def _momentum(rate, turn, gradient, weights, velocity):
    velocity = 0.9 * velocity + gradient
    return weights - rate * velocity, velocity


def _adagrad(rate, turn, gradient, weights, squares):
    squares = squares + gradient**2
    return weights - rate * gradient / np.sqrt(squares), squares


def _rmsprop(rate, turn, gradient, weights, squares):
    squares = 0.9 * squares + 0.1 * gradient**2
    return weights - rate * gradient / np.sqrt(squares + 1e-10), squares


def _adadelta(rate, turn, gradient, weights, squares, moves):
    squares = 0.95 * squares + 0.05 * gradient**2
    delta = gradient * np.sqrt(moves + 1e-8) / np.sqrt(squares + 1e-8)
    return weights - rate * delta, squares, 0.95 * moves + 0.05 * delta**2


def _adam(rate, turn, gradient, weights, mean, squares):
    mean = 0.9 * mean + 0.1 * gradient
    squares = 0.999 * squares + 0.001 * gradient**2
    corrected_rate = rate * (1 - 0.999**turn) ** 0.5 / (1 - 0.9**turn)
    return weights - corrected_rate * mean / (np.sqrt(squares) + 1e-8), mean, squares


def _ftrl(rate, turn, gradient, weights, squares, linear):
    new_squares = squares + gradient**2
    linear = (
        linear + gradient - weights * (np.sqrt(new_squares) - np.sqrt(squares)) / rate
    )
    return -rate * linear / np.sqrt(new_squares), new_squares, linear


# Maps each optimizer to its update rule and the initial values of its per-weight slots.
_UPDATE_RULES = {
    "sgd": (_sgd, ()),
    "momentum": (_momentum, (0.0,)),
    "adagrad": (_adagrad, (0.1,)),
    "rmsprop": (_rmsprop, (1.0,)),
    "adadelta": (_adadelta, (0.0, 0.0)),
    "adam": (_adam, (0.0, 0.0)),
    "ftrl": (_ftrl, (0.1, 0.0)),
}
OPTIMIZERS = tuple(_UPDATE_RULES)


@dataclass(frozen=True)
class Optimizer:
    """An update rule whose learning rate is multiplied by ``decay`` every ``period`` updates.

    Operates on *stacks*: arrays with the weights at index 0, followed by the optimizer slots.
    """

    name: str = "adagrad"
    rate: float = 0.01
    decay: float = 1.0
    period: int = 100_000

    def __post_init__(self) -> None:
        require_one_of("optimizer", self.name, OPTIMIZERS)

    def new_stack(self, weights: np.ndarray) -> np.ndarray:
        """Stack ``weights`` with freshly initialised optimizer slots."""
        _, initial_values = _UPDATE_RULES[self.name]
        return np.stack(
            [weights, *(np.full(weights.shape, value) for value in initial_values)]
        )

    def update(
        self, stack: np.ndarray, gradient: np.ndarray, updates_done: int
    ) -> np.ndarray:
        """Apply one gradient update and return the new stack."""
        update_fn, _ = _UPDATE_RULES[self.name]
        rate = self.rate * self.decay ** (updates_done // self.period)
        return np.array(update_fn(rate, updates_done + 1, gradient, *stack))
