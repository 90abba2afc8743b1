"""Full-batch solvers for small networks, using the exact gradient over all training rows."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from emberfit.models.layers import Tensors
from emberfit.models.model import Model
from emberfit.training.descent import compute_shard_gradient, get_weights
from emberfit.training.optimizers import Optimizer
from emberfit.training.recipe import Recipe
from emberfit.training.scaling import compute_standard_scaling
from emberfit.training.shards import Shard, Shards

log = logging.getLogger(__name__)

_LOSS = "loss"
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def compare_optimizers(
    recipe: Recipe, optimizers: Mapping[str, Optimizer], train_df: DataFrame
) -> dict[str, tuple[Model, float]]:
    """Train with each optimizer for the scheduled steps, and return each model and training loss.

    All variants start from the same initial weights and share each pass over the data.
    """
    with Shards(train_df, recipe.spec) as shards:
        initial_tensors = _initialize_tensors(recipe, shards)
        states = {
            variant: {
                name: optimizer.new_stack(values)
                for name, values in initial_tensors.items()
            }
            for variant, optimizer in optimizers.items()
        }
        weights = dict.fromkeys(optimizers, initial_tensors)
        for step in range(recipe.schedule.steps):
            for variant, (_, gradients) in _evaluate(
                recipe, weights, shards, step
            ).items():
                update, state = optimizers[variant].update, states[variant]
                state |= {
                    name: update(state[name], gradients[name], step)
                    for name in gradients
                }
                weights[variant] = get_weights(state)
        final_results = _evaluate(recipe, weights, shards, recipe.schedule.steps)
    return {
        variant: (Model(recipe.name, recipe.network.kind, weights[variant]), loss)
        for variant, (loss, _) in final_results.items()
    }


def fit_lbfgs(recipe: Recipe, train_df: DataFrame, tolerance: float = 1e-3) -> Model:
    """Fit a model using limited-memory BFGS with a backtracking line search (Nocedal 1980).

    Converges once a step reduces the loss by at most ``tolerance`` times the loss. The schedule's
    steps limit the passes over the data, including line search passes, and a warning is logged if
    they run out. MLlib's multilayer perceptron has the same solver, but no regularization.
    """
    with Shards(train_df, recipe.spec) as shards:
        initial_tensors = _initialize_tensors(recipe, shards)
        trainable_names = [
            name for name in initial_tensors if name.endswith(("/w", "/b"))
        ]
        end_offsets = np.cumsum(
            [initial_tensors[name].size for name in trainable_names]
        )

        def unflatten(params: np.ndarray) -> Tensors:
            parts = zip(trainable_names, np.split(params, end_offsets[:-1]))
            return initial_tensors | {
                name: part.reshape(initial_tensors[name].shape) for name, part in parts
            }

        def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
            [(loss, gradients)] = _evaluate(
                recipe, {"": unflatten(params)}, shards, 0
            ).values()
            return loss, np.concatenate(
                [gradients[name].ravel() for name in trainable_names]
            )

        params = np.concatenate(
            [initial_tensors[name].ravel() for name in trainable_names]
        )
        (loss, gradient), history, step_size = (
            evaluate(params),
            deque(maxlen=_LBFGS_HISTORY_SIZE),
            1.0,
        )
        for _ in range(recipe.schedule.steps):
            param_delta = -step_size * _apply_inverse_hessian(gradient, history)
            new_loss, new_gradient = evaluate(params + param_delta)
            if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ param_delta):
                step_size /= 3
                continue
            if param_delta @ (new_gradient - gradient) > 0:
                history.append((param_delta, new_gradient - gradient))
            loss_decrease = loss - new_loss
            params, loss, gradient, step_size = (
                params + param_delta,
                new_loss,
                new_gradient,
                1.0,
            )
            if loss_decrease <= tolerance * loss:
                break
        else:
            log.warning(
                "%s has not converged in %d passes", recipe.name, recipe.schedule.steps
            )
    return Model(recipe.name, recipe.network.kind, unflatten(params))


def _initialize_tensors(recipe: Recipe, shards: Shards) -> Tensors:
    shards.require_rows()
    tensors = recipe.new_tensors(recipe.spec.width)
    return tensors | compute_standard_scaling(recipe, shards)


def _evaluate(
    recipe: Recipe, variants: Mapping[str, Tensors], shards: Shards, step: int
) -> dict[str, tuple[float, Tensors]]:
    """Compute the mean loss and its gradients for several sets of weights in one pass."""

    def compute_shard_sums(shard: Shard) -> dict:
        sums = {}
        for variant, tensors in variants.items():
            loss, gradients = compute_shard_gradient(recipe, tensors, shard, step)
            sums |= {
                (variant, name): value
                for name, value in (gradients | {_LOSS: loss}).items()
            }
        return sums

    means = {variant: {} for variant in variants}
    for (variant, name), total in shards.total(compute_shard_sums).items():
        means[variant][name] = total / shards.rows
    return {
        variant: (float(variant_means.pop(_LOSS)), variant_means)
        for variant, variant_means in means.items()
    }


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over past (parameter delta, gradient delta) pairs."""
    direction, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append((param_delta @ direction) / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        direction *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (grad_delta @ direction) / (param_delta @ grad_delta)
        ) * param_delta
    return direction
