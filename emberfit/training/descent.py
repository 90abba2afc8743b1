"""What one task does with its shard in a step of training."""

from __future__ import annotations

import numpy as np

from emberfit.models.inputs import Inputs, SparseMatrix, row_slices
from emberfit.models.layers import ForwardPass, Tensors
from emberfit.models.network import INPUT_MATRICES, forward, log_softmax
from emberfit.training.recipe import Recipe
from emberfit.training.shards import Shard

# The optimizer's stack for each tensor: its weights, then their slots.
State = dict[str, np.ndarray]


def get_weights(state: State) -> Tensors:
    """The tensors of a state, as views."""
    return {name: stack[0] for name, stack in state.items()}


def encode_targets(recipe: Recipe, y: np.ndarray) -> np.ndarray:
    """Labels with one column per output."""
    if y.ndim == 2:
        return y
    return (
        y[:, None] == np.arange(recipe.outputs) if recipe.spec.classes else y[:, None]
    )


def compute_loss_and_gradient(recipe: Recipe, outputs: np.ndarray, targets: np.ndarray):
    """The loss over some rows, and its gradient by their outputs."""
    if recipe.has_squared_loss:
        errors = outputs - targets
        return (errors**2).sum() / recipe.outputs, 2 * errors / recipe.outputs
    logs = log_softmax(outputs)
    return (
        -(targets * logs).sum(),
        np.exp(logs) * targets.sum(axis=1, keepdims=True) - targets,
    )


def compute_shard_gradient(recipe: Recipe, tensors: Tensors, shard: Shard, step: int):
    """The loss summed over a shard, penalty included, and its gradient by each tensor."""
    run = ForwardPass(
        tensors, _make_rng(recipe, shard, step), recipe.network.keep_probability
    )
    loss = sum(
        _accumulate_gradient(recipe, run, shard.x[rows], shard.y[rows])
        for rows in row_slices(shard.x)
    )
    return loss, dict(run.gradients)


def run_epochs(
    recipe: Recipe, state: State, shard: Shard, step: int, updates_done: int
) -> None:
    """Update ``state`` in place from the shard's shuffled mini-batches.

    A sparse mini-batch touches only the weight rows of the ids in it.
    """
    schedule = recipe.schedule
    rng = _make_rng(recipe, shard, step)
    per_epoch = -(-len(shard.y) // schedule.batch_size)
    orders = (rng.permutation(len(shard.y)) for _ in range(schedule.epochs))
    batches = (rows for order in orders for rows in np.array_split(order, per_epoch))
    for stack in state.values():
        # The slots of idle weights decay toward subnormal numbers, which are very slow to work on.
        stack[np.abs(stack) < 1e-20] = 0
    for done, rows in enumerate(batches, updates_done):
        x, touched = shard.x[rows], dict.fromkeys(state, slice(None))
        if isinstance(x, SparseMatrix):
            ids, x = x.compact()
            touched |= dict.fromkeys(INPUT_MATRICES, ids)
        stacks = {name: stack[:, touched[name]] for name, stack in state.items()}
        run = ForwardPass(get_weights(stacks), rng, recipe.network.keep_probability)
        _accumulate_gradient(recipe, run, x, shard.y[rows])
        for name, gradient in run.gradients.items():
            updated = schedule.optimizer.update(
                stacks[name], gradient / schedule.batch_size, done
            )
            state[name][:, touched[name]] = updated


def _accumulate_gradient(
    recipe: Recipe, run: ForwardPass, x: Inputs, y: np.ndarray
) -> float:
    """Add the gradient of some rows' summed loss to ``run``, and return that loss."""
    targets = encode_targets(recipe, y).astype(recipe.schedule.precision)
    if "label/mean" in run.tensors:
        targets = (targets - run.tensors["label/mean"]) / run.tensors["label/deviation"]
    outputs, back = forward(recipe.network.kind, run, x)
    loss, gradient = compute_loss_and_gradient(recipe, outputs, targets)
    back(gradient)
    for name, weights in run.tensors.items():
        if recipe.l2 and name.endswith("/w"):
            loss += len(y) * recipe.l2 / 2 * (weights**2).sum()
            run.gradients[name] += len(y) * recipe.l2 * weights
    return loss


def _make_rng(recipe: Recipe, shard: Shard, step: int) -> np.random.Generator:
    """The same draws for a retried task or a resumed run, and fresh ones for every step."""
    return np.random.default_rng([recipe.schedule.seed, step, shard.number])
