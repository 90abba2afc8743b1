"""The layers of the supported networks, on one batch inside a task.

A layer takes a :class:`Pass` and its input. It returns its output and a function that carries the
loss's gradient from that output back to the input, noting the gradients of its tensors on the way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL = 3
POOL = 4
FORGET_BIAS = 1.0
_MOVING_AVERAGE_RATE = 0.1

Tensors = dict[str, np.ndarray]


@dataclass
class ForwardPass:
    """One run through a network. It is a training run if it has a random generator."""

    tensors: Tensors
    rng: np.random.Generator | None = None
    keep_probability: float = 1.0
    gradients: Tensors = field(default_factory=lambda: defaultdict(float))


Layer = Callable[[ForwardPass, np.ndarray], tuple[np.ndarray, Callable]]


def chain(layers: list[Layer], run: ForwardPass, x):
    """The layers one after another."""
    backs = []
    for layer in layers:
        x, back = layer(run, x)
        backs.append(back)

    def back_through_all(gradient):
        for back in reversed(backs):
            gradient = back(gradient)
        return gradient

    return x, back_through_all


def sum_branches(branches: list[Layer], run: ForwardPass, x):
    """The sum of some branches that each read the network's input."""
    outputs, backs = zip(*(branch(run, x) for branch in branches))
    return sum(outputs), lambda gradient: [back(gradient) for back in backs]


def side_by_side(branches: list[Layer], run: ForwardPass, x):
    """The concatenation of some equally wide branches that each read the network's input."""
    outputs, backs = zip(*(branch(run, x) for branch in branches))

    def back_through_each(gradient):
        for back, part in zip(backs, np.hsplit(gradient, len(backs))):
            back(part)

    return np.hstack(outputs), back_through_each


def affine(name: str, run: ForwardPass, x, *, first: bool = False):
    """``x @ w + b``. The ``first`` layer of a network has no need of its input's gradient."""
    weights = run.tensors[f"{name}/w"]

    def back(gradient):
        run.gradients[f"{name}/w"] += x.T @ gradient
        run.gradients[f"{name}/b"] += gradient.sum(axis=0)
        return None if first else gradient @ weights.T

    return x @ weights + run.tensors[f"{name}/b"], back


def relu(run: ForwardPass, x):
    return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


def tanh(run: ForwardPass, x):
    y = np.tanh(x)
    return y, lambda gradient: gradient * (1 - y * y)


def dropout(run: ForwardPass, x):
    """In training, drop units at random and scale up the others."""
    if run.rng is None or run.keep_probability == 1:
        return x, lambda gradient: gradient
    is_kept = run.rng.random(x.shape) < run.keep_probability
    factors = is_kept.astype(x.dtype) / run.keep_probability
    return x * factors, lambda gradient: gradient * factors


def batch_norm(name: str, run: ForwardPass, x):
    """Standardise by the batch's moments in training, and otherwise by those kept from it."""
    mean = run.tensors[f"{name}/mean"]
    variance = run.tensors[f"{name}/variance"]
    if run.rng is not None:
        batch_mean = x.mean(axis=0)
        batch_variance = x.var(axis=0)
        mean += _MOVING_AVERAGE_RATE * (batch_mean - mean)
        variance += _MOVING_AVERAGE_RATE * (batch_variance - variance)
        mean, variance = batch_mean, batch_variance
    deviation = np.sqrt(variance + run.tensors[f"{name}/epsilon"])
    standard = (x - mean) / deviation
    scale = run.tensors[f"{name}/scale"]

    def back(gradient):
        run.gradients[f"{name}/scale"] += (gradient * standard).sum(axis=0)
        run.gradients[f"{name}/shift"] += gradient.sum(axis=0)
        centred = (
            gradient
            - gradient.mean(axis=0)
            - standard * (gradient * standard).mean(axis=0)
        )
        return centred * scale / deviation

    return standard * scale + run.tensors[f"{name}/shift"], back


def reshaped(shape: tuple[int, ...], run: ForwardPass, x):
    return x.reshape(len(x), *shape), lambda gradient: gradient.reshape(x.shape)


def convolution(name: str, run: ForwardPass, images, *, first: bool = False):
    """A convolution with stride 1 and zero padding, on images of row, column and channel."""
    kernel = run.tensors[f"{name}/w"]
    channels, filters = kernel.shape[2:]
    patches = _extract_patches(images)

    def back(gradient):
        cells = gradient.reshape(-1, filters)
        run.gradients[f"{name}/w"] += (patches.T @ cells).reshape(kernel.shape)
        run.gradients[f"{name}/b"] += cells.sum(axis=0)
        if first:
            return None
        turned = kernel[::-1, ::-1].swapaxes(2, 3).reshape(-1, channels)
        return (_extract_patches(gradient) @ turned).reshape(images.shape)

    cells = patches @ kernel.reshape(-1, filters) + run.tensors[f"{name}/b"]
    return cells.reshape(*images.shape[:3], filters), back


def max_pool(run: ForwardPass, images):
    """The maximum of each block; equal maxima share the gradient."""
    count, height, width, channels = images.shape
    blocks = images.reshape(count, height // POOL, POOL, width // POOL, POOL, channels)
    maxima = blocks.max(axis=2, keepdims=True).max(axis=4, keepdims=True)

    def back(gradient):
        is_largest = blocks == maxima
        ties = is_largest.sum(axis=2, keepdims=True, dtype=images.dtype).sum(
            axis=4, keepdims=True
        )
        return (is_largest * (gradient.reshape(maxima.shape) / ties)).reshape(
            images.shape
        )

    return maxima.squeeze(axis=(2, 4)), back


def lstm(name: str, run: ForwardPass, x, *, last_step_only: bool = False):
    """The last output of an LSTM cell over the steps that make up each row."""
    height, width = run.tensors[f"{name}/w"].shape
    units = width // 4
    steps = np.hsplit(x, x.shape[1] // (height - units))
    output = memory = np.zeros((len(x), units), x.dtype)
    trail = []
    for step in steps[-1:] if last_step_only else steps:
        gates, back_affine = _step_affine(name, run, step, output, first=not trail)
        write, offer, keep, show = np.hsplit(gates, 4)
        write, keep, show = (
            _sigmoid(write),
            _sigmoid(keep + FORGET_BIAS),
            _sigmoid(show),
        )
        offer, before = np.tanh(offer), memory
        memory = before * keep + write * offer
        shown = np.tanh(memory)
        output = shown * show
        trail.append((back_affine, write, offer, keep, show, before, shown))

    def back(to_output):
        to_memory = 0.0
        for back_affine, write, offer, keep, show, before, shown in reversed(trail):
            to_memory = to_memory + to_output * show * (1 - shown * shown)
            to_gates = [
                to_memory * offer * write * (1 - write),
                to_memory * write * (1 - offer * offer),
                to_memory * before * keep * (1 - keep),
                to_output * shown * show * (1 - show),
            ]
            to_output = back_affine(np.hstack(to_gates))
            to_memory = to_memory * keep

    return output, back


def gru(run: ForwardPass, x):
    """The last state of a GRU cell over the steps that make up each row."""
    height, units = run.tensors["cand/w"].shape
    state = np.zeros((len(x), units), x.dtype)
    trail = []
    for step in np.hsplit(x, x.shape[1] // (height - units)):
        gates, back_gates = _step_affine("gates", run, step, state, first=not trail)
        gates = _sigmoid(gates)
        reset, keep = np.hsplit(gates, 2)
        offer, back_offer = _step_affine(
            "cand", run, step, reset * state, first=not trail
        )
        offer = np.tanh(offer)
        trail.append((back_gates, back_offer, gates, offer, state))
        state = keep * state + (1 - keep) * offer

    def back(to_state):
        for back_gates, back_offer, gates, offer, before in reversed(trail):
            reset, keep = np.hsplit(gates, 2)
            to_reset_state = back_offer(to_state * (1 - keep) * (1 - offer * offer))
            to_gates = np.hstack([to_reset_state * before, to_state * (before - offer)])
            through_gates = back_gates(to_gates * gates * (1 - gates))
            to_state = to_state * keep + to_reset_state * reset + through_gates

    return state, back


def _step_affine(name: str, run: ForwardPass, step, state, *, first: bool):
    """:func:`affine` on a step beside a cell's state; the gradient goes back to the state.

    At the ``first`` step the state is all zeros, and its share of the product is skipped.
    """
    inputs, units = step.shape[1], state.shape[1]
    if not first:
        y, back_both = affine(name, run, np.hstack([step, state]))
        return y, lambda gradient: back_both(gradient)[:, inputs:]

    def back(gradient):
        run.gradients[f"{name}/w"] += np.pad(step.T @ gradient, [(0, units), (0, 0)])
        run.gradients[f"{name}/b"] += gradient.sum(axis=0)
        return 0.0

    return step @ run.tensors[f"{name}/w"][:inputs] + run.tensors[f"{name}/b"], back


def _sigmoid(x):
    y = np.tanh(0.5 * x)
    y += 1
    y *= 0.5
    return y


def _extract_patches(images):
    """One row per cell: its neighbourhood by kernel row, kernel column and channel."""
    margin = (KERNEL // 2, KERNEL // 2)
    padded = np.pad(images, [(0, 0), margin, margin, (0, 0)])
    windows = sliding_window_view(padded, (KERNEL, KERNEL), axis=(1, 2))
    return np.moveaxis(windows, 3, -1).reshape(-1, KERNEL * KERNEL * images.shape[3])
