"""Network architectures: tensor shapes, initialization and the forward pass.

A layer ``L`` has the tensors ``L/w`` and ``L/b``. The kind and the tensor shapes fully determine
the architecture of a trained network.

- ``lr``: the layer ``wide``.
- ``dnn``: ``layer0``, ``layer1``, ... each with ReLU, then ``out``.
- ``perceptron``: the same with tanh, which suits layers too narrow to tolerate dead ReLU units.
- ``wide_and_deep``: the sum of ``lr`` and ``dnn`` on the same input.
- ``cnn``: ``conv0`` with ReLU on a square image, then ``out``.
- ``pooled_cnn``: ``conv0`` to ``conv2``, each with ReLU and 4x4 pooling, then ``out``.
- ``lstm``: the cell ``fw``, then ``out``.
- ``bidirectional_lstm``: ``fw`` and ``bw`` concatenated at the last time step, then ``out``.
- ``gru``: ``gates`` and ``cand``, then ``out``.

If ``input/mean`` and ``input/deviation`` are present, the network standardizes its input. The
corresponding ``label`` tensors indicate that it was trained on a standardized regression target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise, takewhile

import numpy as np

from emberfit.hashing import hashed_normals
from emberfit.models import layers
from emberfit.models.inputs import Inputs, row_slices
from emberfit.models.layers import KERNEL, POOL, Layer, ForwardPass, Tensors
from emberfit.specs import require_one_of

FULLY_CONNECTED = ("lr", "dnn", "perceptron", "wide_and_deep")
CONVOLUTIONAL = ("cnn", "pooled_cnn")
RECURRENT = ("lstm", "bidirectional_lstm", "gru")
KINDS = FULLY_CONNECTED + CONVOLUTIONAL + RECURRENT
INITIALIZERS = ("fan_in", "normal", "truncated_normal", "zeros")
POOLED_LAYERS = 3

# The matrices that have one row per input feature.
INPUT_MATRICES = ("wide/w", "layer0/w")

_WIDE_KINDS = ("lr", "wide_and_deep")
_INITIAL_BIAS = 0.05
# An embedding layer's fan-in is the few active ids per example, not the size of the id space.
_EMBEDDING_INIT_STDDEV = 0.05


@dataclass(frozen=True)
class Network:
    """The architecture and initialization settings of an untrained network.

    Attributes:
        kind: One of ``KINDS``.
        hidden: The widths of the fully connected hidden layers.
        filters: The number of filters in each convolution.
        units: The recurrent state size, split evenly across directions.
        steps: The number of time steps a recurrent network splits each row into.
        keep_probability: Values below 1 enable dropout on the input of ``out``.
        batch_norm_epsilon: If set, enables batch normalization with this epsilon on every fully
            connected layer except those that take sparse ids.
        start: The weight initializer: ``fan_in`` scaling, standard ``normal``,
            ``truncated_normal`` or ``zeros``.
    """

    kind: str = "dnn"
    hidden: tuple[int, ...] = (128, 32, 8)
    filters: int = 8
    units: int = 128
    steps: int = 3
    keep_probability: float = 1.0
    batch_norm_epsilon: float | None = None
    start: str = "fan_in"

    def __post_init__(self) -> None:
        require_one_of("model", self.kind, KINDS)
        require_one_of("start", self.start, INITIALIZERS)
        if not 0 < self.keep_probability <= 1:
            raise ValueError("the keep probability must lie above 0 and at most at 1")
        if not self.hidden:
            raise ValueError("a network without hidden layers is of kind 'lr'")

    @classmethod
    def like(cls, kind: str, tensors: Tensors) -> Network:
        """Infer a trained fully connected network's architecture. New ids are zero-initialized."""
        require_one_of("model", kind, FULLY_CONNECTED)
        hidden = tuple(
            len(tensors[f"{name}/b"]) for name in _list_layer_names("layer", tensors)
        )
        return cls(kind, hidden or cls.hidden, start="zeros")

    def new_tensors(
        self, n_inputs: int, n_outputs: int, seed: int, sparse: bool = False
    ) -> Tensors:
        """Initialize the tensors for the given numbers of input features and outputs.

        Embedding rows for sparse ids are zero, and so contribute nothing, until training first
        encounters each id and initializes its row with :meth:`id_rows`.
        """
        rng = np.random.default_rng(seed)
        tensors = {}
        for name, shape in self._shapes(n_inputs, n_outputs).items():
            units = shape[-1]
            is_embedding = sparse and f"{name}/w" in INPUT_MATRICES
            weights, bias = self._new_layer(
                name, (0, units) if is_embedding else shape, rng
            )
            tensors |= {
                f"{name}/w": np.zeros(shape) if is_embedding else weights,
                f"{name}/b": bias,
            }
            is_fully_connected = name.startswith(("wide", "layer", "out"))
            if self.batch_norm_epsilon and is_fully_connected and not is_embedding:
                initial_values = {"scale": 1, "shift": 0, "mean": 0, "variance": 1}
                for param, value in (
                    initial_values | {"epsilon": self.batch_norm_epsilon}
                ).items():
                    tensors[f"{name}/{param}"] = np.full(units, float(value))
        return tensors

    def id_rows(
        self, matrix_name: str, ids: np.ndarray, units: int, seed: int
    ) -> np.ndarray:
        """Return initial embedding rows for ``ids``. Each row is independent of the other ids."""
        if self.start == "zeros":
            return np.zeros((len(ids), units))
        limit = 2 if self.start == "truncated_normal" else np.inf
        values = hashed_normals(
            ids, units, [seed, INPUT_MATRICES.index(matrix_name)], limit
        )
        return values * _EMBEDDING_INIT_STDDEV if self.start == "fan_in" else values

    def _new_layer(self, name: str, shape: tuple[int, ...], rng: np.random.Generator):
        units = shape[-1]
        if self.start == "zeros":
            return np.zeros(shape), np.zeros(units)
        if self.start == "fan_in":
            uses_relu = name.startswith(("layer", "conv")) and self.kind != "perceptron"
            variance = (2 if uses_relu else 1) / max(math.prod(shape[:-1]), 1)
            bias = np.full(units, _INITIAL_BIAS if uses_relu else 0.0)
            return rng.normal(0, math.sqrt(variance), shape), bias
        values = rng.standard_normal(math.prod(shape) + units)
        while (
            self.start == "truncated_normal"
            and (out_of_range := np.abs(values) > 2).any()
        ):
            values[out_of_range] = rng.standard_normal(out_of_range.sum())
        return values[units:].reshape(shape), values[:units]

    def _shapes(self, n_inputs: int, n_outputs: int) -> dict[str, tuple[int, ...]]:
        wide_shapes = (
            {"wide": (n_inputs, n_outputs)} if self.kind in _WIDE_KINDS else {}
        )
        if self.kind == "lr":
            return wide_shapes
        if self.kind in CONVOLUTIONAL:
            hidden_shapes, width = self._convolution_shapes(n_inputs)
        elif self.kind in RECURRENT:
            hidden_shapes, width = self._recurrent_shapes(n_inputs)
        else:
            pairs = pairwise((n_inputs, *self.hidden))
            hidden_shapes = {f"layer{i}": pair for i, pair in enumerate(pairs)}
            width = self.hidden[-1]
        return wide_shapes | hidden_shapes | {"out": (width, n_outputs)}

    def _convolution_shapes(self, n_inputs: int) -> tuple[dict, int]:
        depth, downsample_factor = (
            (1, 1) if self.kind == "cnn" else (POOLED_LAYERS, POOL**POOLED_LAYERS)
        )
        image_size = math.isqrt(n_inputs)
        if image_size * image_size != n_inputs or image_size % downsample_factor:
            raise ValueError(
                f"{n_inputs} features are no square with a side divisible by {downsample_factor}"
            )
        channels = pairwise([1] + [self.filters] * depth)
        shapes = {
            f"conv{i}": (KERNEL, KERNEL, *pair) for i, pair in enumerate(channels)
        }
        return shapes, (image_size // downsample_factor) ** 2 * self.filters

    def _recurrent_shapes(self, n_inputs: int) -> tuple[dict, int]:
        if n_inputs % self.steps:
            raise ValueError(
                f"{n_inputs} features cannot be cut into {self.steps} steps"
            )
        directions = ("fw", "bw") if self.kind == "bidirectional_lstm" else ("fw",)
        units = self.units // len(directions)
        height = n_inputs // self.steps + units
        if self.kind == "gru":
            return {"gates": (height, 2 * units), "cand": (height, units)}, units
        return {name: (height, 4 * units) for name in directions}, units * len(
            directions
        )


def forward(kind: str, run: ForwardPass, x: Inputs):
    """Run the forward pass on a batch and return the outputs and the backward function."""
    tensors = run.tensors
    if "input/mean" in tensors:
        x = (x - tensors["input/mean"]) / tensors["input/deviation"]
    if kind in CONVOLUTIONAL:
        image_size = math.isqrt(x.shape[1])
        x = x.reshape(len(x), image_size, image_size, 1)
    branches = []
    if kind in _WIDE_KINDS:
        branches.append(_build_dense_block("wide", tensors, first=True))
    if kind != "lr":
        branches.append(
            [
                *_build_hidden_layers(kind, tensors),
                layers.dropout,
                *_build_dense_block("out", tensors),
            ]
        )
    return layers.sum_branches(
        [partial(layers.chain, branch) for branch in branches], run, x
    )


def predict(kind: str, tensors: Tensors, x: Inputs) -> np.ndarray:
    """Return logits for any number of rows, or regression predictions in the label's units."""
    output_chunks = [
        forward(kind, ForwardPass(tensors), x[rows])[0] for rows in row_slices(x)
    ]
    outputs = (
        np.vstack(output_chunks)
        if output_chunks
        else np.zeros((0, output_width(tensors)))
    )
    if "label/mean" in tensors:
        return outputs * tensors["label/deviation"] + tensors["label/mean"]
    return outputs


def input_width(tensors: Tensors) -> int | None:
    """Return the input feature count of a fully connected network, or ``None`` for other kinds."""
    return next(
        (len(tensors[name]) for name in INPUT_MATRICES if name in tensors), None
    )


def output_width(tensors: Tensors) -> int:
    """Return the number of logits."""
    return len(tensors["out/b" if "out/b" in tensors else "wide/b"])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the natural logarithm of each row's class probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _build_hidden_layers(kind: str, tensors: Tensors) -> list[Layer]:
    if kind == "gru":
        return [layers.gru]
    if kind in RECURRENT:
        # At the last time step, the reverse-direction cell has processed only that step.
        cells = [
            partial(layers.lstm, "fw"),
            partial(layers.lstm, "bw", last_step_only=True),
        ]
        return [
            partial(
                layers.side_by_side,
                cells if kind == "bidirectional_lstm" else cells[:1],
            )
        ]
    hidden_layers = []
    if kind in CONVOLUTIONAL:
        # Max pooling commutes with ReLU, so pool first to apply ReLU to fewer elements.
        post_conv_layers = (
            [layers.max_pool, layers.relu] if kind == "pooled_cnn" else [layers.relu]
        )
        for name in _list_layer_names("conv", tensors):
            hidden_layers += [
                partial(layers.convolution, name, first=not hidden_layers),
                *post_conv_layers,
            ]
        return [*hidden_layers, partial(layers.reshaped, (-1,))]
    activation = layers.tanh if kind == "perceptron" else layers.relu
    for name in _list_layer_names("layer", tensors):
        hidden_layers += [
            *_build_dense_block(name, tensors, first=not hidden_layers),
            activation,
        ]
    return hidden_layers


def _build_dense_block(name: str, tensors: Tensors, first: bool = False) -> list[Layer]:
    norm_layers = (
        [partial(layers.batch_norm, name)] if f"{name}/scale" in tensors else []
    )
    return [partial(layers.affine, name, first=first), *norm_layers]


def _list_layer_names(prefix: str, tensors: Tensors) -> list[str]:
    names = (f"{prefix}{i}" for i in count())
    return list(takewhile(lambda name: f"{name}/b" in tensors, names))
