"""Test network gradients against finite differences."""

import numpy as np
import pyarrow as pa
import pytest

from emberfit.models.inputs import to_inputs
from emberfit.models.network import Network, predict
from emberfit.specs import DenseSpec, SparseSpec
from emberfit.training.descent import compute_shard_gradient
from emberfit.training.optimizers import Optimizer
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.shards import Shard

SMALL_NETWORK_PARAMS = {"hidden": (5, 4), "units": 4, "filters": 2}
THREE_CLASS_SPEC = DenseSpec(9, 3)
RECIPES = [
    *(
        Recipe(kind, THREE_CLASS_SPEC, Network(kind, **SMALL_NETWORK_PARAMS))
        for kind in (
            "lr",
            "dnn",
            "wide_and_deep",
            "cnn",
            "lstm",
            "bidirectional_lstm",
            "gru",
        )
    ),
    Recipe("pooled", DenseSpec(64 * 64), Network("pooled_cnn", **SMALL_NETWORK_PARAMS)),
    Recipe(
        "penalised",
        THREE_CLASS_SPEC,
        Network("perceptron", **SMALL_NETWORK_PARAMS),
        l2=0.1,
    ),
    Recipe(
        "dropout",
        THREE_CLASS_SPEC,
        Network(keep_probability=0.5, **SMALL_NETWORK_PARAMS),
    ),
    Recipe(
        "batch norm",
        THREE_CLASS_SPEC,
        Network("wide_and_deep", batch_norm_epsilon=1e-3, **SMALL_NETWORK_PARAMS),
    ),
    Recipe(
        "soft labels",
        THREE_CLASS_SPEC,
        Network(**SMALL_NETWORK_PARAMS),
        loss="cross_entropy",
    ),
    Recipe(
        "squared classes",
        THREE_CLASS_SPEC,
        Network(**SMALL_NETWORK_PARAMS),
        loss="mean_square",
    ),
    Recipe("regression", DenseSpec(9, None), Network(**SMALL_NETWORK_PARAMS)),
    Recipe("sparse", SparseSpec(9), Network("wide_and_deep", **SMALL_NETWORK_PARAMS)),
    Recipe(
        "very sparse", SparseSpec(500), Network("wide_and_deep", **SMALL_NETWORK_PARAMS)
    ),
]
FEATURE_IDS = [[0, 8, 0], [], [3], [1, 2, 3, 4, 5, 6, 7, 8], None, [5, 2]]
FEATURE_VALUES = [[1, 2, 0.5], [], [-1], [1, 2, 3, 4, 3, 2, 1, 0.5], None, [2, 0.25]]


@pytest.mark.parametrize("recipe", RECIPES, ids=lambda recipe: recipe.name)
def test_gradients_match_finite_differences(recipe):
    rng, spec = np.random.default_rng(1), recipe.spec
    x = rng.normal(size=(6, spec.width))
    if isinstance(spec, SparseSpec):
        x = to_inputs([pa.array(FEATURE_IDS), pa.array(FEATURE_VALUES)], spec.width)
    y = rng.integers(0, spec.classes, 6) if spec.classes else rng.normal(size=6)
    shard = Shard(0, x, rng.random((6, 3)) if recipe.loss == "cross_entropy" else y)
    tensors = recipe.network.new_tensors(spec.width, recipe.outputs, seed=3)

    _, gradients = compute_shard_gradient(recipe, tensors, shard, step=0)
    trainable = {
        name for name in tensors if name.endswith(("/w", "/b", "/scale", "/shift"))
    }
    assert set(gradients) == trainable
    for name, gradient in gradients.items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_shard_gradient(
                recipe, tensors | {name: tensors[name] + delta}, shard, step=0
            )[0]
            for delta in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=1e-13
        ), name
        assert gradient.any() or name.endswith("/b")


def test_sparse_and_dense_inputs_give_same_predictions():
    tensors = Network("wide_and_deep").new_tensors(9, 2, seed=0)
    dense = np.zeros((len(FEATURE_IDS), 9))
    for row, ids, values in zip(dense, FEATURE_IDS, FEATURE_VALUES):
        np.add.at(row, ids or [], values or [])
    sparse = to_inputs([pa.array(FEATURE_IDS), pa.array(FEATURE_VALUES)], 9)
    expected = predict("wide_and_deep", tensors, dense)
    assert predict("wide_and_deep", tensors, sparse) == pytest.approx(expected)


def test_truncated_normal_initializer_stays_within_two_standard_deviations():
    weights = Network(start="truncated_normal").new_tensors(50, 2, seed=0)["layer0/w"]
    assert 1.9 < np.abs(weights).max() <= 2


@pytest.mark.parametrize(
    "build",
    [
        lambda: Network("transformer"),
        lambda: Optimizer("adamw"),
        lambda: Schedule(batch_size=0),
        lambda: Recipe("a", DenseSpec(9), loss="hinge"),
        lambda: Recipe("a", DenseSpec(9, None), loss="cross_entropy"),
        lambda: Recipe("a", SparseSpec(9), Network("lstm")),
        lambda: Network("cnn").new_tensors(10, 2, seed=0),
        lambda: Network("gru").new_tensors(10, 2, seed=0),
    ],
)
def test_invalid_config_is_rejected(build):
    with pytest.raises(ValueError):
        build()
