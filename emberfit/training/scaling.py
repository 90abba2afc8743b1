"""Scaling parameters that a network applies to its inputs and to regression labels."""

from __future__ import annotations

import numpy as np

from emberfit.models.layers import Tensors
from emberfit.models.network import CONVOLUTIONAL
from emberfit.training.recipe import Recipe
from emberfit.training.shards import Shard, Shards


def compute_standard_scaling(recipe: Recipe, shards: Shards) -> Tensors:
    """Compute mean and standard deviation tensors from the training data.

    Returns an empty dict if the recipe is sparse or standardisation is disabled.
    """
    if recipe.is_sparse or not recipe.standardize:
        return {}
    is_image = recipe.network.kind in CONVOLUTIONAL
    is_regression = not recipe.spec.classes

    def summarise(shard: Shard) -> dict:
        # All pixels share one scale so that a convolution filter behaves the same at every position.
        sums = {"input": _power_sums(shard.x.reshape(-1, 1) if is_image else shard.x)}
        return sums | (
            {"label": _power_sums(shard.y[:, None])} if is_regression else {}
        )

    tensors = {}
    for name, (count, total, sum_squares) in shards.total(summarise).items():
        mean = total / count
        variance = sum_squares / count - mean**2
        is_constant = variance <= 1e-12 * mean**2
        tensors[f"{name}/mean"] = mean
        tensors[f"{name}/deviation"] = np.sqrt(np.where(is_constant, 1.0, variance))
    return tensors


def compute_range_scaling(recipe: Recipe) -> Tensors:
    """Compute scaling tensors assuming dense features are uniform over ``feature_range``, if set."""
    if recipe.is_sparse or recipe.feature_range is None:
        return {}
    low, high = np.array(recipe.feature_range, float)[:, None]
    return {
        "input/mean": (low + high) / 2,
        "input/deviation": (high - low) / np.sqrt(12),
    }


def _power_sums(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    counts = np.full(values.shape[1], len(values))
    return np.stack([counts, values.sum(axis=0), (values * values).sum(axis=0)])
