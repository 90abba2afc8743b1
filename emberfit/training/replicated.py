"""Data-parallel training for models small enough to replicate to every task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from emberfit.models.layers import Tensors
from emberfit.models.network import INPUT_MATRICES
from emberfit.operators.scoring import MAX_BROADCAST_WEIGHTS
from emberfit.operators.totals import FAN_IN
from emberfit.training.descent import (
    State,
    run_epochs,
    compute_shard_gradient,
    get_weights,
)
from emberfit.training.recipe import Recipe
from emberfit.training.shards import Shard, Shards
from emberfit.training.validation import tally

# Maximum number of values a single reducer receives when shard results are aggregated.
_MAX_GATHERED_VALUES = 1 << 25
_SHARD_COUNTS_KEY = "holders"


class ReplicatedWeights:
    """Training state that is broadcast on each pass and updated from the summed shard results."""

    def __init__(self, recipe: Recipe, state: State) -> None:
        size = sum(stack.size for stack in state.values())
        if size > MAX_BROADCAST_WEIGHTS:
            raise ValueError(
                f"{size} weights and slots are too many to copy to every task"
            )
        self._recipe, self._state = recipe, state
        self._fan_in = min(max(_MAX_GATHERED_VALUES // size, 2), FAN_IN)

    def deal(self, examples: DataFrame, key: Sequence[str], shuffle: bool) -> Shards:
        """Pack the examples into shards, hash-partitioning by ``key`` if ``shuffle`` is set."""
        spec = self._recipe.spec
        shard_rows = self._recipe.schedule.shard_rows
        return Shards(examples, spec, key if shuffle else None, shard_rows=shard_rows)

    def meet(self, shards: Shards) -> None:
        """Prepare for training by initialising weights for any new sparse ids in ``shards``."""
        recipe = self._recipe
        if not recipe.is_sparse or not shards.rows:
            return
        matrices = {
            name: self._state[name][0] for name in INPUT_MATRICES if name in self._state
        }
        is_present = shards.total(
            lambda shard: {_SHARD_COUNTS_KEY: _feature_presence_mask(shard)},
            self._fan_in,
        )[_SHARD_COUNTS_KEY]
        new_ids = np.flatnonzero(
            is_present & ~np.hstack(list(matrices.values())).any(axis=1)
        )
        for name, weights in matrices.items():
            weights[new_ids] = recipe.network.id_rows(
                name, new_ids, weights.shape[1], recipe.schedule.seed
            )

    def descend(self, shards: Shards, step: int, updates_done: int) -> None:
        """Apply one update using the full-batch gradient of the mean loss."""
        recipe = self._recipe
        tensors = get_weights(self._state)

        def compute_gradient_sums(shard: Shard) -> Tensors:
            return compute_shard_gradient(recipe, tensors, shard, step)[1]

        update = recipe.schedule.optimizer.update
        for name, gradient in shards.total(compute_gradient_sums, self._fan_in).items():
            self._state[name] = update(
                self._state[name], gradient / shards.rows, updates_done
            )

    def average_epochs(self, shards: Shards, step: int, updates_done: int) -> None:
        """Train a local copy on each shard and apply the row-weighted mean of the deltas.

        Each sparse id is averaged only over the shards containing it, so rare ids are not diluted.
        """
        recipe, state = self._recipe, self._state
        initial_state = {
            name: stack.astype(recipe.schedule.precision)
            for name, stack in state.items()
        }

        def compute_weighted_delta(shard: Shard) -> State:
            local_state = {name: stack.copy() for name, stack in initial_state.items()}
            run_epochs(recipe, local_state, shard, step, updates_done)
            delta = {
                name: local_state[name] - initial_state[name] for name in initial_state
            }
            delta |= (
                {_SHARD_COUNTS_KEY: _feature_presence_mask(shard)}
                if recipe.is_sparse
                else {}
            )
            return {name: len(shard.y) * values for name, values in delta.items()}

        deltas = shards.total(compute_weighted_delta, self._fan_in)
        row_counts = dict.fromkeys(state, shards.rows)
        if _SHARD_COUNTS_KEY in deltas:
            row_counts |= dict.fromkeys(
                INPUT_MATRICES, np.maximum(deltas.pop(_SHARD_COUNTS_KEY), 1)[:, None]
            )
        self._state = state | {
            name: state[name] + deltas[name] / row_counts[name] for name in deltas
        }

    def tally(self, shards: Shards) -> dict:
        """Aggregate the counters used to compute evaluation metrics."""
        recipe = self._recipe
        tensors = get_weights(self._state)
        return shards.total(lambda shard: tally(recipe, tensors, shard))

    def fetch(self) -> tuple[State, None]:
        """Return a copy of the state and ``None``, as there is no feature weight table."""
        return {name: np.array(stack) for name, stack in self._state.items()}, None


def _feature_presence_mask(shard: Shard) -> np.ndarray:
    return np.bincount(shard.x.columns, minlength=shard.x.shape[1]) > 0
