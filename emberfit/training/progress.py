"""Training progress and its conversion to and from checkpoints."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from emberfit.models.layers import Tensors
from emberfit.models.model import TRAINING_STATE_PREFIX, Model, without_training_state
from emberfit.training.descent import State, get_weights
from emberfit.training.recipe import Recipe
from emberfit.training.scaling import compute_range_scaling

_COUNTERS_KEY = f"{TRAINING_STATE_PREFIX}counters"
_SCALING_PREFIXES = ("input/", "label/")


@dataclass(frozen=True)
class TrainingProgress:
    """The state required to resume a training run.

    Attributes:
        state: The tensors with their optimizer slots.
        feature_weights: For very large id spaces, the table of input matrices and their slots.
        updates: The number of optimizer updates applied so far.
        examples: The cumulative number of rows processed across all steps.
    """

    state: State
    feature_weights: DataFrame | None = None
    step: int = 0
    updates: int = 0
    examples: int = 0

    @classmethod
    def at_start(
        cls, recipe: Recipe, scaling: Tensors | None = None
    ) -> TrainingProgress:
        """Create the initial state for a new run. Any feature weight table starts empty."""
        tensors = recipe.new_tensors(0 if recipe.needs_table else recipe.spec.width)
        return cls(
            _init_optimizer_slots(
                recipe, tensors | (scaling or {}) | compute_range_scaling(recipe)
            )
        )

    @classmethod
    def from_weights(cls, recipe: Recipe, model: Model) -> TrainingProgress:
        """Warm-start from a model's weights at step ``model.version``, resetting the optimizer."""
        base_model = without_training_state(model)
        return cls(
            _init_optimizer_slots(recipe, base_model.tensors),
            base_model.feature_weights,
            model.version,
        )

    @classmethod
    def from_checkpoint(cls, recipe: Recipe, checkpoint: Model) -> TrainingProgress:
        """Restore from a checkpoint, which must match the recipe's network and optimizer."""
        saved = checkpoint.tensors
        state = {
            name: np.concatenate(
                [saved[name][None], saved[_optimizer_slots_key(recipe, name)]]
            )
            for name in saved
            if _optimizer_slots_key(recipe, name) in saved
        }
        expected = recipe.network.kind, _layer_shapes(cls.at_start(recipe).state)
        if (checkpoint.kind, _layer_shapes(state)) != expected:
            raise ValueError(
                f"{recipe.name!r} was checkpointed with another network or optimizer"
            )
        updates, examples = map(int, saved[_COUNTERS_KEY])
        return cls(
            state, checkpoint.feature_weights, checkpoint.version, updates, examples
        )

    def to_checkpoint(self, recipe: Recipe) -> Model:
        """Build a checkpoint model that can be used for scoring or to resume training."""
        if not all(np.isfinite(stack).all() for stack in self.state.values()):
            raise FloatingPointError(
                f"training diverged by step {self.step}; try a lower rate"
            )
        tensors = get_weights(self.state)
        tensors |= {
            _optimizer_slots_key(recipe, name): stack[1:]
            for name, stack in self.state.items()
        }
        tensors[_COUNTERS_KEY] = np.array([self.updates, self.examples], np.float64)
        model = Model(recipe.name, recipe.network.kind, tensors, self.step)
        return replace(model, feature_weights=self.feature_weights)


def examples_seen(checkpoint: Model) -> int:
    """Return the :attr:`TrainingProgress.examples` count stored in a checkpoint."""
    return int(checkpoint.tensors[_COUNTERS_KEY][1])


def _init_optimizer_slots(recipe: Recipe, tensors: Tensors) -> State:
    new_stack = recipe.schedule.optimizer.new_stack
    return {name: new_stack(values) for name, values in tensors.items() if values.size}


def _layer_shapes(state: State) -> dict[str, tuple[int, ...]]:
    return {
        name: stack.shape
        for name, stack in state.items()
        if not name.startswith(_SCALING_PREFIXES)
    }


def _optimizer_slots_key(recipe: Recipe, tensor_name: str) -> str:
    return f"{TRAINING_STATE_PREFIX}{recipe.schedule.optimizer.name}/{tensor_name}"
