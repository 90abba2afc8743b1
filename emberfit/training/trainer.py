"""Training loop with validation, checkpointing and resume support."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from emberfit.models.model import CHECKPOINT, Model, without_training_state
from emberfit.models.store import ModelStore
from emberfit.runtime import run_concurrently
from emberfit.training.partitioned import PartitionedWeights
from emberfit.training.progress import TrainingProgress
from emberfit.training.recipe import Recipe
from emberfit.training.replicated import ReplicatedWeights
from emberfit.training.scaling import compute_standard_scaling
from emberfit.training.validation import MetricLog, compute_metrics

log = logging.getLogger(__name__)


class Trainer:
    """Fits a recipe to valid, labelled examples. Use as a context manager to release cached data.

    Args:
        key: Columns that uniquely identify an example and determine its shard.
        store: Checkpoint store. If it already has checkpoints for this model, ``resume`` is required.
        metric_log: Sink for metrics, in addition to the logger.
        resume: Resume from the latest complete checkpoint, if one exists.
        initial: Model to warm-start from when there is no checkpoint to resume. Its weights are
            used as the initial weights, and the step count continues from its version.

    Attributes:
        step: The number of completed steps, including those of resumed runs.
        resumed_from: The step of the restored checkpoint, or ``None``.
        history: The metrics of this run, keyed by step.
    """

    def __init__(
        self,
        recipe: Recipe,
        train: DataFrame,
        validation: DataFrame | None = None,
        *,
        key: Sequence[str],
        store: ModelStore | None = None,
        metric_log: MetricLog | None = None,
        resume: bool = False,
        initial: Model | None = None,
    ) -> None:
        self._recipe = recipe
        self._store = store
        self._metric_log = metric_log
        restored = _restore_progress(recipe, store, resume)
        self.resumed_from = restored.step if restored else None
        restored = restored or (
            initial and TrainingProgress.from_weights(recipe, initial)
        )
        progress = restored or TrainingProgress.at_start(recipe)
        self.step = progress.step
        self._updates = progress.updates
        self._examples = progress.examples
        self.history: dict[int, dict[str, float]] = {}
        self._saved_step = progress.step
        self._saved_at = time.monotonic()

        self._spark = spark = train.sparkSession
        self._weights = _create_weights_backend(spark, recipe, progress)
        splits = [(train, key, recipe.draws_at_random)]
        if (
            validation is not None
            and recipe.schedule.validate_every
            and recipe.spec.classes
        ):
            splits.append((validation, key, False))
        with ExitStack() as stack:
            self._splits = run_concurrently(
                spark,
                lambda split: stack.enter_context(self._weights.deal(*split)),
                splits,
            )
            self._train = self._splits[0]
            if initial is None:
                self._train.require_rows()
            if not restored and (
                scaling := compute_standard_scaling(recipe, self._train)
            ):
                self._weights = _create_weights_backend(
                    spark, recipe, TrainingProgress.at_start(recipe, scaling)
                )
            self._weights.meet(self._train)
            self._cache = stack.pop_all()

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info) -> None:
        self._cache.close()

    def run(
        self,
        should_stop: Callable[[Trainer], bool] = lambda trainer: False,
        measure_last: bool = True,
    ) -> Model:
        """Train until the schedule ends or ``should_stop`` returns true, and return the model.

        If the schedule enables validation or checkpointing, they also run for the final step.
        Set ``measure_last`` to false to skip that final validation.
        """
        schedule = self._recipe.schedule
        first_step = self.step
        while (
            schedule.steps is None or self.step < schedule.steps
        ) and not should_stop(self):
            self.advance()
        needs_validation = self.step > first_step and self.step not in self.history
        if measure_last and schedule.validate_every and needs_validation:
            self._validate()
        checkpointing_enabled = schedule.validate_every or schedule.checkpoint_seconds
        if checkpointing_enabled and self._saved_step < self.step:
            self.checkpoint()
        return without_training_state(self._snapshot(self.step))

    def advance(self) -> None:
        """Run one training step, then validate and checkpoint if due."""
        schedule = self._recipe.schedule
        train = self._train
        step_fn = (
            self._weights.average_epochs
            if schedule.batch_size
            else self._weights.descend
        )
        step_fn(train, self.step, self._updates)
        self.step += 1
        self._updates += schedule.updates_per_step(
            math.ceil(train.rows / max(train.count, 1))
        )
        self._examples += train.rows

        is_due = (
            bool(schedule.validate_every) and self.step % schedule.validate_every == 0
        )
        if is_due:
            self._validate()
        if schedule.checkpoint_seconds is not None:
            is_due = time.monotonic() - self._saved_at >= schedule.checkpoint_seconds
        if is_due:
            self.checkpoint()

    def checkpoint(self, version: int | None = None) -> None:
        """Save weights, optimizer slots and counters as ``version`` (default: the current step)."""
        if self._store is not None:
            self._store.checkpoint(
                self._snapshot(self.step if version is None else version)
            )
            self._saved_step, self._saved_at = self.step, time.monotonic()

    def _validate(self) -> None:
        counters = run_concurrently(self._spark, self._weights.tally, self._splits)
        metrics = self.history[self.step] = compute_metrics(*counters)
        log.info("%s at step %d: %s", self._recipe.name, self.step, metrics)
        if self._metric_log:
            self._metric_log.append(self._recipe.name, self.step, metrics)

    def _snapshot(self, version: int) -> Model:
        progress = TrainingProgress(
            *self._weights.fetch(), version, self._updates, self._examples
        )
        return progress.to_checkpoint(self._recipe)


def fit(
    recipe: Recipe, train: DataFrame, validation: DataFrame | None = None, **options
) -> Model:
    """Train to the end of the schedule. ``options`` are passed to :class:`Trainer`."""
    with Trainer(recipe, train, validation, **options) as trainer:
        return trainer.run()


def loss_has_stalled(trainer: Trainer, min_gain: float = 0.05) -> bool:
    """Early-stopping rule: the latest loss improved by at most ``min_gain`` times the first loss."""
    losses = [metrics["loss"] for metrics in trainer.history.values()]
    return len(losses) > 1 and losses[-2] - losses[-1] <= min_gain * losses[0]


def _restore_progress(
    recipe: Recipe, store: ModelStore | None, resume: bool
) -> TrainingProgress | None:
    if store is None or not store.versions(recipe.name, CHECKPOINT):
        return None
    if not resume:
        raise FileExistsError(
            f"{store.root} has checkpoints of {recipe.name!r}; resume from them"
        )
    return TrainingProgress.from_checkpoint(recipe, store.load(recipe.name, CHECKPOINT))


def _create_weights_backend(
    spark: SparkSession, recipe: Recipe, progress: TrainingProgress
) -> ReplicatedWeights | PartitionedWeights:
    if recipe.needs_table:
        return PartitionedWeights(
            spark, recipe, progress.state, progress.feature_weights
        )
    return ReplicatedWeights(recipe, progress.state)
