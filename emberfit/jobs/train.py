"""Train a model on validated input and publish a versioned export."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext

from pyspark.sql import DataFrame, SparkSession

from emberfit import storage
from emberfit.models.model import CHECKPOINT, Model, without_training_state
from emberfit.models.store import ModelStore
from emberfit.runtime import run_concurrently
from emberfit.sources.quarantine import quarantined
from emberfit.training.recipe import Recipe
from emberfit.training.trainer import Trainer
from emberfit.training.validation import MetricLog

STOP_FILE = "STOP"


class Workspace:
    """A training job's folder, containing ``models``, ``metrics``, ``events`` and ``rejected``.

    Creating a ``STOP`` file in it signals the job to finish its current step, save and export.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = storage.resolve_uri(spark, folder)
        self.store = ModelStore(spark, f"{self.folder}/models")
        self.metric_log = MetricLog(
            spark, f"{self.folder}/metrics", f"{self.folder}/events"
        )

    def request_stop(self) -> None:
        """Signal the job running in this workspace to stop gracefully."""
        with storage.replace_file(f"{self.folder}/{STOP_FILE}"):
            pass

    def is_stop_requested(self) -> bool:
        return storage.file_size(f"{self.folder}/{STOP_FILE}") is not None

    def trainer(
        self,
        recipe: Recipe,
        train: DataFrame,
        validation: DataFrame | None,
        key: Sequence[str],
        resume: bool = False,
        initial: Model | None = None,
    ) -> Trainer:
        """Create a trainer that logs and checkpoints here. Invalid rows are quarantined."""
        sinks = {"store": self.store, "metric_log": self.metric_log}
        splits = {"train": train, "validation": validation}
        with ExitStack() as stack:

            def get_valid_examples(split: str) -> DataFrame | None:
                return stack.enter_context(self.accepted(splits[split], split))

            valid_splits = run_concurrently(
                train.sparkSession, get_valid_examples, list(splits)
            )
            return Trainer(
                recipe, *valid_splits, key=key, resume=resume, initial=initial, **sinks
            )

    def accepted(
        self, examples: DataFrame | None, split: str
    ) -> AbstractContextManager:
        """Return a context manager yielding valid examples. Invalid ones go to ``rejected``."""
        if examples is None or "status" not in examples.columns:
            return nullcontext(examples)
        return quarantined(
            examples, f"{self.folder}/rejected/{storage.generate_unique_name()}-{split}"
        )


def train_and_export(
    recipe: Recipe,
    train: DataFrame,
    validation: DataFrame | None,
    key: Sequence[str],
    workspace: Workspace,
    *,
    version: int = 1,
    resume: bool = False,
    watch: Callable[[Trainer], None] = lambda trainer: None,
) -> Model:
    """Train until the schedule ends or a stop is requested, then return the reloaded export.

    Fails before training if ``version`` already exists. ``watch`` is called before each step.
    """

    def should_stop(trainer: Trainer) -> bool:
        watch(trainer)
        return workspace.is_stop_requested()

    workspace.store.require_free(recipe.name, version)
    if workspace.is_stop_requested():
        raise FileExistsError(
            f"remove {workspace.folder}/{STOP_FILE} to train here again"
        )
    with workspace.trainer(recipe, train, validation, key, resume) as trainer:
        workspace.store.export(trainer.run(should_stop), version)
    return workspace.store.load(recipe.name, version=version)


def export_checkpoint(store: ModelStore, name: str, version: int) -> None:
    """Publish a model's latest complete checkpoint as a version, without the optimizer's state."""
    store.export(without_training_state(store.load(name, CHECKPOINT)), version)
