"""A small multi-layer perceptron (MLP) trained with SGD, L-BFGS or Adam."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from emberfit.classical.decision import Classifier
from emberfit.models.network import Network
from emberfit.operators.scoring import score
from emberfit.specs import DenseSpec, require_one_of
from emberfit.training.full_batch import fit_lbfgs
from emberfit.training.optimizers import Optimizer
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.trainer import fit

_MINI_BATCH_SCHEDULE = Schedule(steps=4, batch_size=32, epochs=3, validate_every=None)
SCHEDULES = {
    "sgd": replace(_MINI_BATCH_SCHEDULE, optimizer=Optimizer("momentum", 0.05)),
    "lbfgs": Schedule(steps=100, batch_size=None),
    "adam": replace(_MINI_BATCH_SCHEDULE, optimizer=Optimizer("adam", 0.03)),
}


def fit_perceptron(
    train: DataFrame,
    spec: DenseSpec,
    key: Sequence[str],
    solver: str,
    hidden: tuple[int, ...] = (5, 2),
    l2: float = 1e-5,
    schedule: Schedule | None = None,
) -> Classifier:
    """Fit a tanh MLP on standardised features with cross-entropy loss. Adds ``probabilities``.

    ``schedule`` defaults to ``SCHEDULES[solver]``. For L-BFGS, its steps cap the number of passes.
    """
    require_one_of("solver", solver, SCHEDULES)
    network = Network("perceptron", hidden)
    recipe = Recipe(
        f"mlp_{solver}", spec, network, schedule or SCHEDULES[solver], l2=l2
    )
    model = (
        fit_lbfgs(recipe, train) if solver == "lbfgs" else fit(recipe, train, key=key)
    )
    return lambda examples: score(examples, model)
