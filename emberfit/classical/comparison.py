"""Fit and compare the twelve baseline classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.classical import boosting, gaussian, neighbours, perceptron, svm, trees
from emberfit.classical.decision import Classifier
from emberfit.operators.metrics import confusion
from emberfit.runtime import cached, truncate_lineage, run_concurrently, union_all
from emberfit.specs import DenseSpec, require_one_of

BASELINES = (
    "decision_tree",
    "mlp_sgd",
    "mlp_lbfgs",
    "mlp_adam",
    "knn",
    "linear_svm",
    "rbf_svm",
    "random_forest",
    "adaboost",
    "gaussian_nb",
    "linear_discriminant",
    "quadratic_discriminant",
)


def fit_baseline(
    name: str, train: DataFrame, spec: DenseSpec, id_column: str
) -> Classifier:
    """Fit one of ``BASELINES`` with default settings. ``id_column`` must hold unique integers."""
    require_one_of("classifier", name, BASELINES)
    key = [id_column]
    fitters = {
        "decision_tree": trees.fit_decision_tree,
        "mlp_sgd": partial(perceptron.fit_perceptron, key=key, solver="sgd"),
        "mlp_lbfgs": partial(perceptron.fit_perceptron, key=key, solver="lbfgs"),
        "mlp_adam": partial(perceptron.fit_perceptron, key=key, solver="adam"),
        "knn": partial(neighbours.fit_nearest_neighbours, id_column=id_column),
        "linear_svm": svm.fit_linear_svm,
        "rbf_svm": partial(svm.fit_rbf_svm, key=key),
        "random_forest": trees.fit_random_forest,
        "adaboost": partial(boosting.fit_adaboost, key=key),
        "gaussian_nb": gaussian.fit_naive_bayes,
        "linear_discriminant": gaussian.fit_linear_discriminant,
        "quadratic_discriminant": gaussian.fit_quadratic_discriminant,
    }
    return fitters[name](train, spec)


def compare_baselines(
    train: DataFrame,
    validation: DataFrame,
    spec: DenseSpec,
    id_column: str,
    names: Sequence[str] = BASELINES,
) -> DataFrame:
    """Return one row of :func:`emberfit.operators.metrics.confusion` per ``classifier``.

    The classifiers share one cached copy of the examples and are fitted concurrently, which keeps
    the executors busy between any one classifier's passes.
    """

    def evaluate(name: str) -> DataFrame:
        predictions = fit_baseline(name, train, spec, id_column)(validation)
        return truncate_lineage(
            confusion(predictions).select(F.lit(name).alias("classifier"), "*")
        )

    with cached(train), cached(validation):
        return union_all(run_concurrently(train.sparkSession, evaluate, names))
