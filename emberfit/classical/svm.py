"""Support vector machines (SVMs) minimising ``|w|^2 / 2`` plus ``c`` times the total hinge loss.

Training uses iterative majorisation (Groenen, Nalbantov and Bioch 2008). Each pass aggregates one
weighted least-squares system per binary SVM, and solving it never increases the objective. There is
no line search, so training takes few passes and is deterministic. It converges once a pass improves
the objective by less than 0.1%; a warning is logged if ``max_passes`` is reached first.

The classifiers add ``margins``: one value for binary problems, otherwise one per class (one-vs-rest).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import to_matrix
from emberfit.classical.decision import Classifier, with_array_column
from emberfit.functions.logits import predicted_class
from emberfit.models.inputs import row_slices
from emberfit.operators.sampling import sample_rows
from emberfit.specs import DenseSpec
from emberfit.training.shards import Shard, Shards

log = logging.getLogger(__name__)

FeatureMap = Callable[[np.ndarray], np.ndarray]

_TOLERANCE = 1e-3
# A row's distance from the margin is clamped to this minimum when computing its weight.
_MIN_SLACK = 1e-3
# Any step size below 2 lowers the objective. On raw features a large step halves the pass count.
_LINEAR_STEP_SIZE = 1.8


def fit_linear_svm(
    train: DataFrame, spec: DenseSpec, c: float = 0.025, max_passes: int = 100
) -> Classifier:
    """Fit a linear SVM on the unscaled features."""
    return _fit(
        train, spec, c, max_passes, lambda x: x, np.eye(spec.width), _LINEAR_STEP_SIZE
    )


def fit_rbf_svm(
    train: DataFrame,
    spec: DenseSpec,
    key: Sequence[str],
    gamma: float = 2.0,
    c: float = 1.0,
    landmarks: int = 200,
    seed: int = 0,
    max_passes: int = 100,
) -> Classifier:
    """Fit an SVM with a Nystroem approximation of the RBF kernel ``exp(-gamma * |x - y|^2)``.

    About ``landmarks`` rows, sampled using ``seed``, span the approximate feature space. The model
    is then trained on all rows.
    """
    sample_table = sample_rows(train, key, landmarks, seed).select("features").toArrow()
    centres = np.unique(
        to_matrix(sample_table["features"], spec.width).astype(np.float64), axis=0
    )

    def kernel(x: np.ndarray) -> np.ndarray:
        sq_distances = (
            (x * x).sum(axis=1)[:, None]
            + (centres * centres).sum(axis=1)
            - 2 * x @ centres.T
        )
        # The upper clip stops distant rows from producing subnormal floats, which are very slow.
        return np.exp(-np.clip(gamma * sq_distances, 0, 100))

    eigenvalues, eigenvectors = np.linalg.eigh(kernel(centres))
    mask = eigenvalues > 1e-6
    return _fit(
        train,
        spec,
        c,
        max_passes,
        kernel,
        eigenvectors[:, mask] / np.sqrt(eigenvalues[mask]),
    )


def _fit(
    train: DataFrame,
    spec: DenseSpec,
    c: float,
    max_passes: int,
    expand: FeatureMap,
    basis: np.ndarray,
    step_size: float = 1.0,
) -> Classifier:
    """Fit linear SVMs on the features ``expand(x) @ basis``.

    The basis is applied to the aggregated sums rather than to every row. Each pass updates the
    weights by ``step_size`` times the step to its least-squares solution.
    """
    targets = np.arange(spec.classes) if spec.classes > 2 else np.array([1])
    penalty = np.diag([1.0] * basis.shape[1] + [0.0])
    basis = np.pad(basis, (0, 1))
    basis[-1, -1] = 1
    weights = np.zeros((len(targets), len(penalty)))
    best_objective = np.inf
    with Shards(train, spec) as shards:
        shards.require_rows()
        for _ in range(max_passes):
            sums = shards.total(partial(_majorise, expand, targets, weights @ basis.T))
            objective = (weights[:, :-1] ** 2).sum() / 2 + c * sums["hinge"]
            gram, rhs = basis.T @ sums["squares"] @ basis, basis.T @ sums["pull"]
            solution = np.linalg.solve(penalty + c * gram, c * rhs)[:, :, 0]
            weights = weights + step_size * (solution - weights)
            if objective > (1 - _TOLERANCE) * best_objective:
                break
            best_objective = objective
        else:
            log.warning(
                "the support-vector machine has not converged in %d passes", max_passes
            )
    coefficients = weights @ basis.T

    def classify(examples: DataFrame) -> DataFrame:
        scored = with_array_column(
            examples, "margins", lambda x: _design_matrix(expand, x) @ coefficients.T
        )
        margins = F.col("margins")
        prediction = (
            predicted_class(margins) if len(targets) > 1 else F.get(margins, 0) > 0
        )
        return scored.withColumn("prediction", prediction.cast("bigint"))

    return classify


def _design_matrix(expand: FeatureMap, x: np.ndarray) -> np.ndarray:
    return np.column_stack([expand(x.astype(np.float64)), np.ones(len(x))])


def _majorise(
    expand: FeatureMap, targets: np.ndarray, machines: np.ndarray, shard: Shard
) -> dict:
    """Compute the shard's hinge loss and its quadratic majoriser at coefficients ``machines``."""
    sums = {"hinge": 0.0, "squares": 0.0, "pull": 0.0}
    for rows in row_slices(shard.x):
        design = _design_matrix(expand, shard.x[rows])
        signs = np.where(shard.y[rows] == targets[:, None], 1.0, -1.0)
        slack = 1 - signs * (machines @ design.T)
        abs_slack = np.maximum(np.abs(slack), _MIN_SLACK)
        sums["hinge"] += np.maximum(slack, 0).sum()
        weighted_designs = (
            design * sqrt_weights[:, None] for sqrt_weights in (2 * abs_slack) ** -0.5
        )
        sums["squares"] += np.stack([matrix.T @ matrix for matrix in weighted_designs])
        sums["pull"] += ((signs * (1 + abs_slack) / (2 * abs_slack)) @ design)[
            :, :, None
        ]
    return sums
