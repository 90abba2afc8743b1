"""Classifiers that model each class as a Gaussian distribution. Each is fitted in one pass.

They add the posterior ``probabilities`` and the ``prediction``; both are null if the training
data is insufficient to estimate the distributions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.classical.decision import Classifier, with_array_column
from emberfit.functions.logits import predicted_class
from emberfit.models.network import log_softmax
from emberfit.operators.totals import Moments, moments_by
from emberfit.specs import DenseSpec

_SINGULARITY_THRESHOLD = 1e-12


def fit_naive_bayes(
    train: DataFrame, spec: DenseSpec, smoothing: float = 1e-9
) -> Classifier:
    """Fit naive Bayes, adding ``smoothing`` times the largest overall variance to each variance."""
    class_moments = _class_moments(train)
    if not class_moments:
        return _with_null_predictions
    total_moments = reduce(add, class_moments.values())
    # If all features are constant, any shared variance works: the posterior equals the prior.
    epsilon = (
        smoothing * total_moments.scatter.diagonal().max() / total_moments.count or 1.0
    )
    covariances = {
        label: np.diag(moments.scatter.diagonal() / moments.count + epsilon)
        for label, moments in class_moments.items()
    }
    return _build_posterior_classifier(spec, class_moments, covariances)


def fit_linear_discriminant(train: DataFrame, spec: DenseSpec) -> Classifier:
    """Fit linear discriminant analysis (LDA) with a pooled within-class covariance."""
    class_moments = _class_moments(train)
    degrees_of_freedom = (
        sum(moments.count for moments in class_moments.values()) - spec.classes
    )
    if len(class_moments) < spec.classes or degrees_of_freedom < 1:
        return _with_null_predictions
    pooled_covariance = (
        sum(moments.scatter for moments in class_moments.values()) / degrees_of_freedom
    )
    return _build_posterior_classifier(
        spec, class_moments, dict.fromkeys(class_moments, pooled_covariance)
    )


def fit_quadratic_discriminant(train: DataFrame, spec: DenseSpec) -> Classifier:
    """Fit quadratic discriminant analysis (QDA) with one sample covariance per class."""
    class_moments = _class_moments(train)
    if len(class_moments) < spec.classes or any(
        moments.count < 2 for moments in class_moments.values()
    ):
        return _with_null_predictions
    covariances = {
        label: moments.scatter / (moments.count - 1)
        for label, moments in class_moments.items()
    }
    return _build_posterior_classifier(spec, class_moments, covariances)


def _class_moments(train: DataFrame) -> dict[int, Moments]:
    return moments_by(train, F.col("features"), F.col("label"))


def _build_posterior_classifier(
    spec: DenseSpec,
    class_moments: dict[int, Moments],
    covariances: dict[int, np.ndarray],
) -> Classifier:
    if any(map(_is_singular, covariances.values())):
        return _with_null_predictions
    whitening = {
        label: np.linalg.inv(np.linalg.cholesky(covariance)).T
        for label, covariance in covariances.items()
    }

    def compute_posteriors(x: np.ndarray) -> np.ndarray:
        logits = np.full((len(x), spec.classes), -np.inf)
        for label, moments in class_moments.items():
            sq_distances = (((x - moments.mean) @ whitening[label]) ** 2).sum(axis=1)
            log_scale = (
                np.log(moments.count) + np.log(whitening[label].diagonal()).sum()
            )
            logits[:, label] = log_scale - sq_distances / 2
        return np.exp(log_softmax(logits))

    def classify(examples: DataFrame) -> DataFrame:
        scored = with_array_column(examples, "probabilities", compute_posteriors)
        return scored.withColumn("prediction", predicted_class(F.col("probabilities")))

    return classify


def _is_singular(covariance: np.ndarray) -> bool:
    """Check for singularity on the correlation matrix, so that feature scale does not matter."""
    stddevs = np.sqrt(covariance.diagonal())
    if not stddevs.all():
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_THRESHOLD
    )


def _with_null_predictions(examples: DataFrame) -> DataFrame:
    null = F.lit(None)
    return examples.withColumns(
        {"probabilities": null.cast("array<double>"), "prediction": null.cast("bigint")}
    )
