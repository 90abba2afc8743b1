"""Linear models that are fitted without a training schedule."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.models.model import Model
from emberfit.operators.totals import moments_by


def as_mllib_input(examples: DataFrame, num_classes: int) -> DataFrame:
    """Convert examples to MLlib feature vectors and labels.

    The label metadata declares every class, including those absent from the data.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    return examples.select(array_to_vector(F.col("features")).alias("features"), label)


def fit_logistic(name: str, train_df: DataFrame, num_classes: int = 2) -> Model:
    """Fit an unregularised logistic regression to convergence with MLlib."""
    family = "binomial" if num_classes == 2 else "multinomial"
    estimator = LogisticRegression(
        family=family, maxIter=500, tol=1e-8, aggregationDepth=3
    )
    fitted = estimator.fit(as_mllib_input(train_df, num_classes))
    weights = fitted.coefficientMatrix.toArray().T
    # MLlib returns an infinite intercept for single-class data; a large finite one is equivalent.
    bias = np.nan_to_num(fitted.interceptVector.toArray(), posinf=1e3, neginf=-1e3)
    if family == "binomial":
        weights = np.hstack([-weights, weights]) / 2
        bias = np.hstack([-bias, bias]) / 2
    return Model(name, "lr", {"wide/w": weights, "wide/b": bias})


def fit_least_squares(name: str, train_df: DataFrame) -> Model:
    """Fit ordinary least squares with an intercept in a single pass over the data.

    Handles constant and collinear features, and is insensitive to feature scale.
    """
    row = F.array_append(
        F.col("features").cast("array<double>"), F.col("label").cast("double")
    )
    moments = moments_by(train_df, row, F.lit(0)).get(0)
    if moments is None:
        raise ValueError("there are no usable training examples")
    scatter = moments.scatter[:-1, :-1]
    label_scatter = moments.scatter[:-1, -1]
    scale = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), 1.0))
    correlations = scatter / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlations, label_scatter / scale, rcond=1e-12)[0] / scale
    )
    bias = moments.mean[-1:] - moments.mean[:-1] @ weights
    return Model(name, "lr", {"wide/w": weights[:, None], "wide/b": bias})
