"""Shared types and helpers for the classical classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import from_matrix, to_matrix
from emberfit.runtime import ship_library

# A fitted classifier adds ``prediction`` and any model-specific output columns to dense examples.
Classifier = Callable[[DataFrame], DataFrame]


def with_array_column(
    examples: DataFrame, name: str, compute: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add an array column by applying ``compute`` to each batch's feature matrix."""
    ship_library(examples.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_batch(features: pa.Array) -> pa.Array:
        return from_matrix(compute(to_matrix(features).astype(np.float64)))

    return examples.withColumn(name, compute_batch("features"))
