"""Accuracy, loss and confusion matrix metrics for rows with ``logits`` and ``label``.

Metrics are grouped by the ``by`` columns, so one pass evaluates any number of runs, steps or
models. Each metric excludes rows for which it is undefined. All metrics reduce to sums, which
Spark partially aggregates before the shuffle, so group size does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions import logits as of_logits
from emberfit.functions.arrays import all_finite, is_valid_class, is_finite


def filter_valid_logits(outputs: DataFrame) -> DataFrame:
    """Keep rows with at least two logits, all finite."""
    return outputs.filter(_has_class_logits())


def has_class_label() -> Column:
    """Return the predicate used by :func:`filter_valid_labels`."""
    return _has_class_logits() & is_valid_class(F.col("label"), F.array_size("logits"))


def filter_valid_labels(outputs: DataFrame) -> DataFrame:
    """Keep rows that pass :func:`filter_valid_logits` and whose label is a valid class index."""
    return outputs.filter(has_class_label())


def with_margin(outputs: DataFrame) -> DataFrame:
    """Keep labelled binary rows and add ``margin``, the second logit minus the first.

    The margin ranks rows like the probability of class 1, but never saturates and creates ties.
    """
    binary_df = filter_valid_labels(outputs).filter(F.array_size("logits") == 2)
    return binary_df.withColumn("margin", of_logits.margin(F.col("logits")))


def accuracy_and_loss(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``correct``, ``accuracy`` and the mean cross-entropy ``loss``."""
    logits, label = F.col("logits"), F.col("label")
    scored_df = filter_valid_labels(outputs).select(
        *by,
        (of_logits.predicted_class(logits) == label).alias("_is_correct"),
        of_logits.cross_entropy(logits, label).alias("_loss"),
    )
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if("_is_correct").alias("correct"),
        F.try_divide(F.count_if("_is_correct"), F.count("*")).alias("accuracy"),
        F.avg("_loss").alias("loss"),
    )


def soft_cross_entropy(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and mean cross-entropy ``loss`` against ``soft_label`` probabilities."""
    is_valid = (F.array_size("soft_label") == F.array_size("logits")) & all_finite(
        "soft_label"
    )
    loss = of_logits.soft_cross_entropy(F.col("logits"), F.col("soft_label"))
    grouped = filter_valid_logits(outputs).filter(is_valid).groupBy(*by)
    return grouped.agg(F.count("*").alias("row_count"), F.avg(loss).alias("loss"))


def mean_squared_error(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``mse`` over rows with a single finite output and a finite label."""
    is_valid = (
        (F.array_size("logits") == 1) & all_finite("logits") & is_finite(F.col("label"))
    )
    error = F.get("logits", 0).cast("double") - F.col("label")
    grouped = outputs.filter(is_valid).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("row_count"), F.avg(error * error).alias("mse")
    )


def confusion(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the binary confusion matrix of ``prediction`` against ``label``; class 1 is positive.

    Also returns ``positives``, ``negatives``, ``accuracy`` and ``auc``. The AUC of hard predictions
    is the mean of the true positive and true negative rates, and is null unless both labels occur.
    """
    actual = F.col("label") == 1
    predicted = F.col("prediction") == 1
    counts = predictions.groupBy(*by).agg(
        F.count_if(actual).alias("positives"),
        F.count_if(~actual).alias("negatives"),
        F.count_if(actual & predicted).alias("true_positives"),
        F.count_if(~actual & predicted).alias("false_positives"),
        F.count_if(~actual & ~predicted).alias("true_negatives"),
        F.count_if(actual & ~predicted).alias("false_negatives"),
    )
    accuracy = F.expr(
        "try_divide(true_positives + true_negatives, positives + negatives)"
    )
    sensitivity = F.try_divide("true_positives", "positives")
    specificity = F.try_divide("true_negatives", "negatives")
    return counts.withColumns(
        {"accuracy": accuracy, "auc": (sensitivity + specificity) / 2}
    )


def _has_class_logits() -> Column:
    return (F.array_size("logits") >= 2) & all_finite("logits")
