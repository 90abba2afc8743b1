"""Compute probabilities, classes and losses from arrays of finite logits, in double precision.

Results do not overflow for large logits. The common binary case uses closed-form expressions that
support Spark codegen; other class counts use higher-order array functions, which are interpreted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberfit.functions.arrays import array_sum, bind


def _with_softmax_terms(
    logits: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(max_logit, sum_exp)``, where ``sum_exp`` sums ``exp(logit - max_logit)``."""
    return bind(
        F.array_max(logits).cast("double"),
        lambda max_logit: F.aggregate(
            logits,
            F.lit(0.0),
            lambda acc, logit: acc + F.exp(logit - max_logit),
            lambda sum_exp: func(max_logit, sum_exp),
        ),
    )


def margin(logits: Column) -> Column:
    """Return the second logit minus the first."""
    # Adding zero normalises -0.0 to 0.0.
    return F.get(logits, 1).cast("double") - F.get(logits, 0) + 0.0


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities."""
    binary = F.array(1 / (1 + F.exp(margin(logits))), 1 / (1 + F.exp(-margin(logits))))
    multiclass = _with_softmax_terms(
        logits,
        lambda max_logit, sum_exp: F.transform(
            logits, lambda logit: F.exp(logit - max_logit) / sum_exp
        ),
    )
    return F.when(F.array_size(logits) == 2, binary).otherwise(multiclass)


def predicted_class(logits: Column) -> Column:
    """Return the zero-based argmax of the logits, choosing the lowest index on ties."""
    return F.array_position(logits, F.array_max(logits)) - 1


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the negative natural log of the label's predicted probability."""
    label_logit = F.get(logits, label.cast("int"))
    neg_margin = (1 - 2 * label) * margin(logits)
    binary = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    multiclass = _with_softmax_terms(
        logits, lambda max_logit, sum_exp: (max_logit - label_logit) + F.log(sum_exp)
    )
    return F.when(F.array_size(logits) == 2, binary).otherwise(multiclass)


def soft_cross_entropy(logits: Column, targets: Column) -> Column:
    """Return the cross-entropy against per-class soft targets, which need not sum to 1."""
    return _with_softmax_terms(
        logits,
        lambda max_logit, sum_exp: array_sum(
            F.zip_with(
                logits,
                targets,
                lambda logit, target: target * ((max_logit - logit) + F.log(sum_exp)),
            )
        ),
    )


def top_k_classes(logits: Column, k: int) -> Column:
    """Return up to ``k`` classes in descending order of logit.

    Elements are structs of ``logit``, ``class_no`` and ``probability``. On ties the higher class
    index comes first, unlike in :func:`predicted_class`.
    """
    indices = F.sequence(F.lit(0), F.array_size(logits) - 1).alias("class_no")
    classes = F.arrays_zip(
        logits.alias("logit"), indices, softmax(logits).alias("probability")
    )
    return F.slice(F.sort_array(classes, asc=False), 1, k)
