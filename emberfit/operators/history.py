"""Scalar metrics logged by training runs, with their history and latest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.logits import cross_entropy, predicted_class, softmax
from emberfit.operators.metrics import has_class_label
from emberfit.operators.roc import pooled_auc, probability_bucket

# Tags logged by trainers, and an alias that some logs use for the loss.
METRIC_TAGS = (
    "loss",
    "train_accuracy",
    "train_auc",
    "validate_accuracy",
    "validate_auc",
)
TAG_ALIASES = {"loss_1": "loss"}

# Sort key that orders event log scalars from earliest to latest.
LOGGING_ORDER = ("wall_time", "file_path", "record_no", "value_no")


def evaluation_scalars(outputs: DataFrame) -> DataFrame:
    """Compute the scalars a classifier's trainer logs from the raw outputs of its runs.

    ``outputs`` has ``run_name``, ``step``, ``split``, ``wall_time``, ``label`` and ``logits``. The
    ``train`` split produces the loss and ``train_`` tags; ``validation`` produces the ``validate_``
    tags. Each scalar takes the latest ``wall_time`` in its evaluation.
    """
    group_cols = ["run_name", "step", "split"]
    is_train = F.col("split") == "train"
    metrics_df = _compute_metrics(
        outputs.filter(F.col("split").isin("train", "validation")), group_cols
    )
    metric_cols = ["loss", "accuracy", "auc"]
    metrics_df = metrics_df.unpivot(
        [*group_cols, "wall_time"], metric_cols, "metric", "metric_value"
    )
    is_loss = F.col("metric") == "loss"
    prefix = F.when(is_train, "train_").otherwise("validate_")
    tag = F.when(is_loss, "loss").otherwise(F.concat(prefix, "metric")).alias("tag")
    scalars = metrics_df.filter(is_train | ~is_loss)
    return scalars.select("run_name", "wall_time", "step", tag, "metric_value")


def known_metrics(scalars: DataFrame, tags: Sequence[str] = METRIC_TAGS) -> DataFrame:
    """Resolve tag aliases and keep the scalars whose tag is in ``tags``."""
    return scalars.replace(TAG_ALIASES, subset=["tag"]).filter(F.col("tag").isin(*tags))


def metric_history(
    scalars: DataFrame,
    tags: Sequence[str] = METRIC_TAGS,
    order: Sequence[str] = LOGGING_ORDER,
) -> DataFrame:
    """Pivot to one row per run and step, with its latest ``wall_time`` and one column per tag.

    If a step was logged again after a restart, the latest scalar by ``order`` is kept.
    """
    log_entry = F.struct(*order, "metric_value")
    tag_cols = [
        F.max(F.when(F.col("tag") == tag, log_entry))["metric_value"].alias(tag)
        for tag in tags
    ]
    grouped = known_metrics(scalars, tags).groupBy("run_name", "step")
    return grouped.agg(F.max("wall_time").alias("wall_time"), *tag_cols)


def latest_metrics(scalars: DataFrame, tags: Sequence[str] = METRIC_TAGS) -> DataFrame:
    """Return the latest scalar at the highest step, and ``scalar_count``, for each run and tag.

    The result is independent of arrival order, so this also serves as the streaming aggregation.
    """
    latest = F.max(F.struct("step", *LOGGING_ORDER, "metric_value")).alias("latest")
    grouped = known_metrics(scalars, tags).groupBy("run_name", "tag")
    return grouped.agg(latest, F.count("*").alias("scalar_count")).select(
        "run_name",
        "tag",
        "latest.step",
        "latest.wall_time",
        "latest.metric_value",
        "scalar_count",
    )


def _compute_metrics(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute loss, accuracy and AUC in one scan, taking the first two from true-class rows only."""
    logits = F.col("logits")
    label = F.col("label")
    is_true_class = F.col("class_no") == F.col("label")
    # The outer explode keeps invalid rows, with a null class, because their wall_time still counts.
    probabilities = F.posexplode_outer(F.when(has_class_label(), softmax(logits)))
    exploded_df = outputs.select(
        *by, "wall_time", logits, label, probabilities.alias("class_no", "share")
    )
    counts = exploded_df.groupBy(
        *by, probability_bucket(F.col("share")).alias("bucket")
    ).agg(
        F.count_if(is_true_class).alias("positives"),
        F.count_if(~is_true_class).alias("negatives"),
        F.count_if(F.when(is_true_class, predicted_class(logits) == label)).alias(
            "correct"
        ),
        F.sum(F.when(is_true_class, cross_entropy(logits, label))).alias("loss"),
        F.max("wall_time").alias("wall_time"),
    )
    accuracy, loss = (
        F.try_divide(F.sum(name), F.sum("positives")) for name in ("correct", "loss")
    )
    metrics_df = pooled_auc(
        counts, by, accuracy=accuracy, loss=loss, wall_time=F.max("wall_time")
    )
    return metrics_df.filter(F.col("row_count") > 0)
