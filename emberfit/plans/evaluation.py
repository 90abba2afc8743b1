"""Predictions and evaluation metrics computed from the raw outputs of training runs.

An *evaluation* is the group of outputs that share a run, step and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.logits import predicted_class, softmax
from emberfit.models.catalog import with_class_names
from emberfit.operators import metrics, roc
from emberfit.operators.history import evaluation_scalars
from emberfit.operators.labels import top_classes
from emberfit.plans.tables import read_table
from emberfit.runtime import scratch_folder
from emberfit.sources import events

EVALUATION_KEY = ("run_id", "step", "split")


def classify_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each output's logits into one row per class with its softmax probability.

    ``predicted`` flags the argmax class, with ties going to the lowest index. Regression outputs
    and outputs with non-finite logits are excluded.
    """
    logits = F.col("logits")
    outputs = metrics.filter_valid_logits(_read_eval_outputs(spark, data_dir))
    class_probabilities = outputs.withColumn(
        "prediction", predicted_class(logits)
    ).select(
        "output_id",
        "prediction",
        F.posexplode(softmax(logits)).alias("class_no", "probability"),
    )
    is_predicted = (F.col("class_no") == F.col("prediction")).alias("predicted")
    return class_probabilities.select(
        "output_id", "class_no", "probability", is_predicted
    )


def top_named_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five ranked, named classes per output with a probability of at least 0.1.

    Class names come from the model's latest export. Unnamed classes fall back to their class
    index.
    """
    outputs = metrics.filter_valid_logits(_read_eval_outputs(spark, data_dir))
    named_outputs = with_class_names(
        outputs, read_table(spark, data_dir, "saved_models")
    )
    return top_classes(named_outputs, keep=["output_id"])


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy for each classifier evaluation.

    All runs are aggregated in a single pass. Outputs with invalid labels or non-finite logits are
    excluded.
    """
    return metrics.accuracy_and_loss(
        _read_eval_outputs(spark, data_dir), EVALUATION_KEY
    )


def soft_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-entropy for each evaluation with soft labels.

    This is the loss for runs with label smoothing or annotator disagreement. Target probabilities
    are not renormalised, even if they do not sum to 1 because of rounding.
    """
    return metrics.soft_cross_entropy(
        _read_eval_outputs(spark, data_dir), EVALUATION_KEY
    )


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean squared error for each regression evaluation.

    Regression rows are identified by a single output value, which is compared with the row's label.
    """
    return metrics.mean_squared_error(
        _read_eval_outputs(spark, data_dir), EVALUATION_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the ROC curve of each two-class evaluation, with one point per distinct margin.

    It shows what every possible threshold would cost in false alarms and gain in hits.
    """
    return roc.roc_curve(
        metrics.with_margin(_read_eval_outputs(spark, data_dir)),
        "margin",
        EVALUATION_KEY,
    )


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary evaluation.

    Scores are not binned, so prefer this metric when comparing models with similar performance.
    The AUC is null if an evaluation's labels all belong to one class.
    """
    return roc.exact_auc(
        metrics.with_margin(_read_eval_outputs(spark, data_dir)),
        "margin",
        EVALUATION_KEY,
    )


def bucketed_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation's micro-averaged AUC at 200 thresholds, as logged during training.

    Use this to verify training logs. It supports any number of classes and differs from
    ``exact_auc`` even for binary classification.
    """
    return roc.bucketed_auc(_read_eval_outputs(spark, data_dir), EVALUATION_KEY)


def running_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative bucketed AUC at each step for each run and split.

    This matches the value logged by a trainer that never resets its metric counters, so it lags
    behind the model's current performance.
    """
    cumulative_auc = roc.running_auc(
        _read_eval_outputs(spark, data_dir), "step", by=["run_id", "split"]
    )
    return cumulative_auc.select(*EVALUATION_KEY, "rows_so_far", "auc")


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and hard-label AUC for each binary evaluation.

    No scores are required, so networks can be compared with baselines that only predict a class.
    """
    outputs = metrics.with_margin(_read_eval_outputs(spark, data_dir))
    predictions = outputs.withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return metrics.confusion(predictions, EVALUATION_KEY).drop(
        "positives", "negatives", "accuracy"
    )


def write_evaluation_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each classifier run's loss, accuracy and AUC to an event log for dashboards.

    Returns the scalars read back from the logs. The run id is used as the run name.
    """
    log_columns = {
        "run_name": F.col("run_id").cast("string"),
        "wall_time": F.col("evaluated_at").cast("double"),
    }
    scalars = evaluation_scalars(
        _read_eval_outputs(spark, data_dir).withColumns(log_columns)
    )
    logs = events.write_scalars(scalars, scratch_folder(spark, "event-logs"))
    return events.read_scalars(logs).select(
        "run_name", "step", "tag", "wall_time", "metric_value"
    )


def _read_eval_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_outputs")
