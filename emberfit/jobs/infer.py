"""Batch inference and evaluation for saved models."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.logits import cross_entropy
from emberfit.models.model import Model
from emberfit.models.network import output_width
from emberfit.operators.metrics import filter_valid_labels
from emberfit.operators.roc import auc_from_counts, exact_auc
from emberfit.operators.scoring import probability_columns, score, score_with_all_models
from emberfit.runtime import cached, truncate_lineage
from emberfit.sources.csv import CsvLayout
from emberfit.sources.folders import publish_folder_distributed
from emberfit.sources.quarantine import (
    FILE_FAULTS,
    ValidatedTable,
    is_ok,
    mask_columns_by_status,
    write_with_quarantine,
)
from emberfit.specs import feature_columns

# Round probabilities to this precision before ranking so floating-point noise cannot break ties.
RANKED_DECIMALS = 9

_REPORT_SCHEMA = pa.schema(
    {
        "scored": pa.int64(),
        "rejected": pa.int64(),
        "accuracy": pa.float64(),
        "mean_p1": pa.float64(),
        "auc": pa.float64(),
        "mse": pa.float64(),
    }
)


def write_predictions(
    scored: DataFrame, model: Model, key: Sequence[str], folder: str
) -> None:
    """Write each example's key and its class probabilities or regression value to CSV."""
    n_outputs = output_width(model.tensors)
    value_columns = (
        probability_columns(range(n_outputs))
        if n_outputs > 1
        else [_regression_value().alias("value")]
    )
    scored.select(*key, *value_columns).write.csv(folder, header=True)


def score_csv_lines(
    lines: DataFrame, model: Model, n_features: int, folder: str
) -> ValidatedTable:
    """Score CSV lines of ``n_features`` values and write the results, ignoring a trailing label."""
    examples = CsvLayout(n_features, label_position="none", trailing_fields=1).parse(
        lines
    )
    return write_with_quarantine(
        score(examples, model).drop("label", "features"), folder
    )


def evaluate(
    examples: DataFrame, model: Model, key: Sequence[str], folder: str
) -> DataFrame:
    """Score labelled examples and write ``predictions`` and ``rejected`` under a new folder.

    Returns one row with the ``scored`` and ``rejected`` counts. Classifiers also report
    ``accuracy`` and the mean and exact ``auc`` of the class 1 probability; regressors, ``mse``.
    """
    spark = examples.sparkSession
    feature_names = list(feature_columns(examples))
    # Invalid rows are scored with null features, so only keys and scores need to be cached.
    outcomes = score(mask_columns_by_status(examples, feature_names), model).drop(
        *feature_names
    )
    with publish_folder_distributed(spark, folder) as staging_dir, cached(outcomes):
        rejected = outcomes.filter(~is_ok()).select(
            examples.drop(*feature_names).columns
        )
        write_with_quarantine(rejected, f"{staging_dir}/rejected")
        write_predictions(
            outcomes.filter(is_ok()), model, key, f"{staging_dir}/predictions"
        )
        report = (
            _classification_report
            if output_width(model.tensors) > 1
            else _regression_report
        )(outcomes)
    return spark.createDataFrame(pa.Table.from_pylist([report], _REPORT_SCHEMA))


def compare_saves(examples: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``loss`` and exact ``auc`` for each saved model.

    Scores are aggregated by ``model_path`` and probability before anything is materialized.
    """
    label = F.col("label")
    model_inputs = examples.select("label", *feature_columns(examples))
    scored = filter_valid_labels(score_with_all_models(model_inputs, saved_models))
    counts = truncate_lineage(
        scored.groupBy("model_path", _rounded_p1()).agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label != 1).alias("negatives"),
            F.count_if(label == F.col("prediction")).alias("correct"),
            F.sum(cross_entropy(F.col("logits"), label)).alias("loss"),
        )
    )
    row_count = F.sum(F.col("positives") + F.col("negatives"))
    metrics = counts.groupBy("model_path").agg(
        row_count.alias("row_count"),
        (F.sum("correct") / row_count).alias("accuracy"),
        (F.sum("loss") / row_count).alias("loss"),
    )
    auc_by_model = auc_from_counts(counts, "p1", by=["model_path"])
    return metrics.join(auc_by_model.select("model_path", "auc"), "model_path")


def _classification_report(outcomes: DataFrame) -> dict:
    is_correct = (F.col("prediction") == F.col("label")).cast("double")
    report = _counts_and_means(
        outcomes, accuracy=is_correct, mean_p1=F.get("probabilities", 1)
    )
    auc_df = exact_auc(outcomes.filter(is_ok()).select("label", _rounded_p1()), "p1")
    return report | {"auc": auc_df.first()["auc"]}


def _regression_report(outcomes: DataFrame) -> dict:
    return _counts_and_means(
        outcomes, mse=F.pow(_regression_value() - F.col("label"), 2)
    )


def _counts_and_means(outcomes: DataFrame, **metrics: Column) -> dict:
    is_rejected = ~is_ok() & ~F.col("status").isin(*FILE_FAULTS)
    counts = F.count_if(is_ok()).alias("scored"), F.count_if(is_rejected).alias(
        "rejected"
    )
    means = (
        F.avg(F.when(is_ok(), value)).alias(name) for name, value in metrics.items()
    )
    return outcomes.agg(*counts, *means).first().asDict()


def _regression_value() -> Column:
    return F.get("logits", 0)


def _rounded_p1() -> Column:
    return F.round(F.get("probabilities", 1), RANKED_DECIMALS).alias("p1")
