"""Streaming jobs that process all available input and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.jobs.train import Workspace
from emberfit.models.catalog import load_model
from emberfit.models.model import CHECKPOINT
from emberfit.models.network import Network
from emberfit.operators.scoring import score, select_binary_predictions
from emberfit.plans.tables import (
    BIOPSY,
    EXAMPLE_KEY,
    read_labelled_splits,
    read_table,
    stream_table,
)
from emberfit.runtime import scratch_folder, ensure_parallelism
from emberfit.sources.events import stream_event_files
from emberfit.streaming.learning import OnlineLearner
from emberfit.streaming.monitoring import AucMonitor, LatestMetrics, LearningCurves
from emberfit.streaming.scoring import RequestScorer
from emberfit.training.optimizers import Optimizer
from emberfit.training.progress import examples_seen
from emberfit.training.recipe import Recipe, Schedule

# Biopsy feature values range from 1 to 10.
ONLINE_RECIPE = Recipe(
    "biopsy_online",
    BIOPSY,
    schedule=Schedule(Optimizer("adagrad", 0.05), batch_size=32, epochs=4),
    feature_range=(1, 10),
)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of JSON and text requests with the latest biopsy checkpoint.

    This acts as a prediction service. Retries are deduplicated no matter how late they arrive, and
    malformed requests are quarantined in full.
    """
    model = load_model(
        read_table(spark, data_dir, "saved_models"), "biopsy_dnn", CHECKPOINT
    )
    job = RequestScorer(spark, scratch_folder(spark, "request-scoring"))
    requests = stream_table(spark, data_dir, "predict_requests")
    job.start(requests, model, BIOPSY.width).awaitTermination()
    return select_binary_predictions(
        job.responses().accepted, "request_id", "pos", "example_key"
    )


def monitor_auc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the thresholded AUC of each run and split as its evaluation outputs arrive.

    A run that is not learning can then be stopped early. Late-arriving outputs are fully counted.
    """
    job = AucMonitor(spark, scratch_folder(spark, "auc-monitor"))
    job.start(stream_table(spark, data_dir, "eval_outputs")).awaitTermination()
    return job.table.read()


def latest_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of each metric per run as event logs arrive.

    This table backs an overview of all runs. The latest value is the one with the highest step, so
    a late-arriving log never overwrites it with a stale one.
    """
    job = LatestMetrics(spark, scratch_folder(spark, "latest-metrics"))
    table_args = spark, data_dir, "event_files"
    job.start(
        ensure_parallelism(stream_table(*table_args), like=read_table(*table_args))
    ).awaitTermination()
    return job.table.read()


def follow_training_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the latest biopsy checkpoint for thirty more steps while streaming its event logs.

    This gives a live view of a run. Each validation writes a log, which the stream ingests while
    training continues. Returns the collected learning curves.
    """
    checkpoint = load_model(
        read_table(spark, data_dir, "saved_models"), "biopsy_dnn", CHECKPOINT
    )
    schedule = Schedule(steps=checkpoint.version + 30, batch_size=None)
    recipe = Recipe(
        checkpoint.name,
        BIOPSY,
        Network.like(checkpoint.kind, checkpoint.tensors),
        schedule,
    )
    workspace = Workspace(spark, scratch_folder(spark, "followed"))
    splits = read_labelled_splits(spark, data_dir, "biopsy")
    event_folder = workspace.metric_log.event_folder

    storage.make_folder(event_folder)
    curves = LearningCurves(spark, f"{workspace.folder}/view")
    query = curves.start(
        stream_event_files(spark, event_folder), interval="250 milliseconds"
    )
    try:
        with workspace.trainer(
            recipe, *splits, EXAMPLE_KEY, resume=True, initial=checkpoint
        ) as trainer:
            trainer.run(measure_last=False)
        query.processAllAvailable()
    finally:
        query.stop()
    return curves.table.read().select("step", "tag", "metric_value")


def online_training_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on a stream of labelled rows, and score the biopsy validation split.

    The model is updated incrementally, without retraining on old data. Each request is processed
    exactly once, across retries and restarts; ``examples_seen`` counts the rows trained on.
    """
    job = OnlineLearner(spark, scratch_folder(spark, "online-learning"), ONLINE_RECIPE)
    job.start(stream_table(spark, data_dir, "predict_requests")).awaitTermination()

    model, (_, validation) = job.model(), read_labelled_splits(
        spark, data_dir, "biopsy"
    )
    predictions = select_binary_predictions(
        score(validation, model), "example_id", "label"
    )
    return predictions.withColumn(
        "examples_seen", F.lit(examples_seen(model)).cast("bigint")
    )
