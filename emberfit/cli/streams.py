"""Streaming commands that process files as they arrive in a folder."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from emberfit.cli.options import (
    add_command,
    add_recipe_options,
    add_spec_options,
    recipe_from_options,
    spec_from_options,
)
from emberfit.models.model import CHECKPOINT
from emberfit.models.network import KINDS
from emberfit.models.store import ModelStore
from emberfit.sources.events import stream_event_files
from emberfit.sources.files import create_stream_reader
from emberfit.sources.requests import REQUEST_SCHEMA
from emberfit.specs import DenseSpec
from emberfit.streaming.learning import OnlineLearner
from emberfit.streaming.monitoring import (
    OUTPUT_SCHEMA,
    AucMonitor,
    LatestMetrics,
    LearningCurves,
)
from emberfit.streaming.scoring import RequestScorer


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""

    def add_stream_command(run, input_help: str):
        parser = add_command(
            subparsers, run, input=input_help, output="folder for results and progress"
        )
        parser.add_argument(
            "--interval", help="such as '10 seconds'; else catch up and stop"
        )
        return parser

    parser = add_stream_command(stream_scores, "folder of Parquet files of requests")
    parser.add_argument("store", help="folder of a model store")
    parser.add_argument("--name", default="model", help="the model's name in the store")
    parser.add_argument("--width", type=int, default=9, help="number of features")

    parser = add_stream_command(stream_learning, "folder of Parquet files of requests")
    add_spec_options(parser, width=9)
    add_recipe_options(parser, KINDS, steps=0)

    add_stream_command(stream_auc, "folder of Parquet files of evaluation outputs")
    for command in (stream_metrics, stream_curves):
        add_stream_command(
            command, "folder of runs with whole event files, such as <workspace>/events"
        )


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of requests using a model's latest checkpoint."""
    model = ModelStore(spark, options.store).load(options.name, CHECKPOINT)
    requests = create_stream_reader(spark, REQUEST_SCHEMA).parquet(options.input)
    job = RequestScorer(spark, options.output)
    job.start(requests, model, options.width, options.interval).awaitTermination()


def stream_learning(spark: SparkSession, options: Namespace) -> None:
    """Train a model incrementally on a stream of labelled requests."""
    requests = create_stream_reader(spark, REQUEST_SCHEMA).parquet(options.input)
    job = OnlineLearner(
        spark,
        options.output,
        recipe_from_options(options, spec_from_options(options, DenseSpec)),
    )
    job.start(requests, options.interval).awaitTermination()


def stream_auc(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each run's AUC."""
    outputs = create_stream_reader(spark, OUTPUT_SCHEMA).parquet(options.input)
    AucMonitor(spark, options.output).start(
        outputs, options.interval
    ).awaitTermination()


def stream_metrics(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each run's latest metrics."""
    files = stream_event_files(spark, options.input)
    LatestMetrics(spark, options.output).start(
        files, options.interval
    ).awaitTermination()


def stream_curves(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each run's metrics at every logged step."""
    files = stream_event_files(spark, options.input)
    LearningCurves(spark, options.output).start(
        files, options.interval
    ).awaitTermination()
