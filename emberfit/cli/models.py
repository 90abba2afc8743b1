"""Commands that train, publish and apply models."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession

from emberfit.classical.comparison import BASELINES, compare_baselines
from emberfit.cli.options import (
    PATHS_HELP,
    add_command,
    add_recipe_options,
    add_spec_options,
    recipe_from_options,
    spec_from_options,
)
from emberfit.jobs import examples, infer, serve
from emberfit.jobs.publish import export_latest_checkpoints, release
from emberfit.jobs.train import Workspace, export_checkpoint, train_and_export
from emberfit.jobs.walkthrough import lines_to_predictions
from emberfit.models.model import CHECKPOINT
from emberfit.models.network import CONVOLUTIONAL, FULLY_CONNECTED, KINDS
from emberfit.models.store import ModelStore
from emberfit.runtime import scratch_folder
from emberfit.sources import dicom, events
from emberfit.sources.csv import CsvLayout
from emberfit.sources.files import list_files
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.lines import read_lines, with_scan_position
from emberfit.sources.quarantine import write_with_quarantine
from emberfit.specs import DenseSpec, SparseSpec, Spec
from emberfit.training.lines import LineMoments, fit_univariate_regressions

_MODES = ("train", "export", "inference", "walkthrough")
_WORKSPACE_HELP = "folder for checkpoints, exports, the metric log and rejected input"
_STORE_HELP = "folder of a model store, such as <workspace>/models"


def add_commands(subparsers) -> None:
    """Register the model subcommands."""
    parser = add_command(subparsers, dense, workspace=_WORKSPACE_HELP)
    _add_mode_options(parser, text_format="csv", resume=False)
    add_arg = parser.add_argument_group("CSV layout").add_argument
    add_arg(
        "--label-position", choices=("first", "last"), default="last", help="in a line"
    )
    add_arg("--default", type=float, default=0.0, help="for empty fields in training")
    add_spec_options(parser, width=9)
    add_recipe_options(parser, KINDS, steps=100)

    parser = add_command(subparsers, sparse, workspace=_WORKSPACE_HELP)
    _add_mode_options(parser, text_format="libsvm", resume=True)
    parser.add_argument(
        "--skip-bare-tokens", action="store_true", help="those without a colon"
    )
    add_spec_options(parser, width=124)
    add_recipe_options(parser, FULLY_CONNECTED, steps=10)

    scan_args = {
        "train": PATHS_HELP,
        "validation": PATHS_HELP,
        "labels": "CSV file of id,cancer",
    }
    parser = add_command(
        subparsers, train_scans, workspace=_WORKSPACE_HELP, **scan_args
    )
    parser.add_argument(
        "--side", type=int, default=512, help="slices are brought to this square"
    )
    _add_run_options(parser, resume=False)
    add_recipe_options(parser, CONVOLUTIONAL, steps=100, kind="pooled_cnn")
    parser.set_defaults(batch_size=16, shard_rows=128)

    add_arg = add_command(
        subparsers, train_lines, workspace=_WORKSPACE_HELP, train=PATHS_HELP
    ).add_argument
    add_arg("--name", default="lines", help="the model's name in the store")
    add_arg("--width", type=int, default=1, help="number of features")
    add_arg("--steps", type=int, default=10, help="gradient steps")
    add_arg("--rate", type=float, default=0.1, help="learning rate")
    add_arg("--version", type=int, default=1, help="the version to export")

    add_command(subparsers, stop, workspace=_WORKSPACE_HELP)
    add_command(
        subparsers,
        event_logs,
        workspace=_WORKSPACE_HELP,
        output="folder for one log per model",
    )

    parser = add_command(subparsers, baselines, train=PATHS_HELP, validation=PATHS_HELP)
    index_help = ", ".join(f"{index} {name}" for index, name in enumerate(BASELINES))
    parser.add_argument(
        "--index", type=int, choices=range(len(BASELINES)), help=index_help
    )
    parser.add_argument("--width", type=int, default=9, help="number of features")

    parser = add_command(
        subparsers, score_csv, store=_STORE_HELP, name="the model's name"
    )
    parser.add_argument("version", type=int, help="the export's version")
    parser.add_argument("input", help=PATHS_HELP)
    parser.add_argument("output", help="new folder for the predictions")
    parser.add_argument("--width", type=int, default=9, help="number of features")

    request_args = {
        "requests": "Parquet table of requests",
        "output": "new folder for the responses",
    }
    parser = add_command(subparsers, answer_requests, store=_STORE_HELP, **request_args)
    parser.add_argument(
        "--sparse-width", type=int, default=124, help="number of sparse ids"
    )

    parser = add_command(
        subparsers, publish, saves="Parquet table of saves", store=_STORE_HELP
    )
    parser.add_argument("--version", type=int, default=1, help="the version to publish")
    parser.add_argument("--rows", type=int, default=100, help="models to print")

    store_args = {
        "checkpoints": _STORE_HELP,
        "store": "folder of the model store that is served from",
    }
    add_command(subparsers, release_next, **store_args, name="the model's name in both")


def dense(spark: SparkSession, options: Namespace) -> None:
    """Train, export or evaluate a network on dense examples."""
    fill_value = options.default if options.mode == "train" else None
    layout = CsvLayout(
        options.width, options.label_position, options.label_type, fill_value
    )
    _run_mode(spark, options, spec_from_options(options, DenseSpec), layout)


def sparse(spark: SparkSession, options: Namespace) -> None:
    """Train, export or evaluate a network on sparse examples with any number of feature IDs."""
    layout = LibsvmLayout(options.label_type, options.skip_bare_tokens)
    _run_mode(spark, options, spec_from_options(options, SparseSpec), layout)


def train_scans(spark: SparkSession, options: Namespace) -> None:
    """Train and export a convolutional network on labelled DICOM slices."""
    labels = dicom.read_patient_labels(spark, options.labels)
    splits = [
        examples.from_scans(
            list_files(spark, paths, dicom.SUFFIX), labels, options.side
        )
        for paths in (options.train, options.validation)
    ]
    _train(options, DenseSpec(options.side**2), splits, examples.SCAN_KEY)


def train_lines(spark: SparkSession, options: Namespace) -> None:
    """Fit and export a univariate linear regression per feature from label-last CSV files."""
    workspace = Workspace(spark, options.workspace)
    spec = DenseSpec(options.width, None, "float")
    workspace.store.require_free(options.name, options.version)
    layout = CsvLayout(spec.width, label_type=spec.label_type)
    validated = examples.from_lines(
        read_lines(spark, options.train, ".csv"), layout, spec
    )
    with workspace.accepted(validated, "train") as train_df:
        moments = LineMoments.of(train_df)
    model = fit_univariate_regressions(
        options.name, moments, workspace.store, options.steps, options.rate
    )
    workspace.store.export(model, options.version)


def event_logs(spark: SparkSession, options: Namespace) -> None:
    """Export a workspace's training metrics as event logs for a dashboard."""
    events.write_scalars(
        Workspace(spark, options.workspace).metric_log.read(), options.output
    )


def stop(spark: SparkSession, options: Namespace) -> None:
    """Signal a workspace's training job to finish its current step, checkpoint and export."""
    Workspace(spark, options.workspace).request_stop()


def baselines(spark: SparkSession, options: Namespace) -> None:
    """Evaluate one or all baseline classifiers on label-last CSV files with binary labels."""
    spec = DenseSpec(options.width)

    def load_examples(paths: str) -> DataFrame:
        lines = with_scan_position(read_lines(spark, paths, ".csv"))
        validated = examples.from_lines(lines, CsvLayout(spec.width), spec)
        return write_with_quarantine(
            validated, scratch_folder(spark, "baselines")
        ).accepted

    names = BASELINES if options.index is None else [BASELINES[options.index]]
    train_df = load_examples(options.train)
    validation_df = load_examples(options.validation)
    report = compare_baselines(train_df, validation_df, spec, "scan_pos", names)
    report.select("classifier", "accuracy", "auc").show(truncate=False)


def score_csv(spark: SparkSession, options: Namespace) -> None:
    """Score every line of the input CSV files with the given model version."""
    model = ModelStore(spark, options.store).load(options.name, version=options.version)
    lines = read_lines(spark, options.input, ".csv")
    infer.score_csv_lines(lines, model, options.width, options.output)


def answer_requests(spark: SparkSession, options: Namespace) -> None:
    """Score logged dense and sparse requests using the model specified in each request."""
    requests = spark.read.parquet(options.requests)
    saved_models = ModelStore(spark, options.store).saves()
    serve.serve_dense_requests(requests, saved_models, f"{options.output}/dense")
    serve.serve_sparse_requests(
        requests, saved_models, options.sparse_width, f"{options.output}/sparse"
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each model's latest checkpoint from a table of saved models as the given version."""
    saved_models = spark.read.parquet(options.saves)
    store = ModelStore(spark, options.store)
    report = export_latest_checkpoints(saved_models, store, options.version)
    report.orderBy("model_name").show(options.rows, truncate=False)


def release_next(spark: SparkSession, options: Namespace) -> None:
    """Publish a model's latest checkpoint as its next version and print the version number."""
    checkpoint_store = ModelStore(spark, options.checkpoints)
    serving_store = ModelStore(spark, options.store)
    print(release(checkpoint_store, serving_store, options.name))


def _add_run_options(parser: ArgumentParser, resume: bool) -> None:
    add_arg = parser.add_argument
    add_arg("--version", type=int, default=1, help="the version to export")
    add_arg(
        "--resume",
        action=BooleanOptionalAction,
        default=resume,
        help="from the last checkpoint",
    )


def _add_mode_options(parser: ArgumentParser, text_format: str, resume: bool) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--mode",
        choices=_MODES,
        default="train",
        help="walkthrough: convert, train and score",
    )
    add_arg(
        "--format",
        choices=("tfrecords", text_format),
        default="tfrecords",
        help="of the input",
    )
    add_arg(
        "--suffix",
        help="of the files to take from folders; by default that of the format",
    )
    add_arg("--train", help=PATHS_HELP)
    add_arg("--validation", help=PATHS_HELP)
    add_arg("--data", help=f"for inference, {PATHS_HELP}")
    add_arg("--result", help="for inference, a new folder for the probabilities")
    _add_run_options(parser, resume)
    parser.set_defaults(text_format=text_format)


def _run_mode(
    spark: SparkSession, options: Namespace, spec: Spec, layout: examples.Layout
) -> None:
    workspace = Workspace(spark, options.workspace)
    is_text = options.format != "tfrecords"
    key = examples.LINE_KEY if is_text else examples.RECORD_KEY

    def require_option(name: str) -> str:
        if getattr(options, name) is None:
            raise SystemExit(f"--mode {options.mode} needs --{name}")
        return getattr(options, name)

    def get_suffix(file_format: str) -> str:
        return f".{file_format}" if options.suffix is None else options.suffix

    def load_lines(paths: str) -> DataFrame:
        return read_lines(spark, paths, get_suffix(options.text_format))

    def load_examples(paths: str) -> DataFrame:
        if is_text:
            return examples.from_lines(load_lines(paths), layout, spec)
        return examples.from_records(
            list_files(spark, paths, get_suffix(options.format)), spec
        )

    if options.mode == "train":
        validation_df = (
            load_examples(options.validation) if options.validation else None
        )
        _train(
            options, spec, [load_examples(require_option("train")), validation_df], key
        )
    elif options.mode == "export":
        export_checkpoint(workspace.store, options.name, options.version)
    elif options.mode == "inference":
        model = workspace.store.load(options.name, CHECKPOINT)
        infer.evaluate(
            load_examples(require_option("data")), model, key, require_option("result")
        ).show()
    else:
        splits = load_lines(require_option("train")), load_lines(
            require_option("validation")
        )
        recipe = recipe_from_options(options, spec)
        lines_to_predictions(recipe, layout, *splits, workspace, options.version)


def _train(options: Namespace, spec: Spec, splits: list, key: tuple[str, ...]) -> None:
    workspace = Workspace(splits[0].sparkSession, options.workspace)
    run_kwargs = {"version": options.version, "resume": options.resume}
    train_and_export(
        recipe_from_options(options, spec), *splits, key, workspace, **run_kwargs
    )
