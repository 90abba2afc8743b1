"""Commands that convert, validate and inspect data."""

from __future__ import annotations

import math
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from emberfit.cli.options import PATHS_HELP, add_command
from emberfit.jobs import convert
from emberfit.jobs.examples import LINE_KEY
from emberfit.operators import conform, history, images
from emberfit.runtime import cached
from emberfit.sources import csv, dicom, events, libsvm, records, tfrecord
from emberfit.sources.files import list_files, relative_to
from emberfit.sources.folders import publish_folder_distributed
from emberfit.sources.lines import read_lines
from emberfit.sources.quarantine import is_ok, quarantined, write_with_quarantine
from emberfit.specs import LABEL_TYPES, DenseSpec, SparseSpec

_INPUT_OUTPUT_ARGS = {"input": "folder or file to read", "output": "folder to write"}
_TABLE_OUTPUT_ARGS = {"table": "Parquet table to read", "output": "new folder to write"}


def add_commands(subparsers) -> None:
    """Register the data subcommands."""
    _add_csv_options(
        add_command(subparsers, csv_to_tfrecords, **_INPUT_OUTPUT_ARGS),
        label_position="last",
    )
    add_command(subparsers, csv_to_shards, **_INPUT_OUTPUT_ARGS)

    add_arg = add_command(
        subparsers, libsvm_to_tfrecords, **_INPUT_OUTPUT_ARGS
    ).add_argument
    add_arg(
        "--label-type",
        choices=LABEL_TYPES,
        default="int64",
        help="how labels are stored",
    )
    add_arg(
        "--skip-bare-tokens", action="store_true", help="ignore tokens without a colon"
    )
    add_command(subparsers, libsvm_to_shards, **_INPUT_OUTPUT_ARGS)

    scan_args = {
        "input": "folder of scans",
        "labels": "CSV file of id,cancer",
        "output": "CSV folder",
    }
    add_arg = add_command(subparsers, dicom_to_csv, **scan_args).add_argument
    add_arg("--records", help="also convert the lines to TFRecord files in this folder")
    add_command(subparsers, read_dicom, **_INPUT_OUTPUT_ARGS)

    parser = add_command(subparsers, split_csv, **_INPUT_OUTPUT_ARGS)
    parser.add_argument(
        "--fraction", type=float, default=0.9, help="share of the train side"
    )
    parser.add_argument("--seed", type=int, default=0, help="decides the shuffle")
    _add_csv_options(parser, label_position="first")

    add_arg = add_command(subparsers, export_libsvm, **_TABLE_OUTPUT_ARGS).add_argument
    add_arg(
        "--partition-by",
        nargs="*",
        default=[],
        help="columns that each get a level of folders",
    )

    add_arg = add_command(
        subparsers, conform_examples, **_TABLE_OUTPUT_ARGS
    ).add_argument
    add_arg(
        "datasets",
        nargs="+",
        help="name:width:classes, with 0 classes for a regression",
    )
    add_arg(
        "--strict", action="store_true", help="fail on any bad row, and write nothing"
    )

    add_arg = add_command(
        subparsers, resize_pictures, **_TABLE_OUTPUT_ARGS
    ).add_argument
    add_arg(
        "--size",
        type=int,
        nargs=3,
        default=[224, 224, 3],
        help="height, width and channels",
    )
    add_arg("--mean", type=float, default=117.0, help="subtracted from each pixel")
    add_arg(
        "--deviation",
        type=float,
        default=1.0,
        help="each pixel is then divided by this",
    )

    add_arg = add_command(subparsers, preview, paths=PATHS_HELP).add_argument
    add_arg("--records", type=int, default=10, help="records per file")
    add_arg("--rows", type=int, default=100, help="rows to print")
    add_arg = add_command(subparsers, verify, paths=PATHS_HELP).add_argument
    add_arg("--report", help="new folder for a table of all files")
    add_arg("--rows", type=int, default=100, help="damaged files to print")
    add_command(subparsers, metric_history, **_INPUT_OUTPUT_ARGS)


def csv_to_tfrecords(spark: SparkSession, options: Namespace) -> None:
    """Convert each CSV file to a TFRecord file."""
    convert.folder_to_tfrecords(
        spark, options.input, csv.SUFFIX, _csv_layout(options), options.output
    )


def csv_to_shards(spark: SparkSession, options: Namespace) -> None:
    """Convert label-first CSV files to one sharded TFRecord dataset with float labels."""
    layout = csv.CsvLayout(label_position="first", label_type="float")
    lines = read_lines(spark, options.input, csv.SUFFIX)
    convert.examples_to_shards(layout.parse(lines), options.output)


def libsvm_to_tfrecords(spark: SparkSession, options: Namespace) -> None:
    """Convert each LIBSVM file to a TFRecord file."""
    layout = libsvm.LibsvmLayout(options.label_type, options.skip_bare_tokens)
    convert.folder_to_tfrecords(
        spark, options.input, libsvm.SUFFIX, layout, options.output
    )


def libsvm_to_shards(spark: SparkSession, options: Namespace) -> None:
    """Convert LIBSVM files to one sharded TFRecord dataset with float labels, skipping bare tokens."""
    layout = libsvm.LibsvmLayout("float", skip_bare_tokens=True)
    lines = read_lines(spark, options.input, libsvm.SUFFIX)
    convert.examples_to_shards(layout.parse(lines), options.output)


def dicom_to_csv(spark: SparkSession, options: Namespace) -> None:
    """Convert each labelled DICOM slice to a CSV line containing its label and pixels."""
    scans = list_files(spark, options.input, dicom.SUFFIX)
    labels = dicom.read_patient_labels(spark, options.labels)
    lines = convert.scans_to_csv(
        relative_to(scans, options.input), labels, options.output
    ).files
    if options.records:
        convert.image_lines_to_tfrecords(lines, options.records)


def read_dicom(spark: SparkSession, options: Namespace) -> None:
    """Decode DICOM files into a Parquet table of pixel arrays."""
    slices = dicom.read_slices(list_files(spark, options.input, dicom.SUFFIX))
    write_with_quarantine(
        slices, options.output, images.parquet_options(dicom.FULL_SLICE_SIDE**2)
    )


def split_csv(spark: SparkSession, options: Namespace) -> None:
    """Shuffle CSV examples and write an exact train/test split as label-first CSV."""
    lines = read_lines(spark, options.input, csv.SUFFIX)
    with cached(_csv_layout(options).parse(lines)) as parsed:
        examples = parsed.filter(is_ok())
        key_cols = ["entry_no", *LINE_KEY]
        convert.split_to_csv(
            examples, key_cols, options.output, options.fraction, options.seed
        )
        convert.write_rejected_rows(parsed, options.output)


def export_libsvm(spark: SparkSession, options: Namespace) -> None:
    """Write a table of sparse examples as LIBSVM text."""
    libsvm.write_libsvm(
        spark.read.parquet(options.table), options.output, options.partition_by
    )


def conform_examples(spark: SparkSession, options: Namespace) -> None:
    """Validate a table of examples against each dataset's feature and class counts."""
    examples = spark.read.parquet(options.table)
    spec_cls = SparseSpec if "feature_ids" in examples.columns else DenseSpec
    spec_fields = (dataset.rsplit(":", 2) for dataset in options.datasets)
    specs = {
        name: spec_cls(int(width), int(classes) or None)
        for name, width, classes in spec_fields
    }
    validated = conform.conform(examples, specs)
    if options.strict:
        conform.require_all_ok(validated)
    write_with_quarantine(validated, options.output)


def resize_pictures(spark: SparkSession, options: Namespace) -> None:
    """Resize and normalise a table of images to match a model's input."""
    validated = images.validate_images(
        spark.read.parquet(options.table), channels=options.size[2]
    )
    resized = images.resize(validated, *options.size, options.mean, options.deviation)
    write_with_quarantine(
        resized, options.output, images.parquet_options(math.prod(options.size))
    )


def preview(spark: SparkSession, options: Namespace) -> None:
    """Print the first records of each TFRecord file."""
    first_records = tfrecord.preview_records(
        list_files(spark, options.paths, tfrecord.SUFFIX), options.records
    )
    first_records.orderBy("file_path", "record_no").show(options.rows, truncate=200)


def verify(spark: SparkSession, options: Namespace) -> int:
    """List truncated or corrupt TFRecord files and exit with status 1 if any are found."""
    files = list_files(spark, options.paths, tfrecord.SUFFIX)
    with cached(records.verify_files(files)) as results:
        if options.report:
            results.write.parquet(options.report)
        corrupt_files = results.filter(~is_ok())
        corrupt_files.orderBy("file_path").show(options.rows, truncate=False)
        return 0 if corrupt_files.isEmpty() else 1


def metric_history(spark: SparkSession, options: Namespace) -> None:
    """Convert the event logs in a folder of runs to tables of scalars and per-step metrics."""
    raw_scalars = events.read_scalars(events.list_event_files(spark, options.input))
    with (
        publish_folder_distributed(spark, options.output) as staging_dir,
        quarantined(raw_scalars, f"{staging_dir}/damaged") as scalars,
    ):
        scalars.write.parquet(f"{staging_dir}/scalars")
        history.metric_history(scalars).write.parquet(f"{staging_dir}/history")


def _add_csv_options(parser: ArgumentParser, label_position: str) -> None:
    add_arg = parser.add_argument_group("layout").add_argument
    add_arg("--width", type=int, help="number of features; any if left out")
    add_arg(
        "--label-position",
        choices=("first", "last"),
        default=label_position,
        help="in a line",
    )
    add_arg(
        "--label-type",
        choices=LABEL_TYPES,
        default="int64",
        help="how labels are stored",
    )
    add_arg(
        "--default",
        type=float,
        help="value of an empty field, which otherwise rejects its line",
    )
    add_arg("--header", action="store_true", help="skip the first line of each file")
    add_arg(
        "--leading-fields", type=int, default=0, help="fields to skip, such as an id"
    )
    add_arg(
        "--ignore-trailing", action="store_true", help="allow fields after the example"
    )


def _csv_layout(options: Namespace) -> csv.CsvLayout:
    return csv.CsvLayout(
        width=options.width,
        label_position=options.label_position,
        label_type=options.label_type,
        default=options.default,
        header=options.header,
        leading_fields=options.leading_fields,
        trailing_fields=None if options.ignore_trailing else 0,
    )
