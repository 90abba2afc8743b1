"""Queries that parse raw files, logs and requests into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.operators.history import METRIC_TAGS, TAG_ALIASES, metric_history
from emberfit.operators.images import channel_statistics, parquet_options
from emberfit.plans import tables
from emberfit.plans.tables import read_matching_files, read_table
from emberfit.runtime import scratch_folder, ensure_parallelism, union_all
from emberfit.sources import dicom, events, records, requests, tfrecord
from emberfit.sources.csv import CsvLayout
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.lines import union_matching_lines
from emberfit.sources.quarantine import is_ok, write_with_quarantine
from emberfit.specs import Spec

SCANNED_PATTERNS = (
    "data/biopsy/validation/*.csv",
    "data/*/train/*.csv",
    "data/missing/*.csv",
    "data/biopsy/train/archive.csv",
)


def read_csv_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the biopsy and flower CSV files as fixed-width examples; empty fields default to zero.

    Returns one row per line. The ``status`` column holds any validation error, so that the caller
    can count or inspect invalid rows before dropping them.
    """
    layouts = {
        "biopsy": CsvLayout(tables.BIOPSY.width, "last", default=0.0),
        "flower": CsvLayout(tables.FLOWER.width, "first", default=0.0),
    }
    parsed = union_all(
        layout.parse(
            read_matching_files(spark, data_dir, "text_lines", f"data/{dataset}/**.csv")
        )
        for dataset, layout in layouts.items()
    )
    return parsed.select("file_path", "line_no", "status", "label", "features")


def read_libsvm_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all LIBSVM files as a table of sparse examples, keyed by file and line.

    Use this to prepare raw text for the DataFrame operators. Malformed lines are quarantined.
    """
    lines = read_matching_files(spark, data_dir, "text_lines", "**.libsvm")
    parsed = LibsvmLayout("float", skip_bare_tokens=True).parse(lines)
    return write_with_quarantine(
        parsed, scratch_folder(spark, "examples")
    ).accepted.drop("line_text")


def scan_file_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a list of overlapping glob patterns as one numbered sequence of lines.

    Shows exactly what a job given that list would read, ordered by pattern, then path, then line.
    A file that matches two patterns is read twice.
    """
    lines = read_table(spark, data_dir, "text_lines")
    scanned = union_matching_lines(lines, ",".join(SCANNED_PATTERNS))
    return scanned.select("scan_pos", "entry_no", "file_path", "line_no", "line_text")


def read_dense_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dense TFRecord files, validating each record's width and label type.

    The format has no schema for either, so every record gets a ``status``. A corrupt file is read
    up to its first corrupt frame and then reported.
    """
    return _read_datasets(spark, data_dir, tables.DENSE_DATASETS, "double")


def read_sparse_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sparse TFRecord files, giving each record a ``status`` and an integer label.

    Missing lists default to empty and missing labels to 0. Float labels are truncated toward zero,
    so that the output of both LIBSVM converters is read consistently.
    """
    return _read_datasets(spark, data_dir, tables.SPARSE_DATASETS, "bigint")


def preview_tfrecord_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each TFRecord file exactly as they are stored.

    No validation or defaults are applied, so the result shows what a converter actually wrote. Only
    the head of each file is read.
    """
    return tfrecord.preview_records(
        read_matching_files(spark, data_dir, "record_files", "**.tfrecords")
    )


def verify_tfrecord_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each TFRecord file's first error, and count the records and bytes before and after it.

    Only lengths and checksums are verified, which makes this a cheap check to run before a long
    training job.
    """
    return records.verify_files(
        read_matching_files(spark, data_dir, "record_files", "**.tfrecords")
    )


def read_dicom_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode DICOM scans into a table of patient ids and pixels, quarantining unreadable files.

    Downstream jobs can then use the pixels without decoding again. Returns one row per file with
    the metadata and pixel statistics of the stored slice.
    """
    slices = dicom.read_slices(
        ensure_parallelism(read_table(spark, data_dir, "scan_files"))
    )
    options = parquet_options(dicom.FULL_SLICE_SIDE**2)
    stored = write_with_quarantine(slices, scratch_folder(spark, "slices"), options)
    return channel_statistics(stored.readable, "pixels").select(
        "file_path",
        is_ok().alias("readable"),
        "patient_id",
        "height",
        "width",
        F.col("value_min").cast("int").alias("pixel_min"),
        F.col("value_max").cast("int").alias("pixel_max"),
        F.col("value_sum").cast("bigint").alias("pixel_sum"),
        F.col("weighted_sum").cast("bigint"),
    )


def read_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event log scalars into one long-format table, with their positions in each file.

    Any number of runs can then be compared with ordinary queries. Steps logged again after a
    restart are not deduplicated, and corrupt logs are reported.
    """
    scalars = events.read_scalars(
        ensure_parallelism(read_table(spark, data_dir, "event_files"))
    )
    return write_with_quarantine(
        scalars, scratch_folder(spark, "scalars")
    ).accepted.select(
        "file_path",
        "record_no",
        "value_no",
        "run_name",
        "wall_time",
        "step",
        "tag",
        "metric_value",
    )


def metric_history_from_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the event logs into one row of loss, accuracy and AUC per run and step.

    Use this table to plot learning curves. If a step was logged again after a restart, the latest
    value is kept.
    """
    scalars = events.read_scalars(
        ensure_parallelism(read_table(spark, data_dir, "event_files"))
    )
    metrics_and_errors = scalars.filter(
        ~is_ok() | F.col("tag").isin(*METRIC_TAGS, *TAG_ALIASES)
    )
    return metric_history(
        write_with_quarantine(
            metrics_and_errors, scratch_folder(spark, "scalars")
        ).accepted
    )


def unpack_dense_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON and text prediction requests into one row per example.

    The payloads can then be analysed or rescored like any other table. Retries are deduplicated,
    and malformed requests are quarantined in full.
    """
    request_log = read_table(spark, data_dir, "predict_requests")
    dense_requests = requests.deduplicate_requests(
        request_log, requests.JSON_ROUTE, requests.TEXT_ROUTE
    )
    return _unpack_requests(requests.parse_dense(dense_requests), "features")


def unpack_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the coordinate (COO) tensors in sparse requests into one row per example.

    Coordinates may be in any order. Retries are deduplicated, and requests with inconsistent
    tensors are quarantined in full.
    """
    request_log = read_table(spark, data_dir, "predict_requests")
    sparse_requests = requests.deduplicate_requests(request_log, requests.SPARSE_ROUTE)
    parsed = requests.parse_sparse(sparse_requests, tables.CENSUS.width)
    return _unpack_requests(parsed, "feature_ids", "feature_values")


def _read_datasets(
    spark: SparkSession, data_dir: str, specs: Mapping[str, Spec], label_type: str
) -> DataFrame:
    def read_dataset(dataset: str) -> DataFrame:
        files = read_matching_files(
            spark, data_dir, "record_files", f"records/{dataset}/**.tfrecords"
        )
        examples = tfrecord.read_examples(files, specs[dataset])
        return examples.withColumn("label", F.col("label").cast(label_type))

    return write_with_quarantine(
        union_all(map(read_dataset, specs)), scratch_folder(spark, "examples")
    ).readable


def _unpack_requests(parsed: DataFrame, *features: str) -> DataFrame:
    columns = ["request_id", "pos", "example_key", *features]
    examples = requests.explode_examples(parsed).select(*columns, "status", "body")
    stored = write_with_quarantine(
        examples, scratch_folder(parsed.sparkSession, "requests")
    )
    return stored.accepted.select(columns)
