"""Schemas, dataset specs and readers for the input tables.

- ``text_lines``: the lines of CSV and LIBSVM files under ``data/<dataset>/<split>/``.
- ``record_files``, ``event_files``, ``scan_files``: whole TFRecord, event and DICOM files.
- ``patient_labels``: the lines of the label file for the scans; later lines override earlier ones.
- ``photos``: decoded images of any size.
- ``dense_examples``, ``sparse_examples``: examples that are loaded but not yet validated.
- ``soft_examples``: flower examples with soft labels (a target probability per class).
- ``saved_models``: one row per export or checkpoint, including partially written ones.
- ``feature_weights``: the advert model's per-feature weights, too large to store with the model.
- ``predict_requests``: the prediction service's request log; retries appear as duplicate rows.
- ``eval_outputs``: the logits of every example that a training run has evaluated.
- ``lineitem``: order line items, used as a generic table of scalar columns.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.text import matches_glob
from emberfit.models.model import EXPORT, WEIGHTS_LOCATION
from emberfit.runtime import ensure_parallelism
from emberfit.sources.files import create_stream_reader
from emberfit.sources.requests import REQUEST_SCHEMA
from emberfit.specs import DenseSpec, SparseSpec

SCHEMAS = {
    "text_lines": "file_path string, line_no bigint, line_text string",
    "record_files": "file_path string, file_bytes binary",
    "event_files": "file_path string, run_name string, file_bytes binary",
    "scan_files": "file_path string, file_bytes binary",
    "patient_labels": "line_no bigint, patient_id string, cancer int",
    "photos": "photo_id bigint, height int, width int, channels int, pixels array<smallint>",
    "dense_examples": (
        "example_id bigint, dataset string, split string, features array<float>, label double"
    ),
    "sparse_examples": (
        "example_id bigint, dataset string, split string, feature_ids array<bigint>, "
        "feature_values array<float>, label bigint"
    ),
    "soft_examples": (
        "example_id bigint, split string, features array<float>, soft_label array<float>"
    ),
    "saved_models": (
        "model_path string, model_name string, stage string, model_version bigint, "
        "complete boolean, dataset string, kind string, class_names array<string>, "
        "tensors array<struct<tensor_name: string, shape: array<int>, weights: array<float>>>"
    ),
    "feature_weights": "feature_no bigint, wide_row array<float>, layer0_row array<float>",
    "predict_requests": REQUEST_SCHEMA,
    "eval_outputs": (
        "output_id bigint, run_id bigint, model_name string, step bigint, split string, "
        "evaluated_at timestamp, label double, logits array<float>, soft_label array<float>"
    ),
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double"
    ),
}

BIOPSY = DenseSpec(width=9, classes=2, label_type="int64")
FLOWER = DenseSpec(width=4, classes=3, label_type="float")
HOUSING = DenseSpec(width=13, classes=None, label_type="float")
CENSUS = SparseSpec(width=124, classes=2, label_type="int64")
ADVERT = SparseSpec(width=1 << 40, classes=2, label_type="float")

DENSE_DATASETS = {"biopsy": BIOPSY, "flower": FLOWER, "housing": HOUSING}
SPARSE_DATASETS = {"census": CENSUS, "advert": ADVERT}
DATASETS = DENSE_DATASETS | SPARSE_DATASETS

# Exports of this model use ``feature_weights`` as their weight table.
ADVERT_MODEL = "advert_wide_deep"

SPLITS = ("train", "validation")
EXAMPLE_KEY = ("example_id",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. ``<name>.parquet`` may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported models, adding the weight table location for those that have one."""
    exports = read_table(spark, data_dir, "saved_models").filter(
        F.col("stage") == EXPORT
    )
    weights_path = F.when(
        F.col("model_name") == ADVERT_MODEL, f"{data_dir}/feature_weights.parquet"
    )
    return exports.withColumn(WEIGHTS_LOCATION, weights_path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Uses a glob, as streaming sources reject a single-file path."""
    return create_stream_reader(spark, SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_matching_files(
    spark: SparkSession, data_dir: str, name: str, *patterns: str
) -> DataFrame:
    """Read the rows whose ``file_path`` matches any glob, partitioned for parallel parsing."""
    path_filters = (matches_glob(F.col("file_path"), pattern) for pattern in patterns)
    return ensure_parallelism(
        read_table(spark, data_dir, name).filter(reduce(or_, path_filters))
    )


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read all examples of a dataset without validating them."""
    table_name = "dense_examples" if dataset in DENSE_DATASETS else "sparse_examples"
    return (
        read_table(spark, data_dir, table_name)
        .filter(F.col("dataset") == dataset)
        .drop("dataset")
    )


def read_labelled_splits(
    spark: SparkSession, data_dir: str, dataset: str
) -> list[DataFrame]:
    """Return the train and validation splits of a dataset's valid, labelled examples."""
    examples = DATASETS[dataset].labelled(read_dataset(spark, data_dir, dataset))
    return [examples.filter(F.col("split") == split).drop("split") for split in SPLITS]
