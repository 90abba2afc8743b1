"""Read and write dense and sparse examples as TFRecord files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import is_finite, or_empty
from emberfit.sources.example_codec import VALUE_TYPES, decode_examples, encode_examples
from emberfit.sources.frames import frame
from emberfit.sources.quarantine import (
    REJECTION_COLUMN,
    apply_checks,
    is_ok,
    mask_columns_by_status,
)
from emberfit.sources.records import read_records
from emberfit.sources.writers import (
    WriteResult,
    write_ordered_files,
    write_shards,
    write_whole_files,
)
from emberfit.specs import DenseSpec, SparseSpec, Spec, feature_columns

SUFFIX = ".tfrecords"

# Maps each DataFrame column to its feature name in the serialized Example.
_FEATURE_NAMES_BY_COLUMN = {
    "label": "label",
    "features": "features",
    "feature_ids": "ids",
    "feature_values": "values",
}


def read_features(
    files: DataFrame, feature_specs: dict[str, tuple[str, str]], **options
) -> DataFrame:
    """Decode the selected features of each Example, as stored, into array columns.

    ``feature_specs`` maps a column to a feature name and type (``bytes``, ``float`` or ``int64``).
    The column is null if the feature is missing or has another type; ``<column>_mistyped``
    distinguishes the two. ``decoded`` is false if the payload is not a valid Example. See
    :func:`emberfit.sources.records.read_records` for the other columns and ``options``.
    """
    fields = {"decoded": pa.bool_()}
    for column, (_, dtype) in feature_specs.items():
        fields |= {
            column: pa.list_(VALUE_TYPES[dtype]),
            f"{column}_mistyped": pa.bool_(),
        }
    decode = partial(decode_examples, list(feature_specs.values()))
    return read_records(files, decode, pa.schema(fields), **options)


def read_examples(files: DataFrame, spec: Spec) -> DataFrame:
    """Read and validate records, keyed by ``file_path``, ``record_no`` and ``entry_no`` if present.

    Shapes and types are validated against ``spec``; label and id ranges are not.
    """
    read_fn = _read_sparse if isinstance(spec, SparseSpec) else _read_dense
    keep = [name for name in files.columns if name == "entry_no"]
    parsed_columns = ["label", *spec.feature_columns]
    records = mask_columns_by_status(read_fn(files, spec, keep), parsed_columns)
    return records.select(*keep, "file_path", "record_no", "status", *parsed_columns)


def preview_records(files: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` records of each file, dense or sparse, without spec validation."""
    feature_specs = {
        "whole_label": ("label", "int64"),
        "float_label": ("label", "float"),
        "features": ("features", "float"),
        "feature_ids": ("ids", "int64"),
        "feature_values": ("values", "float"),
    }
    labels = [
        F.col(name).cast("array<double>") for name in ("whole_label", "float_label")
    ]
    records = read_features(files, feature_specs, first=count).filter(is_ok())
    return records.withColumn("labels", F.coalesce(*labels)).select(
        "file_path",
        "record_no",
        "decoded",
        "labels",
        "features",
        "feature_ids",
        "feature_values",
    )


def write_example_shards(examples: DataFrame, folder: str) -> WriteResult:
    """Write one file per partition, storing integer labels as int64 and all others as float.

    No record is written for rows with a ``rejection`` or a null label.
    """
    return write_shards(
        _to_storage_columns(examples), folder, SUFFIX, _serialize_examples
    )


def write_example_files(
    df: DataFrame,
    folder: str,
    order_by: str,
    to_examples: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> WriteResult:
    """Write one TFRecord file per ``file_path``, sorted by ``order_by``, even if it has no records.

    ``to_examples`` converts raw rows, such as text lines, to examples after sorting. Records are
    encoded as in :func:`write_example_shards`.
    """

    def prepare(sorted_df: DataFrame) -> DataFrame:
        return _to_storage_columns(to_examples(sorted_df), "file_path", order_by)

    return write_ordered_files(df, folder, order_by, _serialize_examples, prepare)


def write_single_example_files(examples: DataFrame, folder: str) -> WriteResult:
    """Write one TFRecord file per example without a shuffle. Each ``file_path`` must be unique."""
    return write_whole_files(
        _to_storage_columns(examples, "file_path"), folder, _serialize_examples
    )


def _serialize_examples(batch: pa.RecordBatch) -> pa.BinaryArray:
    """Serialize each row as a framed Example. Expects list columns named after stored features."""
    features = {
        name: batch[name]
        for name in _FEATURE_NAMES_BY_COLUMN.values()
        if name in batch.schema.names
    }
    return pc.if_else(batch["label"].is_valid(), frame(encode_examples(features)), b"")


def _to_storage_columns(examples: DataFrame, *keep: str) -> DataFrame:
    """Alias label and feature arrays to stored names, nulling them on rejected/unlabelled rows."""
    should_write = F.col("label").isNotNull()
    if REJECTION_COLUMN in examples.columns:
        should_write, keep = should_write & F.col(REJECTION_COLUMN).isNull(), (
            *keep,
            REJECTION_COLUMN,
        )
    arrays = {"label": F.array("label")} | {
        name: F.col(name) for name in feature_columns(examples)
    }
    storage_columns = (
        F.when(should_write, arrays[name]).alias(_FEATURE_NAMES_BY_COLUMN[name])
        for name in arrays
    )
    return examples.select(*keep, *storage_columns)


def _read_dense(files: DataFrame, spec: DenseSpec, keep: list[str]) -> DataFrame:
    feature_specs = {
        "labels": ("label", spec.label_type),
        "features": ("features", "float"),
    }
    label = _extract_scalar_label(optional=spec.label_type == "int64")
    return apply_checks(
        read_features(files, feature_specs, keep=keep).withColumn("label", label),
        undecodable=F.col("decoded"),
        bad_features=spec.has_valid_features(),
        bad_label=is_finite(F.col("label")),
    )


def _read_sparse(files: DataFrame, spec: SparseSpec, keep: list[str]) -> DataFrame:
    feature_specs = {
        "labels": ("label", spec.label_type),
        "feature_ids": ("ids", "int64"),
        "feature_values": ("values", "float"),
    }
    label = _extract_scalar_label(optional=True)
    if spec.label_type == "float":
        label = F.when(
            (label >= -(2.0**63)) & (label < 2.0**63), label.try_cast("bigint")
        )
    filled_features = {name: or_empty(name) for name in spec.feature_columns}
    type_mismatch = F.col("feature_ids_mistyped") | F.col("feature_values_mistyped")
    return apply_checks(
        read_features(files, feature_specs, keep=keep).withColumns(
            filled_features | {"label": label}
        ),
        undecodable=F.col("decoded"),
        bad_entries=~type_mismatch
        & spec.has_paired_entries()
        & spec.has_finite_values(),
        bad_label=F.col("label").isNotNull(),
    )


def _extract_scalar_label(optional: bool) -> Column:
    """Return the single value in ``labels``, 0 if an ``optional`` label is missing, else null."""
    label = F.when(F.array_size("labels") == 1, F.get("labels", 0))
    is_missing = F.col("labels").isNull() & ~F.col("labels_mistyped")
    return label.when(is_missing, 0) if optional else label
