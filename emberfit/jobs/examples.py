"""Parse files into examples validated against a model spec, for training or evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.operators.images import resize
from emberfit.operators.labels import attach_labels, get_latest_labels
from emberfit.sources.csv import CsvLayout
from emberfit.sources.dicom import read_slices
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.quarantine import apply_checks, mask_columns_by_status
from emberfit.sources.tfrecord import read_examples
from emberfit.specs import Spec

Layout = CsvLayout | LibsvmLayout

LINE_KEY = ("file_path", "line_no")
RECORD_KEY = ("file_path", "record_no")
SCAN_KEY = ("file_path",)


def from_lines(lines: DataFrame, layout: Layout, spec: Spec) -> DataFrame:
    """Parse and validate text lines. ``1.0`` is a valid class label, but ``1.5`` is not."""
    return _validate_against_spec(layout.parse(lines), spec)


def from_records(files: DataFrame, spec: Spec) -> DataFrame:
    """Read and validate TFRecord examples. Float class labels are truncated toward zero."""
    return _validate_against_spec(
        _with_class_label(read_examples(files, spec), spec), spec
    )


def labelled_slices(scans: DataFrame, patient_labels: DataFrame) -> DataFrame:
    """Read and validate each DICOM slice, and join it to the last label listed for its patient."""
    return mask_columns_by_status(
        _with_patient_label(read_slices(scans), patient_labels), ["pixels"]
    )


def from_scans(
    scans: DataFrame, patient_labels: DataFrame, image_size: int
) -> DataFrame:
    """Build two-class examples from labelled slices, mean-pooled to ``image_size`` per side."""
    # Resize first so that joining a large label table does not shuffle the full-size slices.
    resized = resize(read_slices(scans), image_size, image_size, blend=True)
    slices = _with_patient_label(resized, patient_labels)
    return mask_columns_by_status(
        apply_checks(slices, unknown_class=F.col("label").isin(0, 1)), ["features"]
    )


def _with_patient_label(slices: DataFrame, patient_labels: DataFrame) -> DataFrame:
    labels = get_latest_labels(
        patient_labels, on="patient_id", label="cancer", order="line_no"
    )
    return attach_labels(slices, labels, "patient_id", SCAN_KEY)


def _validate_against_spec(examples: DataFrame, spec: Spec) -> DataFrame:
    examples = apply_checks(
        examples,
        features_out_of_range=spec.has_valid_features(),
        unknown_class=spec.has_valid_label(),
    )
    return _with_class_label(examples, spec)


def _with_class_label(examples: DataFrame, spec: Spec) -> DataFrame:
    if not spec.classes:
        return examples
    return examples.withColumn("label", F.col("label").try_cast("bigint"))
