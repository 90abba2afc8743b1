"""Format conversions. Each query writes files, reads them back and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.jobs import convert
from emberfit.jobs.examples import Layout
from emberfit.operators.images import channel_statistics
from emberfit.plans.tables import (
    EXAMPLE_KEY,
    FLOWER,
    read_dataset,
    read_matching_files,
    read_table,
)
from emberfit.runtime import scratch_folder, ensure_parallelism
from emberfit.sources.csv import SUFFIX, CsvLayout
from emberfit.sources.files import load_files
from emberfit.sources.libsvm import LibsvmLayout, write_libsvm
from emberfit.sources.tfrecord import read_features
from emberfit.sources.writers import WriteResult

_DENSE_FEATURES = {"features": ("features", "float")}
_SPARSE_FEATURES = {
    "feature_ids": ("ids", "int64"),
    "feature_values": ("values", "float"),
}


def convert_csv_to_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each label-last biopsy CSV file to a TFRecord file with integer labels.

    This avoids text parsing during training. Each output file keeps its source name, plus
    ``.tfrecords``, and its line order, so records can be traced to their source. Lines with
    non-numeric fields are rejected.
    """
    return _round_trip_files(spark, data_dir, "data/biopsy/**.csv", CsvLayout())


def convert_regression_csv_to_tfrecords(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Convert each housing CSV file to a TFRecord file with the price as a float label.

    The header, the id column and any fields after the price are only meant for human readers, so
    they are dropped.
    """
    layout = CsvLayout(
        13, label_type="float", header=True, leading_fields=1, trailing_fields=None
    )
    return _round_trip_files(spark, data_dir, "data/housing/**.csv", layout)


def convert_libsvm_to_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each census LIBSVM file to a TFRecord file of sparse examples, in line order.

    Parsing is strict because the input is expected to be clean: a line is rejected if any feature
    token lacks a colon. Feature ids are stored unchanged.
    """
    return _round_trip_files(spark, data_dir, "data/census/**.libsvm", LibsvmLayout())


def convert_label_first_csv_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all label-first flower CSV files to one sharded dataset with float labels.

    Source file names and order are not preserved, which avoids a shuffle and suits bulk data.
    The dataset is written atomically.
    """
    layout = CsvLayout(label_position="first", label_type="float")
    return _round_trip_shards(spark, data_dir, "data/flower/**.csv", layout)


def convert_libsvm_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all LIBSVM files to one sharded dataset with float labels, without a shuffle.

    Tokens without a colon, such as trailing comments, are skipped. Lines with a malformed
    ``id:value`` are still rejected.
    """
    layout = LibsvmLayout("float", skip_bare_tokens=True)
    return _round_trip_shards(spark, data_dir, "**.libsvm", layout)


def convert_dicom_to_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each DICOM slice as a CSV line containing the patient's label and the pixel values.

    This makes the scans readable by tools without DICOM support. Returns one row per scan with its
    status (``written``, ``unlabelled`` or ``unreadable``) and an MD5 digest of the written line.
    """
    result = _scans_to_csv(spark, data_dir)
    line = F.btrim(F.col("file_bytes").cast("string"), F.lit("\n"))
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    written = load_files(result.files).select(
        F.regexp_replace("file_path", r"\.csv\z", "").alias("file_path"),
        F.lit("written").alias("status"),
        "patient_id",
        F.substring_index(line, ",", 1).cast("bigint").alias("label"),
        comma_count.cast("bigint").alias("pixel_count"),
        F.md5(line).alias("line_md5"),
    )
    status = F.when(F.col("status") == "unlabelled", "unlabelled").otherwise(
        "unreadable"
    )
    rejected = result.rejected.withColumn("status", status)
    return written.unionByName(rejected, allowMissingColumns=True)


def convert_dicom_to_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert labelled DICOM slices to TFRecord training files via intermediate CSV.

    Each record holds a whole image, so it is summarized by its length and two checksums that detect
    missing or reordered pixels.
    """
    csv_files = _scans_to_csv(spark, data_dir).files
    files = convert.image_lines_to_tfrecords(
        csv_files, scratch_folder(spark, "slice-records")
    ).files
    records = _read_tfrecords(files, "float", _DENSE_FEATURES).withColumn(
        "feature_count", F.size("features")
    )
    return channel_statistics(records, "features").select(
        "file_path",
        "label",
        F.col("feature_count").cast("bigint"),
        F.col("value_sum").cast("bigint").alias("feature_sum"),
        F.col("weighted_sum").cast("bigint"),
    )


def split_to_train_test_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the valid flower examples and write an exact 90/10 split to two CSV directories.

    Use this when split sizes must be exact, and ``split_by_key`` when assignments must stay stable
    as the data grows. Returns each example with its shuffled position and split.
    """
    examples = FLOWER.labelled(read_dataset(spark, data_dir, "flower")).drop("split")
    split_df = convert.split_to_csv(
        examples, EXAMPLE_KEY, scratch_folder(spark, "split")
    )
    return split_df.select("example_id", "shuffled_pos", "side", "label", "features")


def split_and_convert_to_tfrecords(
    spark: SparkSession, data_dir: str, fraction: float = 0.9, seed: int = 0
) -> DataFrame:
    """Shuffle and split the valid flower examples into CSV files, then convert them to TFRecord.

    This is the end-to-end pipeline from loaded examples to training files. Returns the records
    of both splits.
    """
    examples = FLOWER.labelled(read_dataset(spark, data_dir, "flower")).drop("split")
    output_dir = scratch_folder(spark, "prepared")
    layout = CsvLayout(FLOWER.width, "first", "float")
    convert.split_to_csv(examples, EXAMPLE_KEY, f"{output_dir}/text", fraction, seed)
    result = convert.folder_to_tfrecords(
        spark, f"{output_dir}/text", SUFFIX, layout, f"{output_dir}/records"
    )
    split_name = F.substring_index("file_path", "/", 1).alias("side")
    return _read_tfrecords(result.files, "float", _DENSE_FEATURES).select(
        split_name, "label", "features"
    )


def export_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse examples as LIBSVM text, partitioned by dataset and split.

    This makes them readable by tools without Parquet support. Examples that cannot round-trip
    because of a missing label, a missing id or a missing or non-finite value are skipped.
    """
    examples = ensure_parallelism(read_table(spark, data_dir, "sparse_examples"))
    lines = write_libsvm(
        examples, scratch_folder(spark, "libsvm"), ["dataset", "split"]
    )
    parsed = LibsvmLayout().parse(lines.withColumn("written", F.col("line_text")))
    return parsed.selectExpr(
        "dataset",
        "split",
        "written AS line_text",
        "label",
        "feature_ids",
        "feature_values",
    )


def _round_trip_files(
    spark: SparkSession, data_dir: str, pattern: str, layout: Layout
) -> DataFrame:
    lines = read_matching_files(spark, data_dir, "text_lines", pattern)
    files = convert.lines_to_tfrecords(
        lines, layout, scratch_folder(spark, "records")
    ).files
    return _read_tfrecords(files, layout.label_type, _get_feature_spec(layout))


def _round_trip_shards(
    spark: SparkSession, data_dir: str, pattern: str, layout: Layout
) -> DataFrame:
    lines = read_matching_files(spark, data_dir, "text_lines", pattern)
    files = convert.examples_to_shards(
        layout.parse(lines), scratch_folder(spark, "shards")
    )
    return _read_tfrecords(files, layout.label_type, _get_feature_spec(layout)).drop(
        "file_path", "record_no"
    )


def _scans_to_csv(spark: SparkSession, data_dir: str) -> WriteResult:
    scans = ensure_parallelism(read_table(spark, data_dir, "scan_files"))
    labels = read_table(spark, data_dir, "patient_labels")
    return convert.scans_to_csv(scans, labels, scratch_folder(spark, "slice-lines"))


def _get_feature_spec(layout: Layout) -> dict:
    return _DENSE_FEATURES if isinstance(layout, CsvLayout) else _SPARSE_FEATURES


def _read_tfrecords(files: DataFrame, label_type: str, features: dict) -> DataFrame:
    records = read_features(files, {"label": ("label", label_type)} | features)
    return records.select(
        "file_path", "record_no", F.get("label", 0).alias("label"), *features
    )
