"""Convert raw files to the input formats used for training.

Each converter parses and writes in a single pass. Converters that write one output file per input
file can be rerun on the same output folder, overwriting it file by file. Each run writes its
rejected rows to a separate folder under ``_rejected``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.batches import limit_arrow_batch_size
from emberfit.jobs.examples import Layout, labelled_slices
from emberfit.operators.sampling import TEST, TRAIN, split_exactly
from emberfit.runtime import truncate_lineage
from emberfit.sources import csv, tfrecord
from emberfit.sources.files import list_files, load_files, relative_to
from emberfit.sources.folders import publish_folder_distributed
from emberfit.sources.lines import read_lines
from emberfit.sources.quarantine import is_ok, with_rejection, write_with_quarantine
from emberfit.sources.writers import WriteResult, write_whole_files

_IMAGE_CSV_LAYOUT = csv.CsvLayout(label_position="first", label_type="float")


def lines_to_tfrecords(
    lines: DataFrame, layout: Layout, folder: str, input_files: DataFrame | None = None
) -> WriteResult:
    """Write each text file's valid lines, in order, to ``<file_path>.tfrecords`` in ``folder``.

    A file with no valid lines produces an empty output file. An empty input file does too, provided
    it is listed in ``input_files``.
    """

    def parse(sorted_lines: DataFrame) -> DataFrame:
        return _append_path_suffix(
            with_rejection(layout.parse(sorted_lines)), tfrecord.SUFFIX
        )

    result = _write_rejection_report(
        tfrecord.write_example_files(lines, folder, "line_no", parse), folder
    )
    if input_files is None:
        if not (isinstance(layout, csv.CsvLayout) and layout.header):
            return result
        input_files = lines.filter(F.col("line_no") == 1)
    expected_files = _append_path_suffix(
        input_files.select("file_path").distinct(), tfrecord.SUFFIX
    )
    missing_files = expected_files.join(result.files, "file_path", "left_anti")
    empty_outputs = write_whole_files(
        missing_files, folder, lambda files: pa.repeat(b"", len(files))
    )
    return WriteResult(result.files.unionByName(empty_outputs.files), result.rejected)


def folder_to_tfrecords(
    spark: SparkSession, path: str, suffix: str, layout: Layout, folder: str
) -> WriteResult:
    """Run :func:`lines_to_tfrecords` on ``suffix`` files under ``path``, keeping relative paths."""
    input_files = list_files(spark, path, suffix)
    lines = read_lines(spark, path, suffix, input_files)
    return lines_to_tfrecords(
        relative_to(lines, path), layout, folder, relative_to(input_files, path)
    )


def examples_to_shards(examples: DataFrame, folder: str) -> DataFrame:
    """Write valid examples as one TFRecord dataset, without a shuffle, and return its file listing.

    The folder is published atomically. Fails if it already exists and is not empty.
    """
    spark = examples.sparkSession
    with publish_folder_distributed(spark, folder) as staging_dir:
        result = _write_rejection_report(
            tfrecord.write_example_shards(with_rejection(examples), staging_dir),
            staging_dir,
        )
    location = F.concat(F.lit(f"{storage.resolve_uri(spark, folder)}/"), "file_path")
    return result.files.withColumn("location", location)


def scans_to_csv(
    scans: DataFrame, patient_labels: DataFrame, folder: str
) -> WriteResult:
    """Write each labelled DICOM slice to ``<file_path>.csv`` as one line of label and pixels."""
    slices = labelled_slices(scans, patient_labels)
    files = _append_path_suffix(
        with_rejection(slices, "file_path", "status", "patient_id"), csv.SUFFIX
    )
    result = write_whole_files(
        files, folder, csv.render_pixel_lines, keep=["patient_id"]
    )
    return _write_rejection_report(result, folder)


def image_lines_to_tfrecords(files: DataFrame, folder: str) -> WriteResult:
    """Convert the single-line files from :func:`scans_to_csv` to TFRecord, without a shuffle."""
    limit_arrow_batch_size(files.sparkSession)
    text = F.btrim(F.col("file_bytes").cast("string"), F.lit("\n")).alias("line_text")
    lines = load_files(files).select("file_path", F.lit(1).alias("line_no"), text)
    examples = _append_path_suffix(
        with_rejection(_IMAGE_CSV_LAYOUT.parse(lines)), tfrecord.SUFFIX
    )
    return _write_rejection_report(
        tfrecord.write_single_example_files(examples, folder), folder
    )


def split_to_csv(
    examples: DataFrame,
    key: Sequence[str],
    folder: str,
    fraction: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Shuffle and split dense examples into label-first CSV under ``train`` and ``test``.

    Returns the examples with ``shuffled_pos`` and ``side`` columns. Reading a split's files in
    filename order yields its rows in shuffled order.
    """
    with publish_folder_distributed(examples.sparkSession, folder) as staging_dir:
        split_examples = truncate_lineage(split_exactly(examples, key, fraction, seed))
        for split in (TRAIN, TEST):
            rows = split_examples.filter(F.col("side") == split).orderBy("shuffled_pos")
            csv.write_dense_csv(rows, f"{staging_dir}/{split}")
    return split_examples


def write_rejected_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write this run's rejected rows under ``<folder>/_rejected`` and return them."""
    report_path = f"{folder}/_rejected/{storage.generate_unique_name()}"
    return write_with_quarantine(df.filter(~is_ok()), report_path).rejected


def _write_rejection_report(result: WriteResult, folder: str) -> WriteResult:
    return WriteResult(result.files, write_rejected_rows(result.rejected, folder))


def _append_path_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumn("file_path", F.concat("file_path", F.lit(suffix)))
