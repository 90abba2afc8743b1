"""Read and write scalar metrics in the event logs of training runs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.sources.event_codec import EVENT_SCHEMA, decode_events, encode_events
from emberfit.sources.files import list_files, relative_to, create_stream_reader
from emberfit.sources.frames import frame
from emberfit.sources.quarantine import is_ok
from emberfit.sources.records import read_records
from emberfit.sources.writers import write_ordered_files

# Dashboards use this prefix to discover event logs in a run directory.
EVENT_FILE_PREFIX = "events.out.tfevents"


def list_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file set under ``folder``, with each file's subdirectory as its ``run_name``."""
    return _with_run_name(relative_to(list_files(spark, folder), folder))


def stream_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming equivalent of :func:`list_event_files`.

    Each file is read only once, so it must be complete when it appears.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = create_stream_reader(spark, schema).load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    files_df = files_df.selectExpr("path AS file_path", "content AS file_bytes")
    return _with_run_name(relative_to(files_df, folder))


def read_scalars(files_df: DataFrame) -> DataFrame:
    """Read a file set with ``run_name`` into one ``ok`` row per scalar and one row per corrupt file.

    ``record_no`` and ``value_no`` give a scalar's position in its file. Undecodable payloads and
    non-scalar values, such as histograms, are skipped. Supports streaming input.
    """
    events_df = read_records(files_df, decode_events, EVENT_SCHEMA, keep=["run_name"])
    scalars = events_df.select("*", F.inline_outer("scalars")).drop("scalars")
    return scalars.filter(F.col("value_no").isNotNull() | ~is_ok())


def write_scalars(scalars: DataFrame, folder: str) -> DataFrame:
    """Write one event log per ``run_name``, ordered by step, and return the file set.

    Each row of ``wall_time``, ``step``, ``tag`` and ``metric_value`` becomes one event. Rows with
    nulls are dropped. Overwrites any log written for the same run by an earlier call.
    """
    events_df = scalars.select(
        F.concat("run_name", F.lit(f"/{EVENT_FILE_PREFIX}")).alias("file_path"),
        F.col("wall_time").cast("double"),
        F.col("step").cast("bigint"),
        F.col("tag").cast("binary"),
        F.col("metric_value").cast("float"),
    )
    # Unlike ``dropna``, this keeps the NaN values logged by diverged runs.
    non_null_df = events_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in events_df.columns)
    )
    return _with_run_name(
        write_ordered_files(non_null_df, folder, "step", _serialize_events).files
    )


def append_scalars(scalars: pa.RecordBatch, run_folder: str) -> None:
    """Append a small batch of scalars to a run as a new log, written atomically for stream readers."""
    if len(scalars):
        with storage.replace_file(
            f"{run_folder}/{EVENT_FILE_PREFIX}.{storage.generate_unique_name()}"
        ) as stream:
            stream.write(b"".join(_serialize_events(scalars).to_pylist()))


def _with_run_name(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("run_name", F.regexp_extract("file_path", "^(.*)/", 1))


def _serialize_events(scalars: pa.RecordBatch) -> pa.BinaryArray:
    return frame(encode_events(scalars))
