"""List and load files as DataFrames.

A *file set* has one row per file, identified by ``file_path``. The content is either inline, as
``file_bytes``, or in storage, at ``location`` with ``file_size`` bytes. Readers accept both forms,
so a job runs the same on a table of archived files and on a directory. Content in storage is read
directly by the task that decodes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from emberfit import storage
from emberfit.batches import Batches, map_batches
from emberfit.runtime import parallelism, task_count, union_all
from emberfit.sources.folders import HIDDEN_PREFIXES, list_files_recursive

_LOADED_BATCH_BYTES = 2 << 20
_MICRO_BATCH_BYTES_PER_CORE = 128 << 20


def split_paths(paths: str) -> list[str]:
    """Split a comma-separated list of files, directories and glob patterns."""
    return [entry.strip() for entry in str(paths).split(",")]


def list_files(
    spark: SparkSession, paths: str, suffix: str = "", *, missing_ok: bool = False
) -> DataFrame:
    """Return the file set for comma-separated files, directories and globs, with ``entry_no``.

    Directories and globs yield all files with ``suffix``, including empty and hidden ones, or all
    non-hidden files if no suffix is given. A file matched by two entries is listed twice. Raises
    ``FileNotFoundError`` if none of the entries match a file, unless ``missing_ok`` is set.
    """
    file_filter = F.col("location").endswith(suffix) if suffix else ~is_hidden()

    def list_entry_files(entry_no: int, entry: str) -> DataFrame:
        location = storage.resolve_uri(spark, entry)
        if (size := storage.file_size(location)) is not None:
            matched_df = spark.createDataFrame(
                pa.table({"location": [location], "file_size": [size]})
            )
        else:
            base_dir = _get_glob_base_dir(location)
            matched_df = list_files_recursive(
                spark, base_dir, location[len(base_dir) :].split("/")[1:]
            ).where(file_filter)
        return matched_df.selectExpr(
            "location AS file_path", "*", f"{entry_no} AS entry_no"
        )

    files_df = union_all(
        list_entry_files(*entry) for entry in enumerate(split_paths(paths))
    )
    if not missing_ok and files_df.isEmpty():
        raise FileNotFoundError(f"no *{suffix} file matches {paths}")
    return files_df.repartition(task_count(spark), "location")


def is_hidden() -> Column:
    """Return a predicate matching hidden files, which Spark's built-in readers ignore."""
    return F.left(F.substring_index("location", "/", -1), F.lit(1)).isin(
        *HIDDEN_PREFIXES
    )


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches sized to the cluster."""
    max_bytes = parallelism(spark) * _MICRO_BATCH_BYTES_PER_CORE
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


def relative_to(df: DataFrame, path: str) -> DataFrame:
    """Make ``file_path`` relative to ``path``, which is a directory, a file or a single glob.

    For a file, the result is its name. For a glob, it is relative to the glob's base directory.
    """
    if "," in str(path):
        raise ValueError(f"expected one path, not the list {path}")
    prefix = _get_glob_base_dir(storage.resolve_uri(df.sparkSession, path)) + "/"
    full_path = F.col("file_path")
    relative_path = F.when(
        full_path.startswith(prefix), F.substr(full_path, F.lit(len(prefix) + 1))
    )
    return df.withColumn(
        "file_path", relative_path.otherwise(F.substring_index(full_path, "/", -1))
    )


def content_column(files_df: DataFrame) -> str:
    """Return the name of the column that contains or references the file content."""
    return "file_bytes" if "file_bytes" in files_df.columns else "location"


def iter_open_files(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row of a file set with its file opened for reading. Runs on executors."""
    for batch in batches:
        for row in batch.to_pylist():
            if "file_bytes" in row:
                yield row, pa.BufferReader(row.pop("file_bytes") or b"")
            else:
                with storage.open_file(row["location"]) as stream:
                    yield row, stream


def load_files(files_df: DataFrame) -> DataFrame:
    """Load stored files into a ``file_bytes`` column. Each file must fit in a single row."""
    schema = to_arrow_schema(files_df.schema).append(
        pa.field("file_bytes", pa.binary())
    )

    def load_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for row, stream in iter_open_files(batches):
            rows.append(row | {"file_bytes": stream.read()})
            batch_bytes += stream.size()
            if batch_bytes >= _LOADED_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(files_df, load_batches, schema)


def _get_glob_base_dir(location: str) -> str:
    """Return the part of ``location`` before the first path segment containing a wildcard."""
    return re.split(r"[*?\[]", f"{location}/")[0].rpartition("/")[0]
