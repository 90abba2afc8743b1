"""File writers with caller-defined file names, which Spark's built-in sinks do not support.

Each file is renamed into place once fully written, so reruns and task retries leave no partial or
duplicate content. Rows may carry a ``rejection`` (see :mod:`emberfit.sources.quarantine`). The
writers return those rejections, so a conversion needs a single pass and no caching.
"""

from __future__ import annotations

import shutil
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberfit import storage
from emberfit.batches import Batches, flatten_binaries, slice_batches, map_batches
from emberfit.runtime import truncate_lineage, parallelism
from emberfit.sources.quarantine import REJECTION_COLUMN

# Serializes each row of a batch to the bytes written to its file.
SerializeFn = Callable[[pa.RecordBatch], pa.BinaryArray]
# Writes a partition. Yields a metadata row per file, and ``None`` after each consumed batch.
_WriteFn = Callable[[Batches], Iterator[dict | None]]

_WRITTEN_FILE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "location": pa.string(), "file_size": pa.int64()}
)
_PART_FILE_SCHEMA = _WRITTEN_FILE_SCHEMA.append(pa.field("first_place", pa.int64()))
_COPY_BUFFER_BYTES = 8 << 20
_FILES_PER_BATCH = 1024


@dataclass(frozen=True)
class WriteResult:
    """The manifest of written ``files``, and the ``rejected`` input rows with their status."""

    files: DataFrame
    rejected: DataFrame


def write_lines(
    lines_df: DataFrame, folder: str, suffix: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write one column of lines to a new folder, partitioned by ``partition_cols``.

    Lines must not contain tabs or quotes. This uses Spark's CSV sink because, unlike the text
    sink, it can set the file extension that downstream readers expect.
    """
    lines_df.write.partitionBy(*partition_cols).option(
        "extension", suffix.lstrip(".")
    ).csv(folder, sep="\t")


def write_whole_files(
    df: DataFrame, folder: str, render: SerializeFn, keep: Sequence[str] = ()
) -> WriteResult:
    """Write each valid row to its own ``file_path`` under ``folder``, without a shuffle.

    The columns in ``keep`` are passed through to the file manifest.
    """
    folder = storage.resolve_uri(df.sparkSession, folder)

    def write(batches: Batches) -> Iterator[dict | None]:
        for batch in batches:
            valid_rows = batch.filter(batch[REJECTION_COLUMN].is_null())
            for row, content in zip(
                valid_rows.select(["file_path", *keep]).to_pylist(), render(valid_rows)
            ):
                location = storage.safe_join(folder, row["file_path"])
                yield row | (yield from _store(location, [content.as_buffer()]))
            yield None

    return _write_partitions(
        df,
        write,
        pa.schema([*_WRITTEN_FILE_SCHEMA, *to_arrow_schema(df.select(*keep).schema)]),
    )


def write_shards(
    df: DataFrame, folder: str, suffix: str, render: SerializeFn
) -> WriteResult:
    """Write one file per partition that has any content, without a shuffle."""
    folder = storage.resolve_uri(df.sparkSession, folder)

    def write(batches: Batches) -> Iterator[dict | None]:
        file_name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
        chunks = (_concat_binary_values(render(batch)) for batch in batches)
        for first_chunk in chunks:
            if len(first_chunk):
                file_info = yield from _store(
                    f"{folder}/{file_name}", chain([first_chunk], chunks)
                )
                yield file_info | {"file_path": file_name}
            yield None

    return _write_partitions(df, write, _WRITTEN_FILE_SCHEMA)


def write_ordered_files(
    df: DataFrame,
    folder: str,
    place: str,
    render: SerializeFn,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> WriteResult:
    """Write one file per ``file_path`` under ``folder``, sorted by the integer column ``place``.

    Rows are range-partitioned, so a large file is sorted and serialized by many tasks, each
    writing one part file. The serialized parts are then concatenated; a file with a single part is
    just moved.

    Sampling the range bounds scans the input an extra time, so pass expensive per-row work, such
    as parsing, as ``prepare``. It is applied after the shuffle and must preserve row order.
    """
    spark = df.sparkSession
    sort_cols = ["file_path", place]
    folder = storage.resolve_uri(spark, folder)
    prepared_df = prepare(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols)
    )
    with storage.staging_folder(folder) as staging:
        parts = _write_partitions(
            prepared_df,
            partial(_write_part_files, staging, place, render),
            _PART_FILE_SCHEMA,
        )
        parts_df = parts.files.repartition(parallelism(spark), "file_path")
        parts_df = parts_df.sortWithinPartitions("file_path", "first_place")
        files_df = truncate_lineage(
            map_batches(
                parts_df, partial(_merge_part_files, folder), _WRITTEN_FILE_SCHEMA
            )
        )
    return WriteResult(files_df, parts.rejected)


def _write_partitions(
    df: DataFrame, write_fn: _WriteFn, manifest_schema: pa.Schema
) -> WriteResult:
    """Run ``write_fn`` on each partition and return the file manifest and the rejected rows."""
    if REJECTION_COLUMN not in df.columns:
        df = df.withColumn(REJECTION_COLUMN, F.lit(None).cast("struct<status: string>"))
    schema = manifest_schema.append(to_arrow_schema(df.schema).field(REJECTION_COLUMN))

    def write_partition(batches: Batches) -> Batches:
        files, rejections = [], []

        def record_rejections(batch: pa.RecordBatch) -> pa.RecordBatch:
            rejections.append(batch[REJECTION_COLUMN].drop_null())
            return batch

        # Slice large batches, since serialization needs many times the input size in memory.
        for file_info in write_fn(map(record_rejections, slice_batches(batches))):
            files += [file_info] if file_info else []
            if len(files) == _FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, schema)
                files.clear()
            for batch_rejections in filter(len, rejections):
                null_columns = [
                    pa.nulls(len(batch_rejections), field.type)
                    for field in manifest_schema
                ]
                yield pa.record_batch([*null_columns, batch_rejections], schema=schema)
            rejections.clear()
        yield pa.RecordBatch.from_pylist(files, schema)

    results_df = truncate_lineage(map_batches(df, write_partition, schema))
    is_file = F.col(REJECTION_COLUMN).isNull()
    rejected_df = results_df.where(~is_file).select(f"{REJECTION_COLUMN}.*")
    return WriteResult(results_df.where(is_file).drop(REJECTION_COLUMN), rejected_df)


def _store(location: str, chunks: Iterable) -> Generator[None, None, dict]:
    size = 0
    with storage.replace_file(location) as stream:
        for chunk in chunks:
            size += stream.write(chunk)
            yield
    return {"location": location, "file_size": size}


def _concat_binary_values(binaries: pa.BinaryArray) -> np.ndarray:
    data, offsets = flatten_binaries(binaries)
    return data[offsets[0] : offsets[-1]]


def _iter_file_chunks(
    place: str, render: SerializeFn, batches: Batches
) -> Iterator[tuple]:
    """Yield the path, first sort position and bytes of each run of rows with the same file path."""
    for batch in batches:
        serialized = render(batch)
        runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for path, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield path, batch[place][start].as_py(), _concat_binary_values(
                serialized[start:stop]
            )
            start = stop


def _write_part_files(
    staging: str, place: str, render: SerializeFn, batches: Batches
) -> Iterator[dict | None]:
    attempt_folder = f"{staging}/{storage.generate_unique_name()}"
    runs_by_file = groupby(
        _iter_file_chunks(place, render, batches), key=lambda run: run[0]
    )
    for part_index, (path, runs) in enumerate(runs_by_file):
        _, first_position, first_chunk = next(runs)
        chunks = chain([first_chunk], (chunk for *_, chunk in runs))
        file_info = yield from _store(f"{attempt_folder}/{part_index}", chunks)
        yield file_info | {"file_path": path, "first_place": first_position}


def _merge_part_files(folder: str, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    written_files = []
    for path, group in groupby(rows, key=lambda row: row["file_path"]):
        parts = list(group)
        location = storage.safe_join(folder, path)
        size = sum(part["file_size"] for part in parts)
        _concatenate_files([part["location"] for part in parts], location, size)
        written_files.append(
            {"file_path": path, "location": location, "file_size": size}
        )
    yield pa.RecordBatch.from_pylist(written_files, _WRITTEN_FILE_SCHEMA)


def _concatenate_files(part_uris: list[str], target: str, size: int) -> None:
    if len(part_uris) == 1:
        storage.move_file(part_uris[0], target, size)
        return
    with storage.replace_file(target) as stream:
        for part_uri in part_uris:
            with storage.open_file(part_uri) as source:
                shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)
