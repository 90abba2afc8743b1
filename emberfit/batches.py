"""Convert between DataFrames and NumPy via Arrow batches, avoiding per-row Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.runtime import ship_library

Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship this package to the executors and apply ``mapInArrow`` with an Arrow output schema."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, from_arrow_schema(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Spark's default lets a batch of texts or images reach tens of megabytes, and every running task
    holds several off-heap copies of a batch. The setting persists for the rest of the session.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def slice_batches(batches: Batches) -> Batches:
    """Yield zero-copy slices in order, each a single row or at most twice ``ARROW_BATCH_BYTES``."""
    for batch in batches:
        if batch.nbytes > 2 * ARROW_BATCH_BYTES and (half := len(batch) // 2):
            yield from slice_batches(iter([batch[:half], batch[half:]]))
        else:
            yield batch


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values, lengths = flat_values(lists)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths != width).any():
        raise ValueError(
            f"expected vectors of {width} values, found {np.unique(lengths)}"
        )
    return values.reshape(len(lengths), width)


def to_lists(values, lengths, null_mask=None) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths; those flagged in ``null_mask`` are null."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    mask = None if null_mask is None else pa.array(null_mask, pa.bool_())
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at the given byte ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Extract byte ranges from ``data``. The ranges must be sorted and must not overlap."""
    offsets = np.concatenate(([0], np.column_stack((starts, stops)).ravel()))
    return to_binaries(data, offsets).take(np.arange(1, len(offsets) - 1, 2))


def flatten_binaries(binaries: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and offsets. The inverse of :func:`to_binaries`."""
    _, offsets_buffer, data_buffer = binaries.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binaries) + 1, 4 * binaries.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8), offsets.astype(np.int64)
