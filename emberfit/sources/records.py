"""Distributed reader for framed record files, independent of the payload format.

The format has no index or sync markers, so large files are split speculatively. Each task finds a
candidate frame header in its byte range and scans from there. Candidates are then validated in file
order: one is accepted only if the previous scan ended exactly at its offset. This requires a second
read, so it is only used for files large enough to cause straggler tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from emberfit import storage
from emberfit.batches import Batches, map_batches, lengths_to_offsets
from emberfit.runtime import truncate_lineage, parallelism
from emberfit.sources.files import content_column, iter_open_files
from emberfit.sources.frames import (
    FrameChunk,
    verify_payload_checksums,
    find_header,
    extract_payloads,
    read_chunk,
)
from emberfit.sources.quarantine import OK

_MIN_SPLIT_BYTES = 8 << 20
_MAX_SPLIT_BYTES = 1 << 30
_CHUNK_BYTES = 1 << 20

# Returns one column per declared field, with one element per payload.
DecodeFn = Callable[[pa.BinaryArray], list[pa.Array]]

_RANGE_FIELDS = {"location": pa.string(), "start": pa.int64(), "stop": pa.int64()}
_SPLIT_SCHEMA = pa.schema(_RANGE_FIELDS | {"first_record": pa.int64()})
_SCAN_STATS_FIELDS = {
    "status": pa.string(),
    "record_count": pa.int64(),
    "sound_bytes": pa.int64(),
}
_CANDIDATE_SPLIT_SCHEMA = pa.schema(_RANGE_FIELDS | _SCAN_STATS_FIELDS)
_FILE_FIELDS = {"file_path": pa.string(), "start": pa.int64(), "file_size": pa.int64()}
_VERIFICATION_SCHEMA = pa.schema(_FILE_FIELDS | _SCAN_STATS_FIELDS)


class _SplitChunk(NamedTuple):
    """A chunk of frames with its split metadata, byte offset and first record number."""

    split: dict
    start: int
    first_record: int
    stretch: FrameChunk


def read_records(
    files: DataFrame,
    decode: DecodeFn,
    fields: pa.Schema,
    *,
    keep: Sequence[str] = (),
    first: int | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read one row per frame, up to and including the first corrupt frame of each file.

    Returns ``file_path``, the ``keep`` columns from ``files``, ``record_no`` (0-based), ``status``
    (``ok`` or the corruption type) and the decoded ``fields``. If set, ``first`` limits the number
    of frames read from the start of each file.

    Files in storage larger than twice ``split_bytes`` are read in splits of ``split_bytes``. It
    defaults to the total input size per core, clamped between 8 MB and 1 GB.
    """
    file_schema = to_arrow_schema(files.select("file_path", *keep).schema)
    schema = pa.schema(
        [*file_schema, ("record_no", pa.int64()), ("status", pa.string()), *fields]
    )

    def build_valid_batch(split_chunks: list[_SplitChunk]) -> pa.RecordBatch:
        splits, _, first_records, chunks = zip(*split_chunks)
        counts = [chunk.count for chunk in chunks]
        chunk_ids = np.repeat(np.arange(len(split_chunks)), counts)
        record_nos = (
            np.arange(len(chunk_ids))
            + (first_records - lengths_to_offsets(counts)[:-1])[chunk_ids]
        )
        columns = (
            pa.RecordBatch.from_pylist(splits, file_schema).take(chunk_ids).columns
        )
        columns += [
            record_nos,
            pa.repeat(OK, len(chunk_ids)),
            *decode(extract_payloads(chunks)),
        ]
        return pa.record_batch(columns, schema=schema)

    def build_corrupt_batch(split_chunks: list[_SplitChunk]) -> pa.RecordBatch:
        rows = [
            split | {"record_no": first_record + chunk.count, "status": chunk.status}
            for split, _, first_record, chunk in split_chunks
            if chunk.status != OK
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Batches) -> Batches:
        for split_chunks in _iter_verified_chunks(iter_open_files(batches), first):
            yield pa.concat_batches(
                [build_valid_batch(split_chunks), build_corrupt_batch(split_chunks)]
            )

    splits = (
        _as_whole_file_splits(files)
        if first is not None
        else _plan_splits(files, split_bytes)
    )
    input_columns = [
        "file_path",
        *keep,
        content_column(files),
        "start",
        "stop",
        "first_record",
    ]
    return map_batches(splits.select(input_columns), read_partition, schema)


def verify_files(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Report each file's first error (or ``ok``), valid record count, and valid and lost bytes."""

    def verify_partition(batches: Batches) -> Batches:
        open_splits = (
            (row | {"file_size": stream.size()}, stream)
            for row, stream in iter_open_files(batches)
        )
        for split_chunks in _iter_verified_chunks(open_splits):
            stats = [
                chunk.split
                | {"start": chunk.start}
                | _summarize_chunks([chunk.stretch])
                for chunk in split_chunks
            ]
            yield pa.RecordBatch.from_pylist(stats, _VERIFICATION_SCHEMA)

    content = content_column(files)
    if content == "location":
        files = files.dropDuplicates(["file_path"])
    splits = _plan_splits(files, split_bytes).select(
        "file_path", content, "start", "stop"
    )
    stats = map_batches(splits, verify_partition, _VERIFICATION_SCHEMA)
    return stats.groupBy("file_path").agg(
        F.max_by("status", "start").alias("status"),
        F.sum("record_count").alias("record_count"),
        F.sum("sound_bytes").alias("sound_bytes"),
        (F.max("file_size") - F.sum("sound_bytes")).alias("lost_bytes"),
    )


def _iter_verified_chunks(
    splits: Iterable[tuple[dict, pa.NativeFile]], first: int | None = None
) -> Iterator[list[_SplitChunk]]:
    """Yield the frames of each open split up to its first error, in batches of about 1 MB.

    Small files are batched and verified together. Any chunk other than the last in its split fills
    a batch by itself, so it is always verified before the next chunk is read.
    """
    split_chunks, buffered_bytes = [], 0
    for split, stream in splits:
        start = split["start"]
        record_no = split.get("first_record", 0)
        stop = min(split["stop"] or stream.size(), stream.size())
        while True:
            chunk = read_chunk(stream, start, min(start + _CHUNK_BYTES, stop))
            if first is not None and record_no + chunk.count >= first:
                chunk = chunk.head(first - record_no)
            split_chunks.append(_SplitChunk(split, start, record_no, chunk))
            buffered_bytes += len(chunk.data)
            if buffered_bytes >= _CHUNK_BYTES:
                yield (split_chunks := _verify_chunks(split_chunks))
                chunk = split_chunks[-1].stretch
                split_chunks = []
                buffered_bytes = 0
            start = start + len(chunk.data)
            record_no = record_no + chunk.count
            if chunk.status != OK or start >= stop or record_no == first:
                break
    if split_chunks:
        yield _verify_chunks(split_chunks)


def _verify_chunks(split_chunks: list[_SplitChunk]) -> list[_SplitChunk]:
    verified = verify_payload_checksums(
        [split_chunk.stretch for split_chunk in split_chunks]
    )
    return [
        split_chunk._replace(stretch=chunk)
        for split_chunk, chunk in zip(split_chunks, verified)
    ]


def _scan_range(stream: pa.NativeFile, start: int, stop: int) -> dict:
    batches = _iter_verified_chunks([({"start": start, "stop": stop}, stream)])
    return _summarize_chunks(
        chunk.stretch for split_chunks in batches for chunk in split_chunks
    )


def _summarize_chunks(chunks: Iterable[FrameChunk]) -> dict:
    stats = {"status": OK, "record_count": 0, "sound_bytes": 0}
    for chunk in chunks:
        stats["status"] = chunk.status
        stats["record_count"] += chunk.count
        stats["sound_bytes"] += len(chunk.data)
    return stats


def _as_whole_file_splits(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", "0L AS start", "BIGINT(NULL) AS stop", "0L AS first_record"
    )


def _plan_splits(files: DataFrame, split_bytes: int | None) -> DataFrame:
    """Expand ``files`` to one row per split, adding ``start``, ``stop`` and ``first_record``."""
    if content_column(files) == "file_bytes":
        return _as_whole_file_splits(files)
    total_bytes, max_file_size = (
        files.agg(F.sum("file_size"), F.max("file_size")).fillna(0).first()
    )
    bytes_per_core = total_bytes // parallelism(files.sparkSession) + 1
    size = split_bytes or min(max(bytes_per_core, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    if max_file_size <= 2 * size:
        return _as_whole_file_splits(files)

    is_large = F.col("file_size") > 2 * size
    large_files = files.where(is_large)
    starts = large_files.selectExpr(
        "*", f"explode(sequence(0L, file_size - 1, {size})) AS start"
    )
    ranges = starts.selectExpr("location", "start", f"start + {size} AS stop")
    range_count = ranges.count()
    candidates = map_batches(
        ranges.distinct().repartition(range_count),
        _find_candidate_splits,
        _CANDIDATE_SPLIT_SCHEMA,
    )
    resolved = candidates.groupBy("location").applyInArrow(
        _resolve_splits, from_arrow_schema(_SPLIT_SCHEMA)
    )
    splits = large_files.join(truncate_lineage(resolved), "location").repartition(
        range_count
    )
    return _as_whole_file_splits(files.where(~is_large)).unionByName(splits)


def _find_candidate_splits(batches: Batches) -> Batches:
    for row, stream in iter_open_files(batches):
        start = find_header(stream, row["start"], row["stop"])
        stats = {} if start is None else _scan_range(stream, start, row["stop"])
        yield pa.RecordBatch.from_pylist(
            [row | stats | {"start": start}], _CANDIDATE_SPLIT_SCHEMA
        )


def _resolve_splits(guesses: pa.Table) -> pa.Table:
    """Resolve a file's split boundaries from its candidates, one small row per byte range."""
    splits, start, record_no = [], 0, 0
    for candidate in guesses.sort_by("stop").to_pylist():
        if start >= candidate["stop"]:
            continue
        if candidate["start"] != start:
            # Rescan: frames nested in a payload, or a corrupt header, produced the wrong offset.
            with storage.open_file(candidate["location"]) as stream:
                candidate |= _scan_range(stream, start, candidate["stop"])
        splits.append(candidate | {"start": start, "first_record": record_no})
        if candidate["status"] != OK:
            break
        start += candidate["sound_bytes"]
        record_no += candidate["record_count"]
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)
