"""Vectorized encoding and decoding of scalar Event messages over Arrow batches.

The fast path handles Events with a wall time (field 1), an optional step (2), and then a summary
(5) whose values (1) each have an ASCII tag (1) and a float (2). Others fall back to the full parser.
"""

from __future__ import annotations

from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.batches import byte_ranges, flatten_binaries, to_lists
from emberfit.sources import messages
from emberfit.sources.messages import concat, delimited, has_tag, numeric, read_fields

_SCALAR_TYPE = pa.struct(
    {"value_no": pa.int32(), "tag": pa.string(), "metric_value": pa.float32()}
)
EVENT_SCHEMA = pa.schema(
    {"wall_time": pa.float64(), "step": pa.int64(), "scalars": pa.list_(_SCALAR_TYPE)}
)


def encode_events(scalars: pa.RecordBatch) -> pa.BinaryArray:
    """Encode each row of ``wall_time``, ``step``, ``tag`` and ``metric_value`` as an Event."""
    tags = scalars["tag"].cast(pa.binary())
    values = scalars["metric_value"].cast(pa.float32())
    summary_value = concat(delimited(1, tags), numeric(2, values.to_numpy()))
    header_fields = numeric(1, scalars["wall_time"].to_numpy()), numeric(
        2, scalars["step"].to_numpy()
    )
    return concat(*header_fields, delimited(5, delimited(1, summary_value)))


def decode_events(payloads: pa.BinaryArray) -> list[pa.Array]:
    """Decode payloads into ``EVENT_SCHEMA`` columns. Invalid payloads are null in every column."""
    data, offsets = flatten_binaries(payloads)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    stops = offsets[1:]
    has_step = has_tag(data, starts + 9, 2, messages.VARINT)
    steps, step_stops = messages.read_varints(data, starts + 10)
    steps *= has_step
    summary = read_fields(data, np.where(has_step, step_stops, starts + 9))
    is_fast_path = has_tag(data, starts, 1, messages.FIXED_64) & (steps >= 0)
    is_fast_path &= (summary.number == 5) & (summary.stop == stops)

    entry_offsets = messages.entry_places(
        data, summary.start[is_fast_path], stops[is_fast_path]
    )
    rows = np.searchsorted(offsets, entry_offsets, "right") - 1
    value = read_fields(data, entry_offsets)
    tag = read_fields(data, value.start)
    is_valid = (value.number == 1) & (value.stop <= stops[rows]) & (tag.number == 1)
    is_valid &= has_tag(data, tag.stop, 2, messages.FIXED_32) & (
        tag.stop + 5 == value.stop
    )
    is_fast_path[rows[~is_valid]] = False

    rows = rows[is_valid]
    tags = byte_ranges(data, tag.start[is_valid], tag.stop[is_valid]).view(pa.string())
    is_fast_path[rows[~np.asarray(pc.string_is_ascii(tags))]] = False
    value_indices = (np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(
        np.int32
    )
    fields = [
        value_indices,
        tags,
        _read_fixed_width(data, tag.stop[is_valid] + 1, "<f4"),
    ]
    scalars = pa.StructArray.from_arrays(fields, fields=list(_SCALAR_TYPE))
    columns = [
        pa.array(_read_fixed_width(data, starts + 1, "<f8")),
        pa.array(steps),
        to_lists(scalars, np.bincount(rows, minlength=len(payloads))),
    ]
    return messages.parse_the_rest(columns, payloads, is_fast_path, _parse_each)


def _read_fixed_width(data: np.ndarray, offsets: np.ndarray, kind: str) -> np.ndarray:
    byte_indices = offsets[:, None] + np.arange(np.dtype(kind).itemsize)
    return data.take(byte_indices.ravel(), mode="clip").view(kind)


def _parse_each(payloads: pa.BinaryArray) -> list[pa.Array]:
    rows = [
        None if event is None else (event.wall_time, event.step, _decode_scalars(event))
        for event in map(messages.parser("Event"), payloads.to_pylist())
    ]
    return pa.array(rows, pa.struct(EVENT_SCHEMA)).flatten()


def _decode_scalars(event) -> list[tuple[int, str, float]]:
    scalars = []
    for value_no, value in enumerate(event.summary.value):
        if value.HasField("tag") and value.HasField("simple_value"):
            with suppress(UnicodeDecodeError):
                scalars.append((value_no, value.tag.decode(), value.simple_value))
    return scalars
