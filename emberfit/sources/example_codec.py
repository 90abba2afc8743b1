"""Vectorized conversion between Arrow list columns and Example messages.

An Example consists of nested length-delimited fields. Its features (field 1) contain map entries
(1), each with a name (1) and a feature (2). A feature contains a list, whose field number gives its
kind, of packed values (1). Writers produce exactly this layout, so a fast path can parse all
records in a batch one level at a time. The rare payload that differs falls back to the full parser.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.batches import (
    byte_ranges,
    flatten_binaries,
    flat_values,
    lengths_to_offsets,
    to_binaries,
    to_lists,
)
from emberfit.sources.messages import (
    concat,
    delimited,
    entry_places,
    parse_the_rest,
    parser,
    read_fields,
    varints,
)

# Arrow value type and protobuf field number for each feature kind.
VALUE_TYPES = {"bytes": pa.binary(), "float": pa.float32(), "int64": pa.int64()}
_KIND_FIELD_NUMBERS = {"bytes": 1, "float": 2, "int64": 3}

# Matches a varint longer than ten bytes or a truncated final varint.
_MALFORMED_VARINT_PATTERN = r"[\x80-\xff](?:[\x80-\xff]{9}|\z)"


def encode_examples(features: dict[str, pa.ListArray]) -> pa.BinaryArray:
    """Encode named columns of float or integer lists as one Example per row."""
    entries = []
    for name in sorted(features):
        key = delimited(1, pa.array([name.encode()]))[0]
        entries.append(
            delimited(1, concat(key, delimited(2, _encode_feature(features[name]))))
        )
    return delimited(1, concat(*entries))


def decode_examples(
    wanted: Sequence[tuple[str, str]], payloads: pa.BinaryArray
) -> list[pa.Array]:
    """Decode Examples into a validity column, followed by two columns per requested (name, kind).

    The first of each pair contains the lists, null if the feature is missing or of another kind.
    The second flags type mismatches.
    """
    is_fast_path, entries = _parse_fast_path_entries(payloads)
    columns = [pa.array(is_fast_path)]
    for name, kind in wanted:
        feature_entries = entries.filter(pc.equal(entries["name"], name.encode()))
        columns += _build_feature_columns(feature_entries, kind, len(payloads))
    return parse_the_rest(columns, payloads, is_fast_path, partial(_parse_each, wanted))


def _parse_fast_path_entries(
    payloads: pa.BinaryArray,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the fast-path mask and the parsed entries (``row``, ``name``, ``kind``, ``packed``)."""
    data, offsets = flatten_binaries(payloads)
    data = np.append(data, np.uint8(0))
    outer = read_fields(data, offsets[:-1])
    is_fast_path = (outer.number == 1) & (outer.stop == offsets[1:])
    entry_offsets = entry_places(
        data, outer.start[is_fast_path], outer.stop[is_fast_path]
    )
    rows = np.searchsorted(offsets, entry_offsets, "right") - 1

    entry = read_fields(data, entry_offsets)
    name = read_fields(data, entry.start)
    feature = read_fields(data, name.stop)
    value_list = read_fields(data, feature.start)
    values = read_fields(data, value_list.start)
    is_empty = value_list.start == value_list.stop
    is_valid = (
        (entry.number == 1) & (entry.stop <= outer.stop[rows]) & (name.number == 1)
    )
    is_valid &= (
        (feature.number == 2)
        & (feature.stop == entry.stop)
        & (value_list.stop == entry.stop)
    )
    is_valid &= is_empty | ((values.number == 1) & (values.stop == entry.stop))
    is_fast_path[rows[~is_valid]] = False

    value_starts = np.where(is_empty, entry.stop, values.start)
    columns = {
        "row": rows[is_valid],
        "name": byte_ranges(data, name.start[is_valid], name.stop[is_valid]),
        "kind": value_list.number[is_valid],
        "packed": byte_ranges(data, value_starts[is_valid], entry.stop[is_valid]),
    }
    entries = pa.record_batch(columns)
    is_fast_path[columns["row"][~_is_well_formed(entries)]] = False
    return is_fast_path, entries.filter(is_fast_path[columns["row"]])


def _is_well_formed(entries: pa.RecordBatch) -> np.ndarray:
    kinds = entries["kind"].to_numpy()
    packed = entries["packed"]
    sizes = pc.binary_length(packed).to_numpy()
    # Zero length is ambiguous (an empty list or one empty value), so defer to the full parser.
    is_valid = (kinds == _KIND_FIELD_NUMBERS["bytes"]) & (sizes > 0)
    is_valid |= (kinds == _KIND_FIELD_NUMBERS["float"]) & (sizes % 4 == 0)
    is_int64 = kinds == _KIND_FIELD_NUMBERS["int64"]
    is_valid[is_int64] = pc.invert(
        pc.match_substring_regex(packed.filter(is_int64), _MALFORMED_VARINT_PATTERN)
    )
    return is_valid & np.asarray(pc.string_is_ascii(entries["name"].view(pa.string())))


def _build_feature_columns(
    entries: pa.RecordBatch, kind: str, row_count: int
) -> list[pa.Array]:
    """Build a feature's value and type-mismatch columns, using the last entry for each row."""
    rows = entries["row"].to_numpy()
    is_last = np.diff(rows, append=row_count) > 0
    is_selected = is_last & (entries["kind"].to_numpy() == _KIND_FIELD_NUMBERS[kind])
    values, counts = _decode_packed_lists(entries["packed"].filter(is_selected), kind)
    lengths = np.full(row_count, -1)
    has_type_mismatch = np.zeros(row_count, bool)
    lengths[rows[is_selected]] = counts
    has_type_mismatch[rows[is_last & ~is_selected]] = True
    return [to_lists(values, lengths.clip(0), lengths < 0), pa.array(has_type_mismatch)]


def _decode_packed_lists(
    packed: pa.BinaryArray, kind: str
) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    """Decode packed lists into flattened values and per-list lengths."""
    data, offsets = flatten_binaries(packed)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if kind == "bytes":
        return packed, np.ones(len(packed), np.int64)
    if kind == "float":
        return data.view("<f4"), np.diff(offsets) // 4
    varint_offsets = np.concatenate(([0], np.flatnonzero(data < 128) + 1))
    shifts = 7 * (
        np.arange(len(data)) - np.repeat(varint_offsets[:-1], np.diff(varint_offsets))
    )
    values = np.bitwise_or.reduceat(
        (data & 127).astype(np.int64) << shifts, varint_offsets[:-1]
    )
    return values, np.diff(np.searchsorted(varint_offsets, offsets))


def _parse_each(
    wanted: Sequence[tuple[str, str]], payloads: pa.BinaryArray
) -> list[pa.Array]:
    """Decode payloads with the full parser, returning the same columns as :func:`decode_examples`."""
    examples = list(map(parser("Example"), payloads.to_pylist()))
    feature_maps = [
        {} if example is None else example.features.feature for example in examples
    ]
    columns = [pa.array([example is not None for example in examples], pa.bool_())]
    for name, kind in wanted:
        kinds = [
            row[name].WhichOneof("kind") if name in row else None
            for row in feature_maps
        ]
        lists = [
            getattr(row[name], kind).value[:] if actual_kind == kind else None
            for row, actual_kind in zip(feature_maps, kinds)
        ]
        columns.append(pa.array(lists, pa.list_(VALUE_TYPES[kind])))
        columns.append(
            pa.array(
                [actual_kind not in (None, kind) for actual_kind in kinds], pa.bool_()
            )
        )
    return columns


def _encode_feature(lists: pa.ListArray) -> pa.BinaryArray:
    values, lengths = flat_values(lists)
    if pa.types.is_floating(lists.type.value_type):
        kind = "float"
        packed = to_binaries(values.astype("<f4"), 4 * lengths_to_offsets(lengths))
    else:
        data, offsets = flatten_binaries(varints(values))
        kind = "int64"
        packed = to_binaries(data, offsets[lengths_to_offsets(lengths)])
    return delimited(
        _KIND_FIELD_NUMBERS[kind], pc.if_else(lengths > 0, delimited(1, packed), b"")
    )
