"""Byte-level encoders and decoders for TFRecord frames and Example and Event messages."""

import math
import struct
from functools import cache

from tests.support.tables import all_finite


@cache
def _crc_step(value):
    for _ in range(8):
        value = (value >> 1) ^ (0x82F63B78 * (value & 1))
    return value


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _crc_step((crc ^ byte) & 255) ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def checksum(data):
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def frame_records(*payloads):
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return b"".join(
        n + checksum(n) + body + checksum(body) for n, body in zip(lengths, payloads)
    )


def unframed(data):
    """Return a file's valid payloads up to the first error, and the error status or ``ok``."""
    payloads, offset = [], 0
    while offset < len(data):
        if len(data) - offset < 12:
            return payloads, "truncated"
        if checksum(data[offset : offset + 8]) != data[offset + 8 : offset + 12]:
            return payloads, "bad_length_checksum"
        end = offset + 12 + int.from_bytes(data[offset : offset + 8], "little")
        if end + 4 > len(data):
            return payloads, "truncated"
        if checksum(data[offset + 12 : end]) != data[end : end + 4]:
            return payloads, "bad_payload_checksum"
        payloads.append(data[offset + 12 : end])
        offset = end + 4
    return payloads, "ok"


def varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def field(number, body):
    return varint(number << 3 | 2) + varint(len(body)) + body


def encode_float_feature(*values, packed=True):
    encoded = [struct.pack("<f", value) for value in values]
    return field(
        2,
        (
            field(1, b"".join(encoded))
            if packed
            else b"".join(b"\x0d" + item for item in encoded)
        ),
    )


def integers(*values, packed=True):
    encoded = list(map(varint, values))
    return field(
        3,
        (
            field(1, b"".join(encoded))
            if packed
            else b"".join(b"\x08" + item for item in encoded)
        ),
    )


def example(**features):
    entries = (
        field(1, name.encode()) + field(2, feature)
        for name, feature in features.items()
    )
    return field(1, b"".join(field(1, entry) for entry in entries))


def encode_event(wall_time, step, **scalars):
    values = (
        field(1, tag.encode()) + b"\x15" + struct.pack("<f", v)
        for tag, v in scalars.items()
    )
    summary = field(5, b"".join(field(1, value) for value in values))
    return b"\x09" + struct.pack("<d", wall_time) + b"\x10" + varint(step) + summary


def _read_varint(data, offset):
    for size in range(1, 11):
        if data[offset + size - 1] < 128:
            value = sum((data[offset + i] & 127) << 7 * i for i in range(size))
            return (value + 2**63) % 2**64 - 2**63, offset + size
    raise IndexError("endless varint")


def _parse_fields(data):
    fields, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            if not 0 <= size <= len(data) - offset:
                raise IndexError("field runs past the end")
            value = data[offset : offset + size]
            offset = offset + size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


def _unpack_varints(chunk):
    offset = 0
    while offset < len(chunk):
        value, offset = _read_varint(chunk, offset)
        yield value


def parse_example(payload):
    """Return features as ``{name: (type, values)}``, or ``None`` if decoding fails."""
    features = {}
    try:
        for entry in map(
            _parse_fields,
            _parse_fields(b"".join(_parse_fields(payload).get(1, []))).get(1, []),
        ):
            for kind, [body] in _parse_fields(entry[2][0]).items():
                values = _parse_fields(body).get(1, [])
                if kind == 2:
                    values = [
                        value for (value,) in struct.iter_unpack("<f", b"".join(values))
                    ]
                if kind == 3:
                    chunks = (
                        varint(item) if isinstance(item, int) else item
                        for item in values
                    )
                    values = list(_unpack_varints(b"".join(chunks)))
                features[entry[1][0].decode()] = (
                    ("bytes", "float", "int64")[kind - 1],
                    values,
                )
    except LookupError:
        return None
    return features


def parse_scalars(payload):
    """Return ``(value_no, wall_time, step, tag, value)`` for each scalar in an Event."""
    try:
        event_fields = _parse_fields(payload)
        values = list(
            map(
                _parse_fields,
                _parse_fields(b"".join(event_fields.get(5, []))).get(1, []),
            )
        )
    except LookupError:
        return []
    time_and_step = (
        struct.unpack("<d", event_fields[1][0])[0],
        event_fields.get(2, [0])[0],
    )
    return [
        (
            value_no,
            *time_and_step,
            value[1][0].decode(),
            struct.unpack("<f", value[2][0])[0],
        )
        for value_no, value in enumerate(values)
        if 1 in value and 2 in value
    ]


def records(files):
    """Yield ``(path, record_no, features)`` for each valid frame in the given files."""
    for path, data in files.items():
        for record_no, payload in enumerate(unframed(data)[0]):
            yield path, record_no, parse_example(payload)


def read_scalar_rows(tables):
    """Yield one long-format row per scalar in the event files."""
    for file in tables.rows("event_files"):
        for record_no, payload in enumerate(unframed(file["file_bytes"])[0]):
            for value_no, *rest in parse_scalars(payload):
                yield file["file_path"], record_no, value_no, file["run_name"], *rest


def parse_dense_record(features, width, label_type):
    """Validate a decoded dense record and return its status, label and features."""
    if features is None:
        return "undecodable", None, None
    dtype, values = features.get("features", (None, []))
    if dtype != "float" or len(values) != width or not all_finite(values):
        return "bad_features", None, None
    dtype, labels = features.get("label", ("int64", [0]))
    if dtype != label_type or len(labels) != 1 or not all_finite(labels):
        return "bad_label", None, None
    return "ok", float(labels[0]), values


def parse_sparse_record(features, label_type):
    """Validate a decoded sparse record and return its status, label, ids and values."""
    if features is None:
        return "undecodable", None, None, None
    id_dtype, ids = features.get("ids", ("int64", []))
    dtype, values = features.get("values", ("float", []))
    if (
        (id_dtype, dtype) != ("int64", "float")
        or len(ids) != len(values)
        or not all_finite(values)
    ):
        return "bad_entries", None, None, None
    dtype, labels = features.get("label", (label_type, [0]))
    if dtype != label_type or len(labels) != 1 or not -(2**63) <= labels[0] < 2**63:
        return "bad_label", None, None, None
    return "ok", math.trunc(labels[0]), ids, values
