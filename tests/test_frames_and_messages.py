"""Test executor-side checksums, framing and message encoding. Corrupt inputs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberfit.sources import event_codec, example_codec
from emberfit.sources.checksum import crc32c, masked_crc32c
from emberfit.sources.example_codec import decode_examples, encode_examples
from emberfit.sources.frames import (
    verify_payload_checksums,
    frame,
    extract_payloads,
    read_chunk,
)
from tests.support import wire

FLOAT_LIST_TYPE = pa.list_(pa.float32())
INT_LIST_TYPE = pa.list_(pa.int64())

id_lists = st.lists(st.integers(-(2**63), 2**63 - 1))
value_lists = st.lists(st.floats(width=32, allow_nan=False))
no_deadline = settings(deadline=None, database=None)

FEATURE_NAMES = ("ids", "values", "größe", "")
REQUESTED_FEATURES = [
    (name, kind) for name in FEATURE_NAMES for kind in example_codec.VALUE_TYPES
]


@st.composite
def damaged_files(draw):
    payloads = draw(st.lists(st.binary(max_size=40), max_size=6))
    data = bytearray(wire.frame_records(*payloads) + draw(st.binary(max_size=20)))
    for offset in draw(st.lists(st.integers(0, 300), max_size=2)):
        data[offset : offset + 1] = bytes(
            byte ^ 0x40 for byte in data[offset : offset + 1]
        )
    return bytes(data[: draw(st.integers(0, 400))])


@st.composite
def odd_examples(draw):
    """Generate Examples that may have duplicate feature names, any list type and a corrupt byte."""
    features = st.one_of(
        st.builds(
            lambda ids, packed: wire.integers(*ids, packed=packed),
            id_lists,
            st.booleans(),
        ),
        value_lists.map(lambda values: wire.encode_float_feature(*values)),
        st.builds(
            wire.field,
            st.integers(1, 4),
            st.binary().map(lambda raw: wire.field(1, raw)),
        ),
        st.sampled_from([b"", wire.field(1, b"")]),
        st.just(wire.field(3, wire.field(1, b"\xff" * 10 + b"1"))),
    )
    pairs = draw(
        st.lists(st.tuples(st.sampled_from(FEATURE_NAMES), features), max_size=4)
    )
    entries = (
        wire.field(1, name.encode()) + wire.field(2, feature) for name, feature in pairs
    )
    data = bytearray(wire.field(1, b"".join(wire.field(1, entry) for entry in entries)))
    if draw(st.booleans()):
        offset = draw(st.integers(0, len(data)))
        data[offset : offset + 1] = draw(st.binary(max_size=1))
    return bytes(data)


def test_checksum_matches_published_check_value():
    arguments = np.frombuffer(b"123456789", np.uint8), np.array([0]), np.array([9])
    assert crc32c(*arguments) == 0xE3069283
    assert masked_crc32c(*arguments) == 0xC78AB0E5


def test_checksums_of_short_and_very_long_ranges():
    data = np.random.default_rng(0).integers(0, 256, 600_000, np.uint8)
    lengths = np.array([0, 1, 7, 8, 9, 2047, 2048, 2049, 524_288, 590_001])
    expected = [
        wire.crc32c(data[pos : pos + size].tobytes())
        for pos, size in enumerate(lengths)
    ]
    assert crc32c(data, np.arange(len(lengths)), lengths).tolist() == expected


def test_encoded_record_matches_expected_bytes():
    features = {
        "label": pa.array([[1]]),
        "features": pa.array([[1.0, 2.0]], FLOAT_LIST_TYPE),
    }
    assert frame(encode_examples(features))[0].as_py() == bytes.fromhex(
        "2c00000000000000 f4aecc45"
        "0a2a0a180a086665617475726573120c120a0a080000803f000000400a0e0a056c6162656c12051a030a0101"
        "46149ab6"
    )


@no_deadline
@given(st.lists(st.tuples(id_lists, value_lists), min_size=2))
def test_encoded_examples_round_trip(rows):
    ids, values = zip(*rows)
    columns = {
        "ids": pa.array(ids, INT_LIST_TYPE)[1:],
        "values": pa.array(values, FLOAT_LIST_TYPE)[1:],
    }
    payloads, status = wire.unframed(
        b"".join(frame(encode_examples(columns)).to_pylist())
    )
    expected = [
        {"ids": ("int64", row[0]), "values": ("float", row[1])} for row in rows[1:]
    ]
    assert status == "ok" and list(map(wire.parse_example, payloads)) == expected


@settings(no_deadline, max_examples=300)
@given(st.lists(odd_examples() | st.binary(max_size=4), max_size=8))
def test_vectorized_example_decoding_matches_full_parser(payloads):
    payloads = pa.array([b"before", *payloads], pa.binary())[1:]
    actual = decode_examples(REQUESTED_FEATURES, payloads)
    expected = example_codec._parse_each(REQUESTED_FEATURES, payloads)
    # Compare as strings so that NaN values are treated as equal.
    assert [str(column.tolist()) for column in actual] == [
        str(column.tolist()) for column in expected
    ]


def test_standard_examples_skip_full_parser(monkeypatch):
    monkeypatch.delattr(example_codec, "parser")
    ids = pa.array([[-(2**63), 0, 2**63 - 1], [], list(range(20_000))], INT_LIST_TYPE)
    values = pa.array([[], [0.5] * 600_000, [1.0]], FLOAT_LIST_TYPE)
    payloads = encode_examples({"ids": ids, "values": values})
    columns = decode_examples([("ids", "int64"), ("values", "float")], payloads)
    assert (columns[1], columns[3]) == (ids, values)


@no_deadline
@given(st.lists(damaged_files(), min_size=1, max_size=4))
def test_reading_stops_at_first_error_per_file(files):
    chunks = verify_payload_checksums(
        [read_chunk(pa.BufferReader(data)) for data in files]
    )
    actual = [(extract_payloads([chunk]).to_pylist(), chunk.status) for chunk in chunks]
    assert actual == list(map(wire.unframed, files))


@pytest.mark.parametrize("length", [2**40, 2**64 - 1])
def test_oversized_length_with_valid_checksum_is_reported_as_truncated(length):
    header = length.to_bytes(8, "little")
    chunk = read_chunk(
        pa.BufferReader(wire.frame_records(b"a") + header + wire.checksum(header))
    )
    assert (chunk.count, chunk.status) == (1, "truncated")


encoded_events = st.builds(
    lambda wall_time, step, scalars: wire.encode_event(wall_time, step, **scalars),
    st.floats(0, 2e9),
    st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1),
    st.dictionaries(st.sampled_from([*FEATURE_NAMES, "x" * 200]), st.floats(width=32)),
)


@no_deadline
@given(st.lists(st.tuples(encoded_events, st.integers(0, 60), st.binary(max_size=2))))
def test_vectorized_event_decoding_matches_full_parser(cases):
    valid = [payload for payload, *_ in cases]
    corrupted = [
        payload[:pos] + patch + payload[pos + 1 :] for payload, pos, patch in cases
    ]
    payloads = pa.array([b"", *valid, *corrupted], pa.binary())
    actual = event_codec.decode_events(payloads)
    expected = event_codec._parse_each(payloads)
    assert [repr(c.to_pylist()) for c in actual] == [
        repr(c.to_pylist()) for c in expected
    ]


def test_standard_events_skip_full_parser(monkeypatch):
    monkeypatch.setattr(event_codec, "_parse_each", None)
    _, steps, scalars = event_codec.decode_events(
        pa.array([wire.encode_event(1.0, 300, loss=2, auc=1)])
    )
    assert steps.to_pylist() == [300]
    assert scalars.flatten().field("tag").to_pylist() == ["loss", "auc"]
