"""Test TFRecord, event log and DICOM I/O. All data, including corrupt data, is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from emberfit.sources import dicom, events, records, tfrecord, writers
from emberfit.sources.files import list_files
from emberfit.specs import DenseSpec, SparseSpec
from tests.support import scans
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.wire import (
    encode_event,
    example,
    field,
    encode_float_feature,
    frame_records,
    integers,
    unframed,
)


def create_files_df(spark, **files):
    return spark.createDataFrame(
        list(files.items()), "file_path string, file_bytes binary"
    )


def build_actual_and_expected(spark, spec, cases):
    examples_df = tfrecord.read_examples(
        create_files_df(spark, a=frame_records(*cases)), spec
    )
    return examples_df.drop("file_path"), [
        (i, *row) for i, row in enumerate(cases.values())
    ]


def test_dense_records(spark):
    features = encode_float_feature(1, 2)
    cases = {
        example(label=integers(-5), features=features, extra=encode_float_feature(9)): (
            "ok",
            -5,
            [1, 2],
        ),
        example(features=encode_float_feature(1, 2, packed=False)): ("ok", 0, [1, 2]),
        example(features=features, label=integers()): ("bad_label", None, None),
        example(features=features, label=integers(1, 1)): ("bad_label", None, None),
        example(features=features, label=encode_float_feature(1)): (
            "bad_label",
            None,
            None,
        ),
        example(features=encode_float_feature(1, math.nan)): (
            "bad_features",
            None,
            None,
        ),
        example(features=integers(1, 2)): ("bad_features", None, None),
        b"": ("bad_features", None, None),
        example(features=features)[:-1]: ("undecodable", None, None),
    }
    assert_same_rows(*build_actual_and_expected(spark, DenseSpec(2), cases))


def test_sparse_records(spark):
    ids = integers(2**40, -1, packed=False)
    nulls = (None, None, None)
    cases = {
        example(
            ids=ids, values=encode_float_feature(1, 0), label=encode_float_feature(-1.9)
        ): ("ok", -1, [2**40, -1], [1, 0]),
        b"": ("ok", 0, [], []),
        example(ids=ids): ("bad_entries", *nulls),
        example(ids=encode_float_feature()): ("bad_entries", *nulls),
        example(label=encode_float_feature(2.0**63)): ("bad_label", *nulls),
        example(label=encode_float_feature(math.nan)): ("bad_label", *nulls),
        example(label=integers(1)): ("bad_label", *nulls),
    }
    assert_same_rows(
        *build_actual_and_expected(spark, SparseSpec(4, label_type="float"), cases)
    )


def test_corrupt_record_yields_one_error_row_and_skips_rest_of_file(spark):
    record = frame_records(example(features=encode_float_feature(1)))
    files_df = create_files_df(
        spark, empty=b"", cut=record + record[:-1], spoilt=record[:-1] + b"?" + record
    )
    actual_df = tfrecord.read_examples(files_df, DenseSpec(1)).select(
        "file_path", "record_no", "status"
    )
    expected = [
        ("cut", 0, "ok"),
        ("cut", 1, "truncated"),
        ("spoilt", 0, "bad_payload_checksum"),
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("split_bytes", [64, 700])
def test_large_files_are_split_without_changing_the_result(
    spark, tmp_path, split_bytes
):
    # Some payloads contain nested frames, which a task could mistake for its split's first record.
    notes = [
        frame_records(*[b"inner"] * i) if i % 3 else bytes(40 * i) for i in range(30)
    ]
    valid_data = frame_records(
        *(example(note=field(1, field(1, note))) for note in notes)
    )
    files = {
        "whole": valid_data,
        "cut": valid_data[:-7],
        "small": valid_data[:20],
        "empty": b"",
    }
    for offset in (
        0,
        len(frame_records(*unframed(valid_data)[0][:17])),
        len(valid_data) // 2,
    ):
        files[f"spoilt {offset}%"] = (
            valid_data[:offset] + b"\xff" + valid_data[offset + 1 :]
        )
    expected, expected_summaries = [], []
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
        path, (payloads, status) = f"file:{tmp_path}/{name}", unframed(data)
        expected += [(path, i, "ok", [notes[i]]) for i in range(len(payloads))]
        expected += [(path, len(payloads), status, None)] * (status != "ok")
        valid_size = len(frame_records(*payloads))
        expected_summaries.append(
            (path, status, len(payloads), valid_size, len(data) - valid_size)
        )

    files_df = list_files(spark, tmp_path)
    actual_df = tfrecord.read_features(
        files_df, {"note": ("note", "bytes")}, split_bytes=split_bytes
    )
    assert actual_df.rdd.getNumPartitions() > len(files)
    assert_same_rows(
        actual_df.select("file_path", "record_no", "status", "note"), expected
    )
    assert_same_rows(records.verify_files(files_df, split_bytes), expected_summaries)


def test_only_files_that_would_cause_skew_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "_MIN_SPLIT_BYTES", 64)
    monkeypatch.setattr(records, "parallelism", lambda spark: 8)
    shard = frame_records(example(features=encode_float_feature(1))) * 20

    def get_split_file_names():
        splits_df = records._plan_splits(list_files(spark, tmp_path), None).filter(
            "start > 0"
        )
        return {
            path.rpartition("/")[2]
            for [path] in collect_rows(splits_df.select("file_path"))
        }

    for i in range(8):
        (tmp_path / str(i)).write_bytes(shard)
    assert get_split_file_names() == set()
    (tmp_path / "hot").write_bytes(shard * 4)
    assert get_split_file_names() == {"hot"}


def test_record_numbering_continues_across_read_buffers(spark):
    large_record = frame_records(
        example(features=encode_float_feature(*range(100_000)))
    )
    preview_df = tfrecord.preview_records(
        create_files_df(spark, a=large_record * 12), count=7
    )
    sizes_df = preview_df.selectExpr("record_no", "size(features)")
    assert_same_rows(sizes_df, [(i, 100_000) for i in range(7)])


def test_read_scalars_parses_events_and_derives_run_name_from_folder(spark, tmp_path):
    histogram = field(5, field(1, field(1, b"weights") + field(5, b"")))
    log = frame_records(
        encode_event(1.5, 0),
        b"\x0a\x7f",
        histogram + encode_event(2.5, 7, loss=0, größe=math.inf),
    )
    (tmp_path / "runs/first").mkdir(parents=True)
    (tmp_path / "runs/first/events").write_bytes(log + b"\1")
    actual_df = events.read_scalars(events.list_event_files(spark, tmp_path)).drop(
        "file_path"
    )
    expected = [
        ("runs/first", 2, "ok", 2.5, 7, 1, "loss", 0),
        ("runs/first", 2, "ok", 2.5, 7, 2, "größe", math.inf),
        ("runs/first", 3, "truncated", None, None, None, None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_write_scalars_writes_exact_events_in_step_order(spark, tmp_path):
    rows = [("a/b", 2.5, 2**40, "größe", math.nan), ("a/b", 1.5, -1, "loss", 0.0)]
    rows += [
        ("c", 0.0, 0, "", 1.0),
        ("c", 0.0, 1, "loss", None),
        (None, 0.0, 0, "loss", 1.0),
    ]
    schema = "run_name string, wall_time double, step bigint, tag string, metric_value double"
    logs_df = events.write_scalars(spark.createDataFrame(rows, schema), tmp_path)
    expected = {
        "a/b": frame_records(
            encode_event(1.5, -1, loss=0), encode_event(2.5, 2**40, größe=math.nan)
        ),
        "c": frame_records(encode_event(0.0, 0, **{"": 1})),
    }
    assert_same_rows(logs_df.select("run_name"), [(run,) for run in expected])
    assert {
        run: (tmp_path / run / events.EVENT_FILE_PREFIX).read_bytes()
        for run in expected
    } == expected


@pytest.mark.parametrize("syntax", [scans.EXPLICIT, scans.IMPLICIT])
def test_read_slices_ignores_elements_nested_in_sequences(spark, syntax):
    explicit = syntax == scans.EXPLICIT
    ignored_elements = scans.encode_element(0x10, 0x20, b"LO", b"other ", explicit)
    ignored_elements += scans.encode_element(0x7FE0, 0x10, b"OW", b"icon", explicit)
    nested = scans.encode_undefined_length_sequence(
        scans.encode_undefined_length_sequence(ignored_elements, explicit)
        + ignored_elements,
        explicit,
    )
    files_df = create_files_df(
        spark,
        signed=scans.encode_scan(
            np.array([[-1, 2, 3], [4, 5, -600]], "<i2"), b"p7 \0", syntax, nested
        ),
        narrow=scans.encode_scan(np.array([[255], [0]], "u1"), b"  ", syntax),
    )
    expected = [
        ("signed", "ok", "p7", 2, 3, [-1, 2, 3, 4, 5, -600]),
        ("narrow", "ok", None, 2, 1, [255, 0]),
    ]
    assert_same_rows(dicom.read_slices(files_df), expected)


def test_unreadable_slices_report_error_status(spark):
    pixels = np.ones((2, 2), "<u2")
    files = {
        "not_dicom": b"",
        "cut_off": scans.encode_scan(pixels)[:-1],
        "unsupported_transfer_syntax": scans.encode_scan(
            pixels, syntax=b"1.2.840.10008.1.2.2\0"
        ),
        "unsupported_pixels": scans.encode_scan(pixels.astype("<u4")),
    }
    actual_df = dicom.read_slices(create_files_df(spark, **files))
    assert_same_rows(
        actual_df, [(reason, reason, None, None, None, None) for reason in files]
    )


def test_read_slices_handles_truncation_at_any_offset(spark):
    scan = scans.encode_scan(
        np.ones((2, 2), "<u2"),
        nested=scans.encode_undefined_length_sequence(b"", explicit=True),
    )
    truncated_df = create_files_df(
        spark, **{str(size): scan[:size] for size in range(len(scan))}
    )
    assert {row[1] for row in collect_rows(dicom.read_slices(truncated_df))} == {
        "not_dicom",
        "cut_off",
    }


def test_full_size_slices_use_small_arrow_batches(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"slices": [len(batch)]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    image = scans.encode_scan(np.ones((512, 512), "<u2"))
    slices_df = dicom.read_slices(
        create_files_df(spark, **{str(i): image for i in range(20)}).coalesce(1)
    )
    batch_sizes = np.ravel(
        collect_rows(slices_df.mapInArrow(count_batch_rows, "slices bigint"))
    )
    assert batch_sizes.sum() == 20 and batch_sizes.max() <= 3


def test_large_rows_are_rendered_in_small_batches_regardless_of_session_config(
    spark, tmp_path, request
):
    def render_batch_size(batch):
        return pa.repeat(str(batch.nbytes).encode(), len(batch))

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "64m")
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    content_expr = "repeat('x', if(id < 20, 1000000, 1)) AS content"
    df = spark.range(1100, numPartitions=1).selectExpr(
        "string(id) AS file_path", content_expr
    )
    result = writers.write_whole_files(df, str(tmp_path), render_batch_size)
    assert_same_rows(result.files.select("file_path"), [(str(i),) for i in range(1100)])
    assert max(int((tmp_path / str(i)).read_text()) for i in range(1100)) < 5_000_000
