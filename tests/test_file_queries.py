"""Test the binary file and request queries against pure Python reference parsers."""

import hashlib

from emberfit.plans import conversion, reading, streams
from tests.support import scans, texts, wire
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import WIDTHS, all_finite

LABEL_TYPES = {"biopsy": "int64", "flower": "float", "housing": "float"}
TAGS = ("loss", "train_accuracy", "train_auc", "validate_accuracy", "validate_auc")


def record_files(tables, dataset=""):
    return tables.files("record_files", f"records/{dataset}", ".tfrecords")


def read_known_scalars(tables):
    for (
        path,
        record_no,
        value_no,
        run,
        wall_time,
        step,
        tag,
        value,
    ) in wire.read_scalar_rows(tables):
        if (tag := "loss" if tag == "loss_1" else tag) in TAGS:
            yield run, step, tag, wall_time, path, record_no, value_no, value


def test_verify_reports_first_error_per_file(spark, tables):
    expected = []
    for path, data in record_files(tables).items():
        payloads, status = wire.unframed(data)
        valid_bytes = sum(len(payload) + 16 for payload in payloads)
        expected.append(
            (path, status, len(payloads), valid_bytes, len(data) - valid_bytes)
        )
    assert_same_rows(reading.verify_tfrecord_files(spark, tables.folder), expected)


def test_preview_shows_records_as_stored(spark, tables):
    def get_values(features, name, *kinds):
        kind, values = (features or {}).get(name, (None, None))
        return values if kind in kinds else None

    expected = [
        (
            path,
            record_no,
            example is not None,
            get_values(example, "label", "int64", "float"),
        )
        + (
            get_values(example, "features", "float"),
            get_values(example, "ids", "int64"),
        )
        + (get_values(example, "values", "float"),)
        for path, record_no, example in wire.records(record_files(tables))
        if record_no < 10
    ]
    assert_same_rows(reading.preview_tfrecord_files(spark, tables.folder), expected, 0)


def test_dense_records_are_validated_against_dataset_spec(spark, tables):
    expected = [
        (
            path,
            record_no,
            *wire.parse_dense_record(example, WIDTHS[dataset], label_type),
        )
        for dataset, label_type in LABEL_TYPES.items()
        for path, record_no, example in wire.records(record_files(tables, dataset))
    ]
    assert_same_rows(reading.read_dense_tfrecords(spark, tables.folder), expected, 0)


def test_sparse_records_are_validated_against_dataset_spec(spark, tables):
    expected = [
        (path, record_no, *wire.parse_sparse_record(example, label_type))
        for dataset, label_type in {"census": "int64", "advert": "float"}.items()
        for path, record_no, example in wire.records(record_files(tables, dataset))
    ]
    assert_same_rows(reading.read_sparse_tfrecords(spark, tables.folder), expected, 0)


def test_every_scalar_is_read(spark, tables):
    assert_same_rows(
        reading.read_metric_events(spark, tables.folder),
        wire.read_scalar_rows(tables),
        0,
    )


def test_history_keeps_latest_value_per_step_and_tag(spark, tables):
    steps = {}
    for run, step, tag, wall_time, *_, value in sorted(read_known_scalars(tables)):
        row = steps.setdefault((run, step), {"wall_time": wall_time})
        row |= {tag: value, "wall_time": max(wall_time, row["wall_time"])}
    expected = [
        (*key, row["wall_time"], *map(row.get, TAGS)) for key, row in steps.items()
    ]
    assert_same_rows(
        reading.metric_history_from_event_logs(spark, tables.folder), expected, 0
    )


def test_stream_returns_latest_metrics_per_run(spark, tables):
    series = {}
    for run, step, tag, wall_time, *_, value in sorted(read_known_scalars(tables)):
        series.setdefault((run, tag), []).append((step, wall_time, value))
    expected = [(*key, *events[-1], len(events)) for key, events in series.items()]
    assert_same_rows(streams.latest_metrics_stream(spark, tables.folder), expected, 0)


def test_dicom_slices_are_decoded(spark, tables):
    expected = []
    for path, data in tables.files("scan_files").items():
        if scan := scans.parse_scan(data):
            patient, pixels = scan
            pixel_stats = (
                pixels.min(),
                pixels.max(),
                pixels.sum(),
                scans.weighted_sum(pixels),
            )
            expected.append((path, True, patient, *pixels.shape, *pixel_stats))
        else:
            expected.append((path, False, *[None] * 7))
    assert_same_rows(reading.read_dicom_slices(spark, tables.folder), expected)


def test_labelled_slices_convert_to_csv_and_tfrecords(spark, tables):
    labels = scans.patient_labels(tables)
    lines = []
    records = []
    for path, data in tables.files("scan_files").items():
        patient, pixels = scans.parse_scan(data) or (None, None)
        if patient not in labels:
            status = "unreadable" if pixels is None else "unlabelled"
            lines.append((path, status, patient, None, None, None))
            continue
        label = labels[patient]
        digest = hashlib.md5(
            ",".join(map(str, [label, *pixels.ravel()])).encode()
        ).hexdigest()
        lines.append((path, "written", patient, label, pixels.size, digest))
        sums = pixels.sum(), scans.weighted_sum(pixels)
        records.append((f"{path}.csv.tfrecords", label, pixels.size, *sums))
    assert any(record[2] == 512 * 512 for record in records)
    assert_same_rows(
        conversion.convert_dicom_to_labelled_csv(spark, tables.folder), lines
    )
    assert_same_rows(
        conversion.convert_dicom_to_tfrecords(spark, tables.folder), records
    )


def test_libsvm_export_round_trips(spark, tables):
    expected = []
    for row in tables.rows("sparse_examples"):
        ids = row["feature_ids"] or []
        values = row["feature_values"] or []
        if len(ids) == len(values) and all_finite([row["label"], *ids, *values]):
            expected.append((row["dataset"], row["split"], row["label"], ids, values))
    exported_df = conversion.export_libsvm(spark, tables.folder)
    assert_same_rows(exported_df.drop("line_text"), expected, 0)
    for *_, line, label, ids, values in collect_rows(exported_df):
        label_parts, *entries = (token.split(":") for token in line.split(" "))
        assert label_parts == [str(label)]
        assert [(int(id_), texts.number(value)) for id_, value in entries] == list(
            zip(ids, values)
        )


def test_dense_requests_are_unpacked(spark, tables):
    expected = [
        (request["request_id"], pos, *example)
        for request in tables.requests("predict_json", "predict_text")
        for pos, example in enumerate(texts.dense_examples(request) or [])
    ]
    assert_same_rows(reading.unpack_dense_requests(spark, tables.folder), expected, 0)


def test_sparse_requests_are_unpacked(spark, tables):
    expected = [
        (request["request_id"], pos, *example)
        for request in tables.requests("predict_sparse")
        for pos, example in enumerate(texts.sparse_examples(request) or [])
    ]
    assert_same_rows(reading.unpack_sparse_requests(spark, tables.folder), expected, 0)


def test_split_and_conversion_keep_every_example(spark, tables):
    rows = [row for row in tables.dense("flower") if row["label"] in (0, 1, 2)]
    records_df = conversion.split_and_convert_to_tfrecords(spark, tables.folder)
    assert_same_rows(
        records_df.drop("side"), [(row["label"], row["features"]) for row in rows], 0
    )
    split_counts = {
        "train": 9 * len(rows) // 10,
        "test": len(rows) - 9 * len(rows) // 10,
    }
    assert_same_rows(records_df.groupBy("side").count(), split_counts.items())
