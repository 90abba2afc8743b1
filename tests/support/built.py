"""Generate a small synthetic version of every table, covering the edge cases its format allows.

IDs include the minimum and maximum int64 values, and file names contain characters that are special
in paths and globs. To simulate skew, a third of each table's rows share the same key or content.
Every kind of malformed row is included.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import pairwise, product
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberfit.plans.tables import SCHEMAS
from tests.support import scans, wire
from tests.support.tables import WIDTHS

SPLIT_SIZES = {"train": 1200, "validation": 150}
DENSE = ("biopsy", "flower", "housing")
SPARSE = ("census", "advert")
FILE_NAMES = ("archive", "a b+c%20[1]{x}", "_größe:1")
START = datetime(2025, 3, 1, tzinfo=UTC)


def write_tables(output_dir):
    """Write one Parquet file per table. Parsing the DDL schemas requires an active Spark session."""
    rng = np.random.default_rng(0)
    for name, build_rows in _TABLE_BUILDERS.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_struct_array(
            pa.array(list(build_rows(rng)), pa.struct(schema))
        )
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def _with_ids(rng, rows):
    rows = list(rows)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + len(rows) // 2),
        *range(-9, len(rows)),
    ]
    return [(ids[i], *row) for i, row in zip(rng.permutation(len(rows)), rows)]


def _make_example(rng, dataset):
    """Return a label and features that predict it, as a dense vector or sparse IDs and values."""
    label = int(rng.integers(3 if dataset == "flower" else 2))
    if dataset == "biopsy":
        return label, np.clip(rng.normal(3 + 4 * label, 1.8, 9).round(), 1, 10).tolist()
    if dataset == "flower":
        return label, rng.normal(3 + 1.5 * np.eye(4)[label], 0.3).round(1).tolist()
    if dataset == "housing":
        x = rng.normal(2, 1, 13)
        price = round(20 + 5 * x[0] - 3 * x[12] + rng.normal(), 1)
        return price, (x * 2.0 ** np.arange(13)).tolist()
    informative_id = int(rng.integers(1, 4)) + 3 * label
    rare_ids = WIDTHS[dataset] - rng.integers(1, 100, 3)
    return label, ([0, informative_id, *rare_ids.tolist()], [1.0, 1.0, 0.5, 0.25, 0.0])


def _examples(rng, dataset, split):
    third = SPLIT_SIZES[split] // 3
    return [_make_example(rng, dataset) for _ in range(2 * third)] + [
        _make_example(rng, dataset)
    ] * third


def _make_edge_case_examples(rng, dataset):
    label, x = _make_example(rng, dataset)
    if dataset in DENSE:
        feature_cases = [
            None,
            [],
            x[1:],
            x + [1.0],
            *([value, *x[1:]] for value in (None, nan, -inf)),
        ]
        label_cases = [None, nan, inf, -0.5, 1.5, 7, 0, 1]
        return [(label, case) for case in feature_cases] + [
            (case, x) for case in label_cases
        ]
    feature_cases = [
        (None, None),
        ([], None),
        ([1], []),
        ([None], [1.0]),
        ([1], [None]),
        ([1], [nan]),
    ]
    feature_cases += [
        ([-1], [1.0]),
        ([WIDTHS[dataset]], [1.0]),
        ([9, 8] * 500, [0.0] * 1000),
    ]
    return [(label, case) for case in feature_cases] + [(None, x), (-1, x)]


def _make_example_table_builder(datasets):
    def generate_rows(rng):
        for dataset, split in product(datasets, SPLIT_SIZES):
            for label, x in _examples(rng, dataset, split) + _make_edge_case_examples(
                rng, dataset
            ):
                yield dataset, split, *([x] if dataset in DENSE else x), label
        for unknown_name in (datasets[0].upper(), "", "007", "a/b=%"):
            yield unknown_name, unknown_name, *(
                [[1.0]] if datasets == DENSE else [[1], [1.0]]
            ), 1

    return lambda rng: _with_ids(rng, generate_rows(rng))


def _soft_examples(rng):
    def generate_rows():
        for split in SPLIT_SIZES:
            for _, x in _examples(rng, "flower", split):
                yield split, x, (np.exp(x[:3]) / np.exp(x[:3]).sum()).round(3).tolist()
            for edge_case in (
                None,
                [],
                [0.5, 0.5],
                [3, 1, 1],
                [0, 0, 0],
                [1.5, -0.5, 0],
                [None, 1, 0],
            ):
                yield split, x, edge_case
            yield from (
                (split, edge_case, [1, 0, 0])
                for edge_case in (None, x[1:], [nan, *x[1:]])
            )

    return _with_ids(rng, generate_rows())


def _format_line(dataset, label, x):
    if dataset in SPARSE:
        output_label = float(label) if dataset == "advert" else label
        return " ".join([str(output_label), *map("{}:{}".format, *x)])
    fields = {
        "biopsy": [*x, label],
        "flower": [label, *x],
        "housing": ["id", *x, label],
    }
    return ",".join(map(str, fields[dataset]))


def _text_lines(rng):
    for dataset, split in product(DENSE + SPARSE, SPLIT_SIZES):
        lines = [
            _format_line(dataset, *example)
            for example in _examples(rng, dataset, split)
        ]
        valid_line, suffix = lines[0], "csv" if dataset in DENSE else "libsvm"
        lines += ["", " \t", f" {valid_line}\r", f"{valid_line},", f"{valid_line} note"]
        lines += [f"{valid_line} 1:2:3", valid_line[4:]]
        lines += [
            valid_line.replace(".0", token, 1)
            for token in (".", "f", "e39", "e-60", "٣", " 1")
        ]
        lines += [
            token + valid_line[valid_line.find(",") :]
            for token in ("", "?", "NaN", "+1", "-0", ".1e1")
        ]
        for file_index, name in enumerate(FILE_NAMES):
            for line_index, line in enumerate(lines[file_index::3]):
                yield f"data/{dataset}/{split}/{name}.{suffix}", 1 + line_index * 10 ** (
                    6 * file_index
                ), line
        for edge_case_path in (
            f"deep/er.{suffix}",
            f"old.{suffix}.bak",
            f"loud.{suffix.upper()}",
        ):
            yield f"data/{dataset}/{split}/{edge_case_path}", 1, valid_line


def _encode_record(dataset, label, x, packed=True):
    encoded_label = (
        wire.integers(label)
        if dataset in ("biopsy", "census")
        else wire.encode_float_feature(label)
    )
    if dataset in DENSE:
        return wire.example(
            label=encoded_label, features=wire.encode_float_feature(*x, packed=packed)
        )
    ids = wire.integers(*x[0], packed=packed)
    values = wire.encode_float_feature(*x[1])
    return wire.example(ids=ids, label=encoded_label, values=values)


def _make_corrupted_variants(data):
    bit_flipped = (
        data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :] for i in (8, len(data) - 1)
    )
    return [b"", data[:5], data[:-1], *bit_flipped]


def _record_files(rng):
    for dataset, split in product(DENSE + SPARSE, SPLIT_SIZES):
        payloads = [
            _encode_record(dataset, *example)
            for example in _examples(rng, dataset, split)
        ]
        edge_cases = [
            b"",
            payloads[0][:-1],
            _encode_record(dataset, *_make_example(rng, dataset), packed=False),
        ]
        for label in (
            wire.integers(),
            wire.integers(0, 1),
            wire.integers(-4),
            wire.encode_float_feature(nan),
        ):
            edge_cases.append(
                payloads[0]
                + wire.example(label=label, extra=wire.encode_float_feature(1))
            )
        files = {
            name: wire.frame_records(*(edge_cases + payloads)[i::3])
            for i, name in enumerate(FILE_NAMES)
        }
        files |= enumerate(_make_corrupted_variants(wire.frame_records(*payloads[:12])))
        for name, data in files.items():
            yield f"records/{dataset}/{split}/{name}.tfrecords", data
        yield f"records/{dataset}/{split}/left.tfrecords.tmp", files["archive"]


def _event_files(rng):
    def generate_events(steps):
        tags = ("loss", "loss_1", "Loss", "train_auc", "validate_accuracy", "größe")
        for step in steps:
            values = rng.choice([0.0, 0.25, 0.5, nan, inf], len(tags))
            yield wire.encode_event(
                float(rng.integers(3)), step, **dict(zip(tags, values))
            )

    for i, run in enumerate(["hot", "hot", "hot", "", "Hot", "ü", "a", "b", "c"]):
        events = [
            wire.encode_event(1.0, 0),
            b"\x0a\x7f",
            *generate_events([0, 10, 10, -1, 2**63 - 1][: i + 3]),
        ]
        yield f"logs/{run}/{FILE_NAMES[i % 3]}", run, wire.frame_records(*events)
    for i, data in enumerate(
        _make_corrupted_variants(wire.frame_records(*generate_events([10, 20])))
    ):
        yield f"logs/hot/{i}", "hot", data


def _scan_files(rng):
    images = [
        rng.integers(-900, 900, shape).astype("<i2") for shape in [(512, 512), (1, 1)]
    ]
    images += [np.full((3, 70), 65535, "<u2"), np.eye(64, dtype="u1")]
    patient_ids = (b"hot ", b"hot\0", b"p1", b"P1", b"p2", b"")
    for split, (i, patient_id) in product(SPLIT_SIZES, enumerate(patient_ids)):
        data = scans.encode_scan(
            images[i % 4], patient_id, (scans.EXPLICIT, scans.IMPLICIT)[i % 2]
        )
        yield f"scans/{split}/{FILE_NAMES[i % 3]}{i}.dcm", data
    yield "scans/train/empty.dcm", b""
    yield "scans/train/cut.dcm", scans.encode_scan(images[3])[:-1]


def _patient_labels(rng):
    rows = [
        *[("hot", 0)] * 3,
        ("hot", 1),
        ("hot", None),
        ("p1", 0),
        ("p2 ", 1),
        (None, 1),
    ]
    return [(2**i, *row) for i, row in enumerate(rows)]


def _photos(rng):
    shapes = [(1, 1, 3), (300, 2, 4), (5, 225, 3), (2, 2, 1), (0, 3, 3)]
    rows = [(*shape, rng.integers(0, 256, shape).ravel().tolist()) for shape in shapes]
    rows += [(None, 1, 3, [1, 2, 3]), (-1, -1, 3, [1, 2, 3])]
    rows += [(1, 1, 3, None), (1, 1, 3, [1, None, 3])]
    return _with_ids(rng, [*rows, (2**31 - 1, 2**31 - 1, 3, [1]), *[rows[0]] * 4])


def _saved_models(rng):
    def make_dense_shapes(*widths):
        names = [*(f"layer{i}" for i in range(len(widths) - 2)), "out"]
        return dict(zip(names, pairwise(widths)))

    conv_shapes = {"conv0": (3, 3, 1, 8), "conv1": (3, 3, 8, 8), "conv2": (3, 3, 8, 8)}
    models = {
        "biopsy_dnn": ("dnn", make_dense_shapes(9, 6, 5, 2)),
        "biopsy_lr": ("lr", {"wide": (9, 2)}),
        "biopsy_cnn": ("cnn", {"conv0": (3, 3, 1, 8), "out": (72, 2)}),
        "biopsy_lstm": ("lstm", {"fw": (7, 16), "out": (4, 2)}),
        "biopsy_bilstm": (
            "bidirectional_lstm",
            {"fw": (5, 8), "bw": (5, 8), "out": (4, 2)},
        ),
        "biopsy_gru": ("gru", {"gates": (7, 8), "cand": (7, 4), "out": (4, 2)}),
        "flower_dnn": ("dnn", make_dense_shapes(4, 5, 3)),
        "housing_dnn": ("dnn", make_dense_shapes(13, 4, 1)),
        "census_dnn": ("dnn", make_dense_shapes(124, 6, 2)),
        "census_wide_deep": (
            "wide_and_deep",
            {"wide": (124, 2)} | make_dense_shapes(124, 6, 2),
        ),
        "advert_wide_deep": (
            "wide_and_deep",
            {"wide": (0, 2)} | make_dense_shapes(0, 8, 2),
        ),
        "scan_cnn": ("pooled_cnn", conv_shapes | {"out": (512, 2)}),
    }
    model_versions = product(
        models.items(), ("export", "checkpoint"), (1, 9, 10, 2**40)
    )
    for (name, (kind, layers)), stage, version in model_versions:
        shapes = {f"{layer}/w": shape for layer, shape in layers.items() if shape[0]}
        shapes |= {f"{layer}/b": shape[-1:] for layer, shape in layers.items()}
        tensors = [
            (tensor_name, shape, rng.normal(0, 0.3, shape).ravel().tolist())
            for tensor_name, shape in shapes.items()
        ]
        is_complete = version < 2**40 and (name, stage) != ("biopsy_gru", "checkpoint")
        metadata = name.partition("_")[0], kind, [None, f"class of {version}"]
        if (name, stage, version) != ("biopsy_lr", "export", 1):
            path = f"{stage}s/{name}/{version}"
            yield path, name, stage, version, is_complete, *metadata, (
                tensors if is_complete else tensors[:1]
            )


def _feature_weights(rng):
    ids = [0, 1, 4, 77, *range(2**40 - 60, 2**40)]
    return [
        (id_, rng.normal(size=2).tolist(), rng.normal(size=8).tolist()) for id_ in ids
    ]


def _request_bodies(rng):
    for i in range(120):
        labels, rows = zip(
            *(_make_example(rng, "biopsy" if i % 9 else "flower") for _ in range(6))
        )
        dense_body = {"features": rows, "key": [1, 1, 2.5, 0, -1, 1e30], "x": {}}
        yield "predict_json", json.dumps(dense_body)
        yield "predict_text", ";".join(" ,".join(map(str, row)) for row in rows)
        yield "online_train", ";".join(map(_format_line, ["biopsy"] * 6, labels, rows))
        ids, values = _make_example(rng, "census")[1]
        indices = [[2, 2**40], [0, 3], [2, 0], [0, 1], [i % 4, 1]]
        sparse_body = {
            "keys": [7, 7, 2**62],
            "indexs": indices,
            "ids": ids,
            "values": values,
        }
        yield "predict_sparse", json.dumps(sparse_body | {"shape": [3, 124]})
    yield "predict_json", '{"key": [], "features": []}'


def _predict_requests(rng):
    def generate_rows():
        for route, body in _request_bodies(rng):
            model_names = ["biopsy_dnn", "biopsy_lr", "biopsy_gru", "flower_dnn", None]
            if route == "predict_sparse":
                model_names = ["census_dnn", "census_wide_deep", "biopsy_dnn"]
            column_options = [
                model_names,
                [None, None, 1, 9, 2, 2**40],
                [None, "", "serving_detail", "serving_detail", "other"],
                [None, [], ["keys", "keys"], ["softmax"], [None]],
                [None, "", body[:-2], body + ";", *[body] * 20],
            ]
            yield START, route, *(
                options[rng.integers(len(options))] for options in column_options
            )

    requests = _with_ids(rng, generate_rows())
    return requests + requests[:40] + requests[5:6] * (len(requests) // 2)


def _eval_outputs(rng):
    def generate_rows():
        runs = [
            (2**63 - 1, "biopsy_dnn", 2, 300),
            (-1, None, 2, 200),
            (0, "flower_dnn", 3, 200),
        ]
        runs += [(1, "unsaved", 20, 100), (2, "housing_dnn", 1, 100)]
        for run_id, model_name, n_classes, n_rows in runs:
            valid_logits = rng.normal(0, 2, (n_rows, n_classes)).round(1).tolist()
            outputs = [(float(rng.integers(n_classes)), row) for row in valid_logits]
            outputs += [
                (0.0, [value, *valid_logits[0][1:]])
                for value in (None, nan, inf, 1e3, -1e3, -0.0)
            ]
            outputs += [(0.0, None), (0.0, []), (0.0, [0.5] * n_classes)]
            outputs += [
                (label, valid_logits[0])
                for label in (None, nan, 0.5, -1.0, float(n_classes))
            ]
            for i, (label, logits) in enumerate(outputs):
                step = 5 if i == 0 else (-1, 10, 2**63 - 1)[i % 3]
                soft_label = [None, [0.25] * n_classes, [1.0], [nan] * n_classes][
                    min(i % 7, 3)
                ]
                eval_key = run_id, model_name, step, ("train", "validation")[i % 2]
                yield *eval_key, START + timedelta(
                    seconds=i / 8
                ), label, logits, soft_label

    return _with_ids(rng, generate_rows())


def _lineitem(rng):
    return [(1, 1, 0.1, 2.5, 1e-60, 0.0)] * 2 + [
        (2**63 - 1, None, None, None, nan, -inf)
    ]


_TABLE_BUILDERS = {
    "text_lines": _text_lines,
    "record_files": _record_files,
    "event_files": _event_files,
    "scan_files": _scan_files,
    "patient_labels": _patient_labels,
    "photos": _photos,
    "dense_examples": _make_example_table_builder(DENSE),
    "sparse_examples": _make_example_table_builder(SPARSE),
    "soft_examples": _soft_examples,
    "saved_models": _saved_models,
    "feature_weights": _feature_weights,
    "predict_requests": _predict_requests,
    "eval_outputs": _eval_outputs,
    "lineitem": _lineitem,
}
