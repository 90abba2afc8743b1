"""Test that network training queries score exactly the valid held-out rows and beat a baseline."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from emberfit.jobs.train import Workspace
from emberfit.plans import networks, streams
from tests.support import formulas, scans, texts, wire
from tests.support.compare import assert_same_rows
from tests.support.tables import CLASSES, WIDTHS, Tables, find_saved_model, all_finite


def table_labels(dataset, tables):
    return {
        (row["example_id"],): row["label"]
        for row in tables.labelled(dataset, "validation")
    }


def record_labels(dataset, tables):
    files = tables.files("record_files", f"records/{dataset}/validation/", ".tfrecords")
    labels = {}
    for path, record_no, example in wire.records(files):
        if dataset == "census":
            _, label, ids, _ = wire.parse_sparse_record(example, "int64")
            label = label if all(0 <= id_ < 124 for id_ in ids or []) else None
        else:
            label_type = "int64" if dataset == "biopsy" else "float"
            _, label, _ = wire.parse_dense_record(example, WIDTHS[dataset], label_type)
        if label is not None and (
            dataset == "housing" or int(label) in CLASSES[dataset]
        ):
            labels[path, record_no] = label if dataset == "housing" else int(label)
    return labels


def line_labels(dataset, tables):
    def parse(line):
        fields, tokens = line.split(","), line.split()
        if dataset == "biopsy":
            return texts.parse_labelled_fields(
                [field.strip(" \t\r") or "0" for field in fields], 9, 2
            )
        if dataset == "flower":
            return texts.parse_labelled_fields(
                fields[1:] + fields[:1], 4, 3, texts.number
            )
        entries = [token for token in tokens[1:] if ":" in token]
        return texts.parse_libsvm_tokens(tokens[:1] + entries, 2**40, texts.number)

    lines = tables.lines(f"data/{dataset}/validation/", (".csv", ".libsvm"))
    return {key: parsed[1] for key, line in lines.items() if (parsed := parse(line))}


def get_scan_labels(tables):
    labels = scans.patient_labels(tables)
    files = tables.files("scan_files", "scans/validation/")
    patients = {
        path: scan[0] for path in files if (scan := scans.parse_scan(files[path]))
    }
    return {
        (path,): labels[patient]
        for path, patient in patients.items()
        if patient in labels
    }


def assert_beats_baseline(result_df, labels, max_error_ratio):
    """Assert the error is at most ``max_error_ratio`` times that of the best constant predictor."""
    pdf = result_df.toPandas()
    keys = pdf.iloc[:, : result_df.columns.index("label")].itertuples(
        index=False, name=None
    )
    assert len(pdf) == len(labels) and dict(zip(keys, pdf["label"])) == labels
    if "p1" not in pdf:
        assert (
            (pdf["prediction"] - pdf["label"]) ** 2
        ).mean() <= max_error_ratio * pdf["label"].var()
        return
    baseline_errors = len(labels) - max(Counter(labels.values()).values())
    assert (
        pdf["prediction"] != pdf["label"]
    ).sum() <= max_error_ratio * baseline_errors
    probs = (
        pdf[["p0", "p1", "p2"]].to_numpy() if "p2" in pdf else np.c_[1 - pdf.p1, pdf.p1]
    )
    assert probs.sum(axis=1) == pytest.approx(1)
    assert (pdf["prediction"] == probs.argmax(axis=1)).all()


BIOPSY_LABELS = partial(table_labels, "biopsy")
TRAINING_CASES = {
    networks.train_dense_classifier: (partial(record_labels, "biopsy"), 0.4),
    networks.train_multiclass_classifier: (partial(record_labels, "flower"), 0.3),
    networks.train_regression_network: (partial(record_labels, "housing"), 0.35),
    networks.train_sparse_classifier: (partial(record_labels, "census"), 0.65),
    networks.train_dense_classifier_from_csv: (partial(line_labels, "biopsy"), 0.4),
    networks.train_cluster_classifier: (BIOPSY_LABELS, 0.4),
    networks.train_dense_wide_and_deep: (BIOPSY_LABELS, 0.4),
    networks.train_dense_with_dropout: (BIOPSY_LABELS, 0.4),
    networks.train_dense_with_batch_norm: (BIOPSY_LABELS, 0.4),
    networks.train_small_cnn: (BIOPSY_LABELS, 0.4),
    networks.train_lstm: (BIOPSY_LABELS, 0.4),
    networks.train_bidirectional_lstm: (BIOPSY_LABELS, 0.4),
    networks.train_gru: (BIOPSY_LABELS, 0.4),
    networks.train_sparse_with_dropout: (partial(table_labels, "census"), 0.65),
    networks.train_sparse_with_batch_norm: (partial(table_labels, "census"), 0.65),
    networks.train_sparse_wide_and_deep: (partial(table_labels, "advert"), 0.85),
    networks.csv_to_model_end_to_end: (partial(line_labels, "flower"), 0.3),
    networks.libsvm_to_model_end_to_end: (partial(line_labels, "advert"), 0.85),
}


DNN_WEIGHT_SHAPES = {"layer1/w": (128, 32), "layer2/w": (32, 8), "out/w": (8, 2)}
THREE_CLASS_ARCHITECTURE = "dnn", DNN_WEIGHT_SHAPES | {
    "layer0/w": (4, 128),
    "out/w": (8, 3),
}
# Model kind and selected shapes for exports other than the default binary DNN (DNN_WEIGHT_SHAPES).
EXPECTED_ARCHITECTURES = {
    networks.train_multiclass_classifier: THREE_CLASS_ARCHITECTURE,
    networks.train_regression_network: ("dnn", DNN_WEIGHT_SHAPES | {"out/w": (8, 1)}),
    networks.train_cluster_classifier: ("dnn", {"layer0/w": (9, 10), "out/w": (20, 2)}),
    networks.train_dense_wide_and_deep: (
        "wide_and_deep",
        DNN_WEIGHT_SHAPES | {"wide/w": (9, 2)},
    ),
    networks.train_dense_with_batch_norm: (
        "dnn",
        DNN_WEIGHT_SHAPES | {"layer0/mean": (128,), "out/mean": (2,)},
    ),
    networks.train_small_cnn: ("cnn", {"conv0/w": (3, 3, 1, 8), "out/w": (72, 2)}),
    networks.train_lstm: ("lstm", {"fw/w": (131, 512), "out/w": (128, 2)}),
    networks.train_bidirectional_lstm: ("bidirectional_lstm", {"bw/w": (67, 256)}),
    networks.train_gru: ("gru", {"gates/w": (131, 256), "cand/w": (131, 128)}),
    networks.train_sparse_with_batch_norm: (
        "dnn",
        DNN_WEIGHT_SHAPES | {"layer1/mean": (32,)},
    ),
    networks.train_sparse_wide_and_deep: (
        "wide_and_deep",
        DNN_WEIGHT_SHAPES | {"wide/b": (2,)},
    ),
    networks.csv_to_model_end_to_end: THREE_CLASS_ARCHITECTURE,
    networks.libsvm_to_model_end_to_end: ("lr", {"wide/b": (2,)}),
}


@pytest.fixture
def assert_recorded(spark, tmp_path, monkeypatch):
    """Return a function that checks a workspace's export, checkpoints, event log and metric log."""
    monkeypatch.setattr(networks, "scratch_folder", lambda *_: str(tmp_path))

    def check_artifacts(kind, shapes, time_based_checkpoints=False):
        workspace, [run_dir] = (
            Workspace(spark, tmp_path),
            (tmp_path / "events").iterdir(),
        )
        model = workspace.store.load(run_dir.name)
        assert model.kind == kind
        assert {name: model.tensors[name].shape for name in shapes} == shapes
        checkpoint_steps = workspace.store.versions(run_dir.name, "checkpoint")
        logged_steps = sorted(
            row.step for row in workspace.metric_log.history().collect()
        )
        assert len(list(run_dir.iterdir())) == len(logged_steps) >= 2
        assert (
            checkpoint_steps[-1] == logged_steps[-1]
            if time_based_checkpoints
            else checkpoint_steps == logged_steps
        )

    return check_artifacts


@pytest.mark.parametrize("query", TRAINING_CASES)
def test_network_beats_constant_baseline(spark, sample, query, assert_recorded):
    get_labels, max_error_ratio = TRAINING_CASES[query]
    assert_beats_baseline(
        query(spark, sample.folder), get_labels(sample), max_error_ratio
    )
    assert_recorded(
        *EXPECTED_ARCHITECTURES.get(query, ("dnn", DNN_WEIGHT_SHAPES)),
        query is networks.train_cluster_classifier,
    )


def test_scan_cnn_detects_nodules(spark, data_root, assert_recorded):
    tables = Tables(data_root / "sf0.1")
    assert_beats_baseline(
        networks.train_scan_cnn(spark, tables.folder), get_scan_labels(tables), 0.6
    )
    assert_recorded("pooled_cnn", {"conv2/w": (3, 3, 8, 8), "out/w": (8, 2)})


def test_soft_label_training_reaches_near_optimal_loss(spark, tables, assert_recorded):
    splits = {"train": {}, "validation": {}}
    for row in tables.rows("soft_examples"):
        x, soft_labels = row["features"] or [], row["soft_label"] or []
        is_well_formed = (len(x), len(soft_labels)) == (4, 3) and all_finite(
            x + soft_labels
        )
        if (
            is_well_formed
            and min(soft_labels) >= 0
            and abs(sum(soft_labels) - 1) <= 0.01
        ):
            splits[row["split"]][row["example_id"]] = soft_labels
    pdf = networks.train_on_soft_labels(spark, tables.folder).toPandas()
    assert sorted(pdf["example_id"]) == sorted(splits["validation"])
    soft_labels = np.array([splits["validation"][id_] for id_ in pdf["example_id"]])

    def cross_entropy(probs):
        return -(soft_labels * np.log(np.where(soft_labels > 0, probs, 1))).sum(axis=1)

    assert pdf["loss"].to_numpy() == pytest.approx(
        cross_entropy(pdf[["p0", "p1", "p2"]])
    )
    optimal_loss = cross_entropy(soft_labels)
    baseline_loss = cross_entropy(np.mean(list(splits["train"].values()), axis=0))
    assert pdf["loss"].mean() <= 0.8 * optimal_loss.mean() + 0.2 * baseline_loss.mean()
    assert_recorded(*THREE_CLASS_ARCHITECTURE)


def test_stream_collects_metrics_from_resumed_run(spark, sample):
    checkpoint = find_saved_model(sample.saves(), "biopsy_dnn", "checkpoint")
    expected = []
    train, validation = (
        sample.arrays("biopsy", split)[1:] for split in ("train", "validation")
    )
    steps = range(checkpoint["model_version"] + 1, checkpoint["model_version"] + 31)
    for step, tensors in zip(
        steps, formulas.adagrad_steps(checkpoint["tensors"], *train)
    ):
        for split, (x, labels) in {"train": train, "validate": validation}.items():
            if step % 10 == 0:
                logits = formulas.logits(tensors, x)
                if split == "train":
                    expected.append((step, "loss", formulas.mean_loss(logits, labels)))
                expected.append(
                    (step, f"{split}_accuracy", np.mean(logits.argmax(1) == labels))
                )
                expected.append(
                    (step, f"{split}_auc", formulas.bucketed_auc(logits, labels))
                )
    assert_same_rows(
        streams.follow_training_stream(spark, sample.folder), expected, 1e-6
    )


def test_online_learning_processes_each_valid_request_once(spark, tables):
    expected_count = 0
    for request in tables.requests("online_train"):
        rows = [row.split(",") for row in (request["body"] or "").split(";")]
        expected_count += (
            len(rows)
            if all(texts.parse_labelled_fields(row, 9, 2) for row in rows)
            else 0
        )
    result_df = streams.online_training_stream(spark, tables.folder)
    assert result_df.first()["examples_seen"] == expected_count
    assert_beats_baseline(result_df, BIOPSY_LABELS(tables), 0.5)


def test_continuous_training_validates_until_stopped(spark, sample):
    history = (
        networks.train_until_stopped(spark, sample.folder)
        .toPandas()
        .sort_values("step")
    )
    assert len(history) >= 2
    assert list(history["step"]) == list(range(10, 10 * len(history) + 1, 10))
    assert history["loss"].iloc[-1] < history["loss"].iloc[0]
    assert history["validate_accuracy"].iloc[-1] > 0.9
