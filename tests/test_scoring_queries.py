"""Test queries that score with saved models against reference implementations of those models."""

import numpy as np

from emberfit.plans import scoring, streams
from tests.support import formulas, scans, texts, wire
from tests.support.compare import assert_same_rows
from tests.support.formulas import logits, softmax
from tests.support.tables import find_saved_model, all_finite

FULLY_CONNECTED_KINDS = ("lr", "dnn", "wide_and_deep")


def weights(tables, model_name, stage="export", version=None):
    return find_saved_model(tables.saves(), model_name, stage, version)["tensors"]


def logits_to_prediction(outputs):
    return softmax(outputs)[1], outputs.argmax()


def load_biopsy_examples(tables):
    rows = tables.dense("biopsy")
    return [row["example_id"] for row in rows], np.array(
        [row["features"] for row in rows]
    )


def report(tables, model_name, examples):
    checkpoint = find_saved_model(tables.saves(), model_name, "checkpoint")
    valid_examples = list(filter(None, examples))
    x, labels = map(np.array, zip(*valid_examples))
    outputs = logits(checkpoint["tensors"], x)
    p1 = softmax(outputs)[:, 1]
    accuracy = (outputs.argmax(axis=1) == labels).mean()
    auc = formulas.pairwise_auc(p1.round(9), labels == 1)
    counts = len(valid_examples), len(examples) - len(valid_examples)
    return [(checkpoint["model_version"], *counts, accuracy, p1.mean(), auc)]


def test_inference_on_csv(spark, tables):
    lines = tables.lines("data/biopsy/validation/", ".csv").values()
    examples = [
        texts.parse_labelled_fields(line.split(","), 9, 2, texts.number)
        for line in lines
    ]
    expected = report(tables, "biopsy_dnn", examples)
    assert_same_rows(scoring.infer_dense_csv(spark, tables.folder), expected)


def test_inference_on_libsvm(spark, tables):
    lines = tables.lines("data/census/validation/", ".libsvm").values()
    parsed = [texts.parse_libsvm_tokens(line.split(), 124) for line in lines]
    examples = [
        record and (formulas.to_dense_vector(record[0]), record[1]) for record in parsed
    ]
    expected = report(tables, "census_dnn", examples)
    assert_same_rows(scoring.infer_sparse_libsvm(spark, tables.folder), expected)


def test_inference_on_tfrecords(spark, tables):
    files = tables.files("record_files", "records/census/validation/", ".tfrecords")
    examples = []
    for *_, record in wire.records(files):
        _, label, ids, values = wire.parse_sparse_record(record, "int64")
        is_valid = label in (0, 1) and all(0 <= id_ < 124 for id_ in ids)
        examples.append(
            (formulas.to_dense_vector(zip(ids, values)), label) if is_valid else None
        )
    expected = report(tables, "census_dnn", examples)
    assert_same_rows(scoring.infer_sparse_tfrecords(spark, tables.folder), expected)


def test_batch_scoring_ignores_a_tenth_field(spark, tables):
    tensors = weights(tables, "biopsy_dnn", version=1)
    expected = []
    for key, line in tables.lines("data/biopsy/", ".csv").items():
        x = list(map(texts.number, line.split(",")))
        if len(x) in (9, 10) and None not in x[:9]:
            outputs = logits(tensors, x[:9])
            expected.append((*key, *softmax(outputs), outputs.argmax()))
    assert_same_rows(scoring.batch_score_csv(spark, tables.folder), expected)


def test_routing_uses_requested_model_and_outputs(spark, tables):
    default_outputs = {"keys", "prediction"}
    saved_models = tables.saves()
    expected = []
    outputs_by_signature = dict.fromkeys([None, "", "serving_default"], default_outputs)
    outputs_by_signature["serving_detail"] = default_outputs | {"softmax"}
    for request in tables.requests("predict_json"):
        model = find_saved_model(
            saved_models, request["model_name"], version=request["model_version"]
        )
        available = outputs_by_signature.get(request["signature"], set())
        requested = set(request["output_filter"] or available)
        if not (
            model
            and model["kind"] in FULLY_CONNECTED_KINDS
            and available
            and requested <= available
        ):
            continue
        tensors = model["tensors"]
        for pos, (key, x) in enumerate(texts.dense_examples(request) or []):
            if len(x) == len(tensors.get("wide/w", tensors.get("layer0/w", []))):
                probabilities = softmax(logits(tensors, x))
                all_outputs = {
                    "keys": key,
                    "prediction": probabilities.argmax(),
                    "softmax": probabilities.max(),
                }
                filtered_outputs = [
                    value if name in requested else None
                    for name, value in all_outputs.items()
                ]
                expected.append(
                    (
                        request["request_id"],
                        pos,
                        model["model_version"],
                        *filtered_outputs,
                    )
                )
    assert_same_rows(scoring.score_routed_requests(spark, tables.folder), expected)


def test_sparse_routing_uses_requested_model(spark, tables):
    saved_models = [model for model in tables.saves() if model["dataset"] == "census"]
    expected = []
    for request in tables.requests("predict_sparse"):
        if model := find_saved_model(
            saved_models, request["model_name"], version=request["model_version"]
        ):
            for pos, (key, ids, values) in enumerate(
                texts.sparse_examples(request) or []
            ):
                scores = logits_to_prediction(
                    logits(model["tensors"], formulas.to_dense_vector(zip(ids, values)))
                )
                expected.append(
                    (request["request_id"], pos, model["model_version"], key, *scores)
                )
    assert_same_rows(scoring.score_sparse_requests(spark, tables.folder), expected)


def test_streamed_requests_are_scored_exactly_once(spark, tables):
    tensors = weights(tables, "biopsy_dnn", "checkpoint")
    expected = [
        (request["request_id"], pos, key, *logits_to_prediction(logits(tensors, x)))
        for request in tables.requests("predict_json", "predict_text")
        for pos, (key, x) in enumerate(texts.dense_examples(request) or [])
        if len(x) == 9
    ]
    assert_same_rows(streams.score_request_stream(spark, tables.folder), expected)


def test_streaming_auc_aggregates_all_outputs_per_run_and_split(spark, tables):
    runs = {}
    for row in tables.rows("eval_outputs"):
        outputs = row["logits"] or []
        if (
            len(outputs) > 1
            and all_finite(outputs)
            and row["label"] in range(len(outputs))
        ):
            runs.setdefault((row["run_id"], row["split"]), []).append(
                (outputs, int(row["label"]))
            )
    expected = [
        (*key, len(rows), formulas.bucketed_auc(*map(np.array, zip(*rows))))
        for key, rows in runs.items()
    ]
    assert_same_rows(streams.monitor_auc_stream(spark, tables.folder), expected)


def densify_sparse_inputs(tables, tensors, rows):
    """Return the advert model's tensors and a dense input matrix, limited to the feature ids in `rows`."""
    feature_ids = {id_ for row in rows for id_, _ in row["entries"]}
    index_by_id = {id_: index for index, id_ in enumerate(feature_ids)}
    matrices = {
        "wide/w": np.zeros((len(index_by_id), 2)),
        "layer0/w": np.zeros((len(index_by_id), 8)),
    }
    for row in tables.rows("feature_weights"):
        if (index := index_by_id.get(row["feature_no"])) is not None:
            matrices["wide/w"][index] = row["wide_row"]
            matrices["layer0/w"][index] = row["layer0_row"]
    entries = (
        [(index_by_id[id_], value) for id_, value in row["entries"]] for row in rows
    )
    return tensors | matrices, np.array(
        [
            formulas.to_dense_vector(row_entries, len(index_by_id))
            for row_entries in entries
        ]
    )


def compute_reference_outputs(tables, model, rows):
    tensors, kind = model["tensors"], model["kind"]
    if model["dataset"] == "advert":
        return logits(*densify_sparse_inputs(tables, tensors, rows))
    if model["dataset"] == "census":
        return logits(
            tensors, [formulas.to_dense_vector(row["entries"]) for row in rows]
        )
    x = np.array([row["features"] for row in rows])
    if kind in FULLY_CONNECTED_KINDS:
        return logits(tensors, x)
    if kind == "cnn":
        last_hidden = [
            formulas.conv_relu(tensors, "conv0", row.reshape(3, 3, 1)).ravel()
            for row in x
        ]
    elif kind == "gru":
        last_hidden = formulas.gru(tensors, np.hsplit(x, 3))
    else:
        steps = {"fw": np.hsplit(x, 3), "bw": [x[:, 6:]]}
        directions = [name for name in steps if f"{name}/w" in tensors]
        last_hidden = np.hstack(
            [formulas.lstm(tensors, name, steps[name]) for name in directions]
        )
    return formulas.dense_layer(tensors, "out", np.array(last_hidden))


def test_every_export_kind_scores_its_assigned_examples(spark, tables):
    saved_models, expected = tables.saves(), []
    examples = tables.rows("dense_examples") + tables.rows("sparse_examples")
    for dataset in ("biopsy", "census", "advert"):
        exports = [
            m for m in saved_models if (m["dataset"], m["stage"]) == (dataset, "export")
        ]
        model_names = sorted({model["model_name"] for model in exports})
        valid_rows = (tables.dense if dataset == "biopsy" else tables.sparse)(dataset)
        ids = [row["example_id"] for row in examples if row["dataset"] == dataset]
        for index, name in enumerate(model_names):
            rows = [
                row
                for row in valid_rows
                if row["example_id"] % len(model_names) == index
            ]
            model, responses = find_saved_model(saved_models, name), {}
            for row, outputs in zip(
                rows, compute_reference_outputs(tables, model, rows)
            ):
                responses[row["example_id"]] = (
                    "ok",
                    model["model_version"],
                    *logits_to_prediction(outputs),
                )
            assigned_ids = [id_ for id_ in ids if id_ % len(model_names) == index]
            rejected_response = "rejected", None, None, None
            expected += [
                (dataset, id_, name, *responses.get(id_, rejected_response))
                for id_ in assigned_ids
            ]
    assert_same_rows(scoring.serve_every_export_kind(spark, tables.folder), expected)


def test_next_release_is_fine_tuned_from_served_version(spark, sample):
    train, validation = (
        sample.labelled("advert", split) for split in ("train", "validation")
    )
    old_weights, x = densify_sparse_inputs(
        sample, weights(sample, "advert_wide_deep"), train + validation
    )
    steps = formulas.adagrad_steps(
        old_weights, x[: len(train)], [row["label"] for row in train]
    )
    new_weights = [next(steps) for _ in range(10)][-1]
    exports = [row for row in sample.rows("saved_models") if row["stage"] == "export"]
    version = 1 + max(
        row["model_version"] for row in exports if row["dataset"] == "advert"
    )
    scores = (
        softmax(logits(tensors, x[len(train) :]))[:, 1]
        for tensors in (old_weights, new_weights)
    )
    keys = [(row["example_id"], row["label"], version) for row in validation]
    expected = [(*key, *p1) for key, *p1 in zip(keys, *scores)]
    assert_same_rows(
        scoring.release_next_sparse_version(spark, sample.folder), expected
    )


def test_regression_network(spark, tables):
    tensors = weights(tables, "housing_dnn")
    expected = []
    for row in tables.dense("housing"):
        [prediction], label = logits(tensors, row["features"]), row["label"]
        squared_error = (prediction - label) ** 2 if all_finite([label]) else None
        expected.append((row["example_id"], prediction, squared_error))
    assert_same_rows(scoring.score_regression_network(spark, tables.folder), expected)


def test_small_convolutional_network(spark, tables):
    tensors = weights(tables, "biopsy_cnn")
    expected = []
    for id_, x in zip(*load_biopsy_examples(tables)):
        feature_maps = formulas.conv_relu(tensors, "conv0", x.reshape(3, 3, 1))
        expected.append(
            (
                id_,
                *logits_to_prediction(
                    formulas.dense_layer(tensors, "out", feature_maps.ravel())
                ),
            )
        )
    assert_same_rows(scoring.score_small_cnn(spark, tables.folder), expected)


def test_pooled_convolutional_network(spark, tables):
    tensors = weights(tables, "scan_cnn")
    expected = []
    for path, data in tables.files("scan_files").items():
        if (scan := scans.parse_scan(data)) and scan[1].shape == (512, 512):
            image = scan[1][:, :, None].astype(float)
            for name in ("conv0", "conv1", "conv2"):
                image = formulas.max_pool(formulas.conv_relu(tensors, name, image))
            expected.append(
                (
                    path,
                    *logits_to_prediction(
                        formulas.dense_layer(tensors, "out", image.ravel())
                    ),
                )
            )
    assert expected
    assert_same_rows(scoring.score_scan_cnn(spark, tables.folder), expected)


def test_lstm_networks(spark, tables):
    lstm_weights = weights(tables, "biopsy_lstm")
    bilstm_weights = weights(tables, "biopsy_bilstm")
    ids, x = load_biopsy_examples(tables)
    steps = np.hsplit(x, 3)
    bilstm_hidden = np.hstack(
        [
            formulas.lstm(bilstm_weights, "fw", steps),
            formulas.lstm(bilstm_weights, "bw", steps[2:]),
        ]
    )
    outputs = {
        "biopsy_lstm": formulas.dense_layer(
            lstm_weights, "out", formulas.lstm(lstm_weights, "fw", steps)
        ),
        "biopsy_bilstm": formulas.dense_layer(bilstm_weights, "out", bilstm_hidden),
    }
    expected = [
        (name, id_, *logits_to_prediction(z))
        for name in outputs
        for id_, z in zip(ids, outputs[name])
    ]
    assert_same_rows(scoring.score_lstm_models(spark, tables.folder), expected)


def test_gru_network(spark, tables):
    tensors, (ids, x) = weights(tables, "biopsy_gru"), load_biopsy_examples(tables)
    outputs = formulas.dense_layer(
        tensors, "out", formulas.gru(tensors, np.hsplit(x, 3))
    )
    expected = [(id_, *logits_to_prediction(z)) for id_, z in zip(ids, outputs)]
    assert_same_rows(scoring.score_gru(spark, tables.folder), expected)


def test_sparse_wide_and_deep_network_components(spark, tables):
    tensors = weights(tables, "census_wide_deep")
    expected = []
    for row in tables.sparse("census"):
        x = formulas.to_dense_vector(row["entries"])
        wide = formulas.dense_layer(tensors, "wide", x)
        deep = formulas.deep_logits(tensors, x)
        expected.append(
            (
                row["example_id"],
                *np.diff(wide),
                *np.diff(deep),
                *logits_to_prediction(wide + deep),
            )
        )
    assert_same_rows(scoring.score_sparse_wide_and_deep(spark, tables.folder), expected)


def test_saved_models_are_compared_on_the_same_examples(spark, tables):
    (_, x, labels), expected = tables.arrays("biopsy", "validation"), []
    for model in tables.saves():
        if model["dataset"] == "biopsy" and model["kind"] in FULLY_CONNECTED_KINDS:
            outputs = logits(model["tensors"], x)
            accuracy = (outputs.argmax(axis=1) == labels).mean()
            auc = formulas.pairwise_auc(softmax(outputs)[:, 1].round(9), labels == 1)
            loss = formulas.mean_loss(outputs, labels)
            expected.append((model["model_path"], len(x), accuracy, loss, auc))
    assert_same_rows(scoring.compare_saved_models(spark, tables.folder), expected)
