"""Queries that apply, compare and publish saved models."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberfit.functions.arrays import is_finite
from emberfit.jobs import examples, infer, serve
from emberfit.jobs.publish import export_latest_checkpoints, release
from emberfit.models.catalog import load_model
from emberfit.models.model import CHECKPOINT
from emberfit.models.network import FULLY_CONNECTED, Network
from emberfit.models.store import ModelStore
from emberfit.operators.embedding import embed_sum
from emberfit.operators.joins import look_up
from emberfit.operators.scoring import (
    probability_columns,
    score,
    select_binary_predictions,
)
from emberfit.plans import tables
from emberfit.plans.tables import (
    BIOPSY,
    CENSUS,
    EXAMPLE_KEY,
    read_matching_files,
    read_table,
)
from emberfit.runtime import (
    truncate_lineage,
    scratch_folder,
    ensure_parallelism,
    union_all,
)
from emberfit.sources.csv import CsvLayout
from emberfit.sources.dicom import FULL_SLICE_SIDE, read_slices
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.quarantine import (
    OK,
    apply_checks,
    first_failed_check,
    mask_columns_by_status,
    write_with_quarantine,
)
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.trainer import fit

_MAX_BROADCAST_NAMES = 100_000


def infer_dense_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest checkpoint on the biopsy validation CSV files.

    Use this to decide whether to export a checkpoint. Writes the probabilities as CSV and returns
    a single row with the counts, the accuracy and the exact AUC.
    """
    lines = read_matching_files(
        spark, data_dir, "text_lines", "data/biopsy/validation/**.csv"
    )
    validated = examples.from_lines(
        lines, CsvLayout(BIOPSY.width, label_type="float"), BIOPSY
    )
    return _infer(data_dir, validated, "biopsy_dnn", examples.LINE_KEY)


def infer_sparse_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest checkpoint on the census validation LIBSVM files.

    Works like ``infer_dense_csv``. Lines with a feature id unknown to the model are quarantined
    rather than partially scored.
    """
    lines = read_matching_files(
        spark, data_dir, "text_lines", "data/census/validation/**.libsvm"
    )
    validated = examples.from_lines(lines, LibsvmLayout(), CENSUS)
    return _infer(data_dir, validated, "census_dnn", examples.LINE_KEY)


def infer_sparse_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest checkpoint on the census validation TFRecord files.

    Works like ``infer_sparse_libsvm``, on the same validation files that training uses. File
    corruption is reported but not counted as a rejected record.
    """
    pattern = "records/census/validation/**.tfrecords"
    files = read_matching_files(spark, data_dir, "record_files", pattern)
    return _infer(
        data_dir,
        examples.from_records(files, CENSUS),
        "census_dnn",
        examples.RECORD_KEY,
    )


def batch_score_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every biopsy CSV line with version 1 of the biopsy network, and write the predictions.

    Scoring runs in batch, without a prediction service. Labels are optional, and rows are keyed by
    file path and line number.
    """
    model = load_model(_read_saved_models(spark, data_dir), "biopsy_dnn", version=1)
    lines = read_matching_files(spark, data_dir, "text_lines", "data/biopsy/**.csv")
    stored = infer.score_csv_lines(
        lines, model, BIOPSY.width, scratch_folder(spark, "predictions")
    )
    return stored.accepted.select(
        *examples.LINE_KEY, *probability_columns([0, 1]), "prediction"
    )


def score_routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged JSON request with the model, version and outputs that it specifies.

    This replays a service's traffic in batch. The version defaults to the latest. Requests for an
    unavailable model, version or output are quarantined with the reason.
    """
    request_log = _read_requests(spark, data_dir)
    folder = scratch_folder(spark, "answers")
    responses = serve.serve_dense_requests(
        request_log, _read_saved_models(spark, data_dir), folder, FULLY_CONNECTED
    ).accepted
    top_probability = F.array_max("probabilities").alias("top_probability")
    return responses.select(
        "request_id",
        "pos",
        "served_version",
        "example_key",
        "prediction",
        top_probability,
    )


def score_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged sparse request with the census model and version that it specifies.

    Works like ``score_routed_requests``, for request bodies with coordinate (COO) tensors. Every
    response includes all outputs.
    """
    request_log = _read_requests(spark, data_dir)
    folder = scratch_folder(spark, "answers")
    saved_models = _read_saved_models(spark, data_dir).filter(
        F.col("dataset") == "census"
    )
    responses = serve.serve_sparse_requests(
        request_log, saved_models, CENSUS.width, folder
    ).accepted
    return select_binary_predictions(
        responses, "request_id", "pos", "served_version", "example_key"
    )


def serve_every_export_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each biopsy, census and advert example to one of its dataset's models, and score it.

    Traffic is split as in an A/B test: the example id determines the model. A single store serves
    all models, whether convolutional, recurrent or backed by a weight table. Requests that no model
    can serve are marked ``rejected``.
    """
    folder = scratch_folder(spark, "service")
    datasets = ("biopsy", "census", "advert")
    exports = tables.read_exports(spark, data_dir).filter(
        F.col("dataset").isin(*datasets)
    )
    store = ModelStore(spark, f"{folder}/models")
    store.add(exports)

    key = ["dataset", "example_id"]
    requests = _assign_examples_to_models(data_dir, datasets, exports)
    responses = serve.serve_example_requests(
        requests, store, key, f"{folder}/answers"
    ).readable
    status = F.when(F.col("status") == OK, OK).otherwise("rejected").alias("status")
    version = F.when(F.col("status") == OK, F.col("served_version")).alias(
        "served_version"
    )
    return select_binary_predictions(responses, *key, "model_name", status, version)


def embed_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each advert example as the bias plus the value-weighted sum of its ids' weight rows.

    This is the first layer of the advert model, before its ReLU. The weights are joined as a table,
    since they may not fit on a single machine. Returns one row per example and unit.
    """
    bias = load_model(_read_saved_models(spark, data_dir), tables.ADVERT_MODEL).tensors[
        "layer0/b"
    ]
    weights = read_table(spark, data_dir, "feature_weights").withColumnRenamed(
        "layer0_row", "row"
    )
    embeddings = embed_sum(
        _read_scorable_examples(spark, data_dir, "advert"), EXAMPLE_KEY, weights, bias
    )
    return embeddings.select(
        "example_id", F.posexplode("embedding").alias("unit_no", "activation")
    )


def score_large_sparse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the advert examples with a wide-and-deep model backed by a feature weight table.

    A single join fetches both the wide and the deep weights, and the small upper layers are sent to
    the executors. Feature ids missing from the table contribute zero.
    """
    model = load_model(tables.read_exports(spark, data_dir), tables.ADVERT_MODEL)
    advert_examples = _read_scorable_examples(spark, data_dir, "advert").drop(
        "split", "label"
    )
    return select_binary_predictions(score(advert_examples, model), "example_id")


def score_regression_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each valid housing example with the latest saved network.

    Labels are optional. Labelled examples also get a squared error, to show where the model
    performs poorly.
    """
    prediction = F.get("logits", 0)
    label = F.col("label")
    squared_error = F.when(is_finite(label), F.pow(prediction - label, 2))
    return _score_dataset(spark, data_dir, "housing", "housing_dnn").select(
        "example_id",
        prediction.alias("prediction"),
        squared_error.alias("squared_error"),
    )


def score_small_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid biopsy example as a 3x3 image with the saved convolutional network.

    Returns the probability of class 1 and the predicted class.
    """
    return select_binary_predictions(
        _score_dataset(spark, data_dir, "biopsy", "biopsy_cnn"), "example_id"
    )


def score_lstm_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid biopsy example as three steps with the saved LSTM and bidirectional LSTM.

    Returns one row per model and example, so that the two can be compared case by case.
    """
    scored = union_all(
        _score_dataset(spark, data_dir, "biopsy", name).withColumn(
            "model_name", F.lit(name)
        )
        for name in ("biopsy_lstm", "biopsy_bilstm")
    )
    return select_binary_predictions(scored, "model_name", "example_id")


def score_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid biopsy example as three time steps of three inputs with the saved GRU.

    Returns the probability of class 1 and the predicted class.
    """
    return select_binary_predictions(
        _score_dataset(spark, data_dir, "biopsy", "biopsy_gru"), "example_id"
    )


def score_scan_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 512x512 DICOM slices with the saved convolutional network with pooling.

    Slices are scored directly from their files, without a conversion job. Unreadable files and
    slices of other sizes are quarantined; nothing is resized.
    """
    model = load_model(_read_saved_models(spark, data_dir), "scan_cnn")
    slices = read_slices(ensure_parallelism(read_table(spark, data_dir, "scan_files")))
    is_full_size = (F.col("height") == FULL_SLICE_SIDE) & (
        F.col("width") == FULL_SLICE_SIDE
    )
    validated = mask_columns_by_status(
        apply_checks(slices, wrong_size=is_full_size), ["pixels"]
    )
    scored = score(validated.withColumnRenamed("pixels", "features"), model).drop(
        "features"
    )
    stored = write_with_quarantine(scored, scratch_folder(spark, "scans"))
    return select_binary_predictions(stored.accepted, "file_path")


def score_sparse_wide_and_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the census examples with the saved wide-and-deep model, with a margin per component.

    The two margins show whether a prediction is driven by individual features or by interactions.
    """
    model = load_model(_read_saved_models(spark, data_dir), "census_wide_deep")
    margin = F.get("logits", 1) - F.get("logits", 0)
    census_examples = _read_scorable_examples(spark, data_dir, "census")
    wide_scores = score(census_examples, replace(model, kind="lr")).select(
        *census_examples.columns, margin.alias("wide_margin")
    )
    combined_scores = score(wide_scores, model).withColumn(
        "deep_margin", margin - F.col("wide_margin")
    )
    return select_binary_predictions(
        combined_scores, "example_id", "wide_margin", "deep_margin"
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every complete, fully connected saved biopsy model on the same validation examples.

    Accuracy, loss and exact AUC side by side show which checkpoint or version to serve. The
    examples are read once for all models.
    """
    is_eligible = (
        F.col("complete")
        & (F.col("dataset") == "biopsy")
        & F.col("kind").isin(*FULLY_CONNECTED)
    )
    _, validation = tables.read_labelled_splits(spark, data_dir, "biopsy")
    return infer.compare_saves(
        ensure_parallelism(validation),
        _read_saved_models(spark, data_dir).filter(is_eligible),
    )


def export_latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's latest complete checkpoint as version 1 of a store of today's exports.

    Callers may rely on a version never changing, so one that exists is left alone, even if half
    written. Returns what happened to each model.
    """
    saved_models = _read_saved_models(spark, data_dir)
    store = ModelStore(spark, scratch_folder(spark, "models"))
    store.add(tables.read_exports(spark, data_dir))
    return export_latest_checkpoints(saved_models, store, version=1)


def release_next_sparse_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served advert model ten more full-batch steps, release it, and compare versions.

    This is the refresh workflow for a model with a very large weight table. Returns the old and the
    new probability of each validation example, to show what the release changes.
    """
    folder = scratch_folder(spark, "release")
    name = tables.ADVERT_MODEL
    store, checkpoints = (
        ModelStore(spark, f"{folder}/{subfolder}")
        for subfolder in ("models", "training")
    )
    store.add(tables.read_exports(spark, data_dir).filter(F.col("model_name") == name))
    served_model = store.load(name)
    train, validation = tables.read_labelled_splits(spark, data_dir, "advert")

    schedule = Schedule(
        steps=10, batch_size=None, validate_every=None, checkpoint_seconds=60
    )
    recipe = Recipe(
        name,
        tables.ADVERT,
        Network.like(served_model.kind, served_model.tensors),
        schedule,
    )
    initial_model = replace(served_model, version=0)
    fit(
        recipe,
        train,
        key=EXAMPLE_KEY,
        store=checkpoints,
        resume=True,
        initial=initial_model,
    )
    new_version = release(checkpoints, store, name)

    def score_with_version(version: int, output_column: str) -> DataFrame:
        scored = score(
            ensure_parallelism(validation), store.load(name, version=version)
        )
        return scored.select(
            "example_id", "label", F.get("probabilities", 1).alias(output_column)
        )

    old_scores = score_with_version(served_model.version, "old_p1")
    new_scores = score_with_version(new_version, "new_p1")
    return old_scores.join(new_scores.drop("label"), "example_id").select(
        "example_id",
        "label",
        F.lit(new_version).cast("long").alias("new_version"),
        "old_p1",
        "new_p1",
    )


def _assign_examples_to_models(
    data_dir: str, datasets: tuple[str, ...], exports: DataFrame
) -> DataFrame:
    """Build one request per example, routed by id modulo model count with models sorted by name."""
    spark = exports.sparkSession
    model_names = truncate_lineage(
        exports.filter("complete").select("dataset", "model_name").distinct()
    )
    model_counts = dict(model_names.groupBy("dataset").count().collect())
    model_index = (
        F.row_number().over(Window.partitionBy("dataset").orderBy("model_name")) - 1
    )
    routing_table = model_names.select(
        F.concat_ws("/", "dataset", model_index).alias("seat"), "model_name"
    )

    def build_requests(dataset: str) -> DataFrame:
        bucket = F.pmod("example_id", model_counts.get(dataset, 1))
        request_columns = {
            "dataset": F.lit(dataset),
            "seat": F.concat_ws("/", F.lit(dataset), bucket),
            "model_version": F.lit(None).cast("bigint"),
            "signature": F.lit(serve.DETAIL_SIGNATURE),
            "output_filter": F.lit(None).cast("array<string>"),
            "example_key": F.col("example_id"),
            "status": first_failed_check(
                bad_features=tables.DATASETS[dataset].has_valid_features()
            ),
        }
        return ensure_parallelism(
            tables.read_dataset(spark, data_dir, dataset)
        ).withColumns(request_columns)

    requests = reduce(
        lambda acc, df: acc.unionByName(df, True), map(build_requests, datasets)
    )
    return look_up(
        requests.drop("split", "label"), routing_table, "seat", _MAX_BROADCAST_NAMES
    ).drop("seat")


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _read_scorable_examples(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    return ensure_parallelism(
        tables.DATASETS[dataset].scorable(tables.read_dataset(spark, data_dir, dataset))
    )


def _score_dataset(
    spark: SparkSession, data_dir: str, dataset: str, model: str
) -> DataFrame:
    return score(
        _read_scorable_examples(spark, data_dir, dataset),
        load_model(_read_saved_models(spark, data_dir), model),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def _infer(
    data_dir: str, validated: DataFrame, name: str, key: tuple[str, ...]
) -> DataFrame:
    spark = validated.sparkSession
    model = load_model(_read_saved_models(spark, data_dir), name, CHECKPOINT)
    report = infer.evaluate(
        validated, model, key, scratch_folder(spark, "inference")
    ).drop("mse")
    return report.select(
        F.lit(model.version).cast("bigint").alias("checkpoint_step"), "*"
    )
