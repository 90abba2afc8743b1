"""Linear models, mostly trained with full-batch gradients so that their weights are comparable."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.jobs.train import Workspace, train_and_export
from emberfit.models.model import Model
from emberfit.models.network import Network
from emberfit.models.store import ModelStore
from emberfit.operators import metrics
from emberfit.operators.scoring import score
from emberfit.plans.tables import (
    DATASETS,
    EXAMPLE_KEY,
    HOUSING,
    read_dataset,
    read_labelled_splits,
)
from emberfit.runtime import scratch_folder
from emberfit.training import linear, lines
from emberfit.training.full_batch import compare_optimizers
from emberfit.training.optimizers import Optimizer
from emberfit.training.recipe import Recipe, Schedule

# Sentinel row index for the bias term in a linear model's weight table.
BIAS_ROW = -1


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, accuracy and AUC on both biopsy splits after 10, 20 and 30 Adagrad steps.

    Each metric is recomputed on the full split, so a gap between splits indicates overfitting
    rather than batch sampling noise. Returns the metric log.
    """
    workspace = Workspace(spark, scratch_folder(spark, "history"))
    splits = read_labelled_splits(spark, data_dir, "biopsy")
    with workspace.trainer(
        _full_batch_recipe("biopsy", steps=30), *splits, EXAMPLE_KEY
    ) as trainer:
        trainer.run()
    return workspace.metric_log.history().drop("run_name", "wall_time")


def resume_training_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt training at step 15, resume from a checkpoint, and return the weights at step 20.

    Checkpoints include the optimizer state, so the final weights match those of an uninterrupted
    run.
    """
    recipe = _full_batch_recipe("biopsy", steps=20)
    workspace_dir = scratch_folder(spark, "resumed")
    train, _ = read_labelled_splits(spark, data_dir, "biopsy")
    with Workspace(spark, workspace_dir).trainer(
        recipe, train, None, EXAMPLE_KEY
    ) as initial_trainer:
        while initial_trainer.step < 15:
            initial_trainer.advance()

    workspace = Workspace(spark, workspace_dir)
    with workspace.trainer(
        recipe, train, None, EXAMPLE_KEY, resume=True
    ) as resumed_trainer:
        workspace.store.export(resumed_trainer.run(), version=1)
    weights = _weight_rows(
        workspace.store.load(recipe.name), resumed_from=resumed_trainer.resumed_from
    )
    return spark.createDataFrame(weights)


def compare_adaptive_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after ten steps of each adaptive optimizer on the flower dataset.

    All optimizers use zero initialisation and full-batch gradients, so only their update rules
    differ. They share each pass over the data.
    """
    names = ("adagrad", "rmsprop", "adadelta", "adam", "ftrl")
    weights = _compare(
        spark, data_dir, {name: Optimizer(name) for name in names}, steps=10
    )
    return weights.selectExpr("variant AS optimizer", "row_no", "class_no", "weight")


def compare_momentum_and_rate_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights and loss after 20 SGD steps: plain, with momentum, and with learning rate decay.

    Use this to measure each setting's effect on the flower dataset before starting a long run.
    """
    optimizers = {
        "sgd": Optimizer("sgd"),
        "momentum": Optimizer("momentum"),
        "sgd_decay": Optimizer("sgd", decay=0.96, period=5),
    }
    weights = _compare(spark, data_dir, optimizers, steps=20)
    return weights.select("variant", "row_no", "class_no", "weight", "train_loss")


def train_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression over the 2^40 advert feature ids and return the exported weights.

    Returns one row per feature id seen in training, plus one for the bias. Training uses ten
    full-batch Adagrad steps, so the result is independent of the cluster configuration.
    """
    train, _ = read_labelled_splits(spark, data_dir, "advert")
    recipe = _full_batch_recipe("advert", steps=10, validate_every=None)
    workspace = Workspace(spark, scratch_folder(spark, recipe.name))
    model = train_and_export(recipe, train, None, EXAMPLE_KEY, workspace)
    bias = pa.table({"feature_no": [BIAS_ROW], "wide_row": [model.tensors["wide/b"]]})
    return model.feature_weights.unionByName(spark.createDataFrame(bias)).selectExpr(
        "feature_no AS feature_id", "wide_row[0] AS weight_0", "wide_row[1] AS weight_1"
    )


def train_dense_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression to convergence on the biopsy dataset; return its weights and loss.

    This is the minimum loss for a linear model, so it serves as a baseline for the networks.
    """
    train, _ = read_labelled_splits(spark, data_dir, "biopsy")
    model = _export_and_reload(spark, linear.fit_logistic("biopsy_lr", train))
    loss = metrics.accuracy_and_loss(score(train, model)).first()["loss"]
    return spark.createDataFrame(_weight_rows(model, train_loss=loss))


def train_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares regression on the housing dataset and predict validation prices.

    The closed-form solution takes one pass and is a baseline for the regression network. Every row
    also includes the training MSE.
    """
    train, validation = read_labelled_splits(spark, data_dir, "housing")
    model = _export_and_reload(spark, linear.fit_least_squares("housing_lr", train))
    mse = F.lit(metrics.mean_squared_error(score(train, model)).first()["mse"])
    return score(validation, model).select(
        "example_id",
        "label",
        F.get("logits", 0).alias("prediction"),
        mse.alias("train_mse"),
    )


def fit_line_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and export a univariate price regression per housing feature, using ten gradient steps.

    This is the smallest job that covers checkpointing and export. Returns each feature's scale,
    slope and intercept.
    """
    moments = lines.LineMoments.of(
        HOUSING.labelled(read_dataset(spark, data_dir, "housing"))
    )
    tensors = _export_univariate_models(spark, moments).tensors
    columns = {
        "pos": np.arange(len(moments.x), dtype=np.int32),
        "row_count": moments.row_count,
    }
    columns |= {name: tensors[name] for name in ("x_scale", "w", "b")}
    return spark.createDataFrame(pa.table(columns))


def score_fitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit univariate regressions on the housing training split and score the validation split.

    As the smallest pipeline covering training, export and keyed predictions, this is a quick smoke
    test for a new cluster or model store. Returns one ``prediction`` per example and feature.
    """
    train, validation = read_labelled_splits(spark, data_dir, "housing")
    model = _export_univariate_models(spark, lines.LineMoments.of(train))
    return lines.predict_univariate_regressions(validation, model).select(
        "example_id", "pos", "label", "prediction"
    )


def _export_univariate_models(spark: SparkSession, moments: lines.LineMoments) -> Model:
    store = ModelStore(spark, scratch_folder(spark, "lines"))
    store.export(
        lines.fit_univariate_regressions("housing_lines", moments, store), version=1
    )
    return store.load("housing_lines")


def _full_batch_recipe(dataset: str, **schedule) -> Recipe:
    """Build a full-batch recipe for a zero-initialised linear classifier on unscaled features."""
    full_batch_schedule = Schedule(batch_size=None, **schedule)
    network = Network("lr", start="zeros")
    return Recipe(
        f"{dataset}_lr",
        DATASETS[dataset],
        network,
        full_batch_schedule,
        standardize=False,
    )


def _compare(
    spark: SparkSession, data_dir: str, optimizers: Mapping[str, Optimizer], steps: int
) -> DataFrame:
    train, _ = read_labelled_splits(spark, data_dir, "flower")
    recipe = _full_batch_recipe("flower", steps=steps)
    results = compare_optimizers(recipe, optimizers, train)
    weights = [
        _weight_rows(model, variant=variant, train_loss=loss)
        for variant, (model, loss) in results.items()
    ]
    return spark.createDataFrame(pa.concat_tables(weights))


def _export_and_reload(spark: SparkSession, model: Model) -> Model:
    store = ModelStore(spark, scratch_folder(spark, model.name))
    store.export(model, version=1)
    return store.load(model.name)


def _weight_rows(model: Model, **constant_columns) -> pa.Table:
    weights = np.vstack([model.tensors["wide/b"], model.tensors["wide/w"]])
    row_no, class_no = np.indices(weights.shape, np.int32).reshape(2, -1)
    columns = {
        "row_no": row_no + BIAS_ROW,
        "class_no": class_no,
        "weight": weights.ravel(),
    }
    return pa.table(
        columns
        | {name: [value] * weights.size for name, value in constant_columns.items()}
    )
