"""Neural network training. Each query trains, validates, checkpoints and exports a model, then
reloads the export and returns its predictions for the validation split.

Each step requires a full pass over the data, so these runs use fewer steps and more aggressive
optimizer settings than the :class:`Schedule` default (100 Adagrad steps at learning rate 0.01).
Schedules are independent of data size and core count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.arrays import all_between, array_sum
from emberfit.functions.logits import soft_cross_entropy
from emberfit.jobs import examples
from emberfit.jobs.examples import LINE_KEY, RECORD_KEY, SCAN_KEY
from emberfit.jobs.train import Workspace, train_and_export
from emberfit.jobs.walkthrough import lines_to_predictions
from emberfit.models.network import Network
from emberfit.operators.scoring import probability_columns, score
from emberfit.plans import tables
from emberfit.plans.tables import (
    ADVERT,
    BIOPSY,
    CENSUS,
    FLOWER,
    HOUSING,
    SPLITS,
    read_matching_files,
)
from emberfit.runtime import truncate_lineage, scratch_folder
from emberfit.sources.csv import CsvLayout
from emberfit.sources.libsvm import LibsvmLayout
from emberfit.sources.quarantine import is_ok
from emberfit.specs import DenseSpec
from emberfit.training.optimizers import Optimizer
from emberfit.training.recipe import Recipe, Schedule
from emberfit.training.trainer import Trainer, loss_has_stalled

_DENSE_SCHEDULE = Schedule(
    Optimizer("adam", 0.01), steps=10, batch_size=32, validate_every=5
)
_RECURRENT_SCHEDULE = replace(_DENSE_SCHEDULE, steps=6, batch_size=64, validate_every=3)
_SPARSE_SCHEDULE = Schedule(
    Optimizer("adam", 0.003), steps=4, batch_size=32, validate_every=2
)
_LARGE_LINEAR_SCHEDULE = replace(_SPARSE_SCHEDULE, optimizer=Optimizer("adagrad", 0.3))
_LARGE_DEEP_SCHEDULE = replace(_SPARSE_SCHEDULE, optimizer=Optimizer("sgd", 0.3))
_SCAN_SCHEDULE = replace(_DENSE_SCHEDULE, batch_size=8, shard_rows=128)

# Rounding tolerance when checking that a soft label's probabilities sum to 1.
_SOFT_LABEL_TOLERANCE = 0.01


def train_dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 ReLU binary classifier on the biopsy TFRecord files.

    This is the main pipeline from converted files to a servable model version. Invalid records are
    quarantined and corrupt files are reported.
    """
    return _train_from_records(
        spark,
        data_dir,
        "biopsy",
        Recipe("biopsy_dnn", BIOPSY, schedule=_DENSE_SCHEDULE),
    )


def train_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 ReLU three-class classifier on the flower TFRecord files.

    Feature and class counts come from the dataset spec, so other datasets need no new code. Float
    labels are truncated to class indices.
    """
    recipe = Recipe("flower_dnn", FLOWER, schedule=_DENSE_SCHEDULE)
    return _train_from_records(spark, data_dir, "flower", recipe, files="*.tfrecords")


def train_regression_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 ReLU network to predict prices from the housing TFRecord files.

    Feature scales vary widely, so the features and label are standardised. The exported model
    reverses the scaling and predicts in the label's original units.
    """
    recipe = Recipe("housing_dnn", HOUSING, schedule=_DENSE_SCHEDULE)
    return _train_from_records(spark, data_dir, "housing", recipe)


def train_sparse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 ReLU classifier on the sparse examples in the census TFRecord files.

    This is the main sparse pipeline. Each mini-batch updates only the weights of its feature ids.
    """
    return _train_from_records(
        spark,
        data_dir,
        "census",
        Recipe("census_dnn", CENSUS, schedule=_SPARSE_SCHEDULE),
    )


def train_dense_classifier_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 ReLU classifier directly on the biopsy CSV files; empty fields default to 0.

    This avoids a conversion step for data that is only used in one training run.
    """
    layout = CsvLayout(BIOPSY.width, default=0.0)
    lines = _read_split_files(spark, data_dir, "text_lines", "data/biopsy/{}/**.csv")
    splits = [examples.from_lines(split, layout, BIOPSY) for split in lines]
    return _train(
        Recipe("biopsy_dnn", BIOPSY, schedule=_DENSE_SCHEDULE), splits, LINE_KEY
    )


def train_cluster_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small 10-20 network on the biopsy dataset with momentum, checkpointing every minute.

    All executors train the same model. Time-based checkpoints limit the work lost on restart,
    regardless of step duration.
    """
    schedule = replace(
        _DENSE_SCHEDULE, optimizer=Optimizer("momentum", 0.01), checkpoint_seconds=60
    )
    return _train_from_table(
        spark, data_dir, "biopsy", Network(hidden=(10, 20)), schedule
    )


def train_dense_wide_and_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly train a linear model and a 128-32-8 ReLU network on the biopsy dataset.

    Their logits are summed, so the deep component only has to learn the linear model's residual.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network("wide_and_deep"), _DENSE_SCHEDULE
    )


def train_dense_with_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 network on the biopsy dataset with 50% dropout on the last hidden layer.

    Dropout reduces reliance on individual units and is disabled at inference.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network(keep_probability=0.5), _DENSE_SCHEDULE
    )


def train_dense_with_batch_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 network on the biopsy dataset with batch norm on hidden layers and logits.

    The export stores the training mean and variance, so a prediction never depends on other rows in
    its batch.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network(batch_norm_epsilon=0.001), _DENSE_SCHEDULE
    )


def train_on_soft_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 network on flower soft labels derived from annotator votes.

    Soft labels capture disagreement as well as the majority class. Rows whose labels are not valid
    probability distributions are excluded. Each prediction includes its cross-entropy loss.
    """
    soft_label = F.col("label")
    is_distribution = (F.array_size(soft_label) == FLOWER.classes) & all_between(
        soft_label, 0, 2
    )
    is_distribution &= F.abs(array_sum(soft_label) - 1) <= _SOFT_LABEL_TOLERANCE
    df = tables.read_table(spark, data_dir, "soft_examples")
    df = FLOWER.scorable(df.withColumnRenamed("soft_label", "label")).filter(
        is_distribution
    )
    splits = [df.filter(F.col("split") == split) for split in SPLITS]
    recipe = Recipe(
        "flower_soft", FLOWER, schedule=_DENSE_SCHEDULE, loss="cross_entropy"
    )
    return _train_and_score(recipe, splits, tables.EXAMPLE_KEY).select(
        "example_id",
        *probability_columns(range(FLOWER.classes)),
        "prediction",
        soft_cross_entropy(F.col("logits"), soft_label).alias("loss"),
    )


def train_small_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single-layer CNN with eight filters on biopsy examples reshaped to 3x3 images.

    Filter weights are shared across positions, which suits grid-structured features.
    """
    return _train_from_table(spark, data_dir, "biopsy", Network("cnn"), _DENSE_SCHEDULE)


def train_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-unit LSTM on biopsy examples reshaped to three time steps of three features.

    Use this model for sequential features. The class is predicted from the final output.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network("lstm"), _RECURRENT_SCHEDULE
    )


def train_bidirectional_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bidirectional LSTM with 64 units per direction on three-step biopsy sequences.

    The class is predicted from both outputs at the final time step, where the backward cell has
    processed only that step.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network("bidirectional_lstm"), _RECURRENT_SCHEDULE
    )


def train_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-unit GRU on biopsy examples reshaped to three time steps of three features.

    This is an alternative to ``train_lstm`` with 25% fewer parameters.
    """
    return _train_from_table(
        spark, data_dir, "biopsy", Network("gru"), _RECURRENT_SCHEDULE
    )


def train_sparse_with_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 network on the census dataset with 50% dropout on the last hidden layer.

    Dropout counters the tendency of networks to overfit on sparse feature ids.
    """
    return _train_from_table(
        spark, data_dir, "census", Network(keep_probability=0.5), _SPARSE_SCHEDULE
    )


def train_sparse_with_batch_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-32-8 network on the census dataset with batch norm from the second layer onward.

    This stabilises training when the number of sparse entries varies widely between examples.
    """
    schedule = replace(_SPARSE_SCHEDULE, optimizer=_DENSE_SCHEDULE.optimizer)
    return _train_from_table(
        spark, data_dir, "census", Network(batch_norm_epsilon=0.001), schedule
    )


def train_sparse_wide_and_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly train a linear model and a 128-32-8 network over the 2^40 advert feature ids.

    Weights are stored in a table with one row per feature id seen in training. Ids never collide,
    and unseen ids contribute zero.
    """
    return _train_from_table(
        spark, data_dir, "advert", Network("wide_and_deep"), _LARGE_DEEP_SCHEDULE
    )


def train_scan_cnn(spark: SparkSession, data_dir: str, side: int = 64) -> DataFrame:
    """Train a three-layer CNN with pooling on labelled DICOM slices resized to ``side`` x ``side``.

    The job decodes the files, looks up patient labels and resizes the slices. Downsampling uses
    block averaging, so every pixel contributes. Unreadable and unlabelled files are
    quarantined.
    """
    labels = tables.read_table(spark, data_dir, "patient_labels")
    scans = _read_split_files(spark, data_dir, "scan_files", "scans/{}/**")
    splits = [examples.from_scans(split, labels, side) for split in scans]
    recipe = Recipe(
        "scan_cnn", DenseSpec(side**2), Network("pooled_cnn"), _SCAN_SCHEDULE
    )
    return _train(recipe, splits, SCAN_KEY)


def train_until_stopped(
    spark: SparkSession,
    data_dir: str,
    is_done: Callable[[Trainer], bool] = loss_has_stalled,
) -> DataFrame:
    """Train on the biopsy TFRecord files with no step limit and return the metric history.

    Training ends when any process writes a stop request to the workspace. ``is_done`` is called
    before each step and triggers a stop request if it returns true.
    """
    workspace = Workspace(spark, scratch_folder(spark, "endless"))
    recipe = Recipe("biopsy_dnn", BIOPSY, schedule=Schedule(steps=None))

    def stop_when_done(trainer: Trainer) -> None:
        if is_done(trainer):
            workspace.request_stop()

    splits = _read_record_splits(spark, data_dir, "biopsy", "**.tfrecords")
    train_and_export(recipe, *splits, RECORD_KEY, workspace, watch=stop_when_done)
    return workspace.metric_log.history().drop("run_name", "wall_time")


def csv_to_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flower CSV files to TFRecord, train and export a network, and return predictions.

    Each stage reads the previous stage's output, and a restarted job skips any stages that have
    already completed.
    """
    layout = CsvLayout(FLOWER.width, "first", "float")
    lines = _read_split_files(spark, data_dir, "text_lines", "data/flower/{}/**.csv")
    return _run_end_to_end(
        Recipe("flower_dnn", FLOWER, schedule=_DENSE_SCHEDULE), layout, lines
    )


def libsvm_to_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the advert LIBSVM files to TFRecord, train a linear model, and return predictions.

    Like ``csv_to_model_end_to_end``, but over 2^40 feature ids, so checkpoints and the export store
    the weights as a table.
    """
    layout = LibsvmLayout("float", skip_bare_tokens=True)
    lines = _read_split_files(spark, data_dir, "text_lines", "data/advert/{}/**.libsvm")
    return _run_end_to_end(
        Recipe("advert_lr", ADVERT, Network("lr"), _LARGE_LINEAR_SCHEDULE),
        layout,
        lines,
    )


def _read_split_files(
    spark: SparkSession, data_dir: str, table: str, pattern: str
) -> list[DataFrame]:
    return [
        read_matching_files(spark, data_dir, table, pattern.format(split))
        for split in SPLITS
    ]


def _read_record_splits(
    spark: SparkSession, data_dir: str, dataset: str, files: str
) -> list[DataFrame]:
    split_files = _read_split_files(
        spark, data_dir, "record_files", f"records/{dataset}/{{}}/{files}"
    )
    return [
        examples.from_records(split, tables.DATASETS[dataset]) for split in split_files
    ]


def _train_from_records(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    recipe: Recipe,
    files: str = "**.tfrecords",
) -> DataFrame:
    return _train(
        recipe, _read_record_splits(spark, data_dir, dataset, files), RECORD_KEY
    )


def _train_from_table(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    network: Network,
    schedule: Schedule,
) -> DataFrame:
    recipe = Recipe(
        f"{dataset}_{network.kind}", tables.DATASETS[dataset], network, schedule
    )
    return _train(
        recipe,
        tables.read_labelled_splits(spark, data_dir, dataset),
        tables.EXAMPLE_KEY,
    )


def _train(recipe: Recipe, splits: list[DataFrame], key: Sequence[str]) -> DataFrame:
    return _select_predictions(recipe, _train_and_score(recipe, splits, key), key)


def _train_and_score(
    recipe: Recipe, splits: list[DataFrame], key: Sequence[str]
) -> DataFrame:
    (train, validation), spark = splits, splits[0].sparkSession
    if is_file_source := "status" in validation.columns:
        # Materialise the split so it is decoded only once for both validation and scoring.
        validation = truncate_lineage(validation)
    workspace = Workspace(spark, scratch_folder(spark, recipe.name))
    model = train_and_export(recipe, train, validation, key, workspace, resume=True)
    return score(validation.filter(is_ok()) if is_file_source else validation, model)


def _run_end_to_end(
    recipe: Recipe, layout: examples.Layout, lines: list[DataFrame]
) -> DataFrame:
    spark = lines[0].sparkSession
    workspace = Workspace(spark, scratch_folder(spark, recipe.name))
    return _select_predictions(
        recipe, lines_to_predictions(recipe, layout, *lines, workspace), LINE_KEY
    )


def _select_predictions(
    recipe: Recipe, scored: DataFrame, key: Sequence[str]
) -> DataFrame:
    num_classes = recipe.spec.classes
    if not num_classes:
        return scored.select(*key, "label", F.get("logits", 0).alias("prediction"))
    probabilities = probability_columns([1] if num_classes == 2 else range(num_classes))
    return scored.select(*key, "label", *probabilities, "prediction")
