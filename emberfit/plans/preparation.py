"""Data preparation: validating, reshaping, splitting and batching examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.functions.arrays import one_hot, reshape
from emberfit.operators import features, images, sampling
from emberfit.operators.conform import conform
from emberfit.plans import tables
from emberfit.plans.tables import EXAMPLE_KEY, read_dataset, read_table
from emberfit.runtime import scratch_folder, ensure_parallelism
from emberfit.sources.quarantine import mask_columns_by_status, write_with_quarantine
from emberfit.specs import Spec


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble line item quantity, discount and tax into dense vectors, with price as the label.

    Any table of scalar columns can be prepared for downstream jobs this way. Null features become 0.
    """
    return features.assemble(
        read_table(spark, data_dir, "lineitem"),
        keep=["l_orderkey", "l_linenumber"],
        features=["l_quantity", "l_discount", "l_tax"],
        label="l_extendedprice",
    )


def conform_dense_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate dense examples against their declared width and classes; quarantine invalid rows.

    The accepted table is safe to train on, and the rejected table shows what needs fixing. Returns
    each example's status, plus its normalised label if it was accepted.
    """
    validated = _conform_and_write(
        read_table(spark, data_dir, "dense_examples"), tables.DENSE_DATASETS
    )
    return mask_columns_by_status(validated, ["label"]).select(
        "example_id", "dataset", "status", "label"
    )


def conform_sparse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sparse examples against their declared id range and classes; quarantine invalid rows.

    This catches out-of-range feature ids before training starts. Returns each example's status,
    plus its label and entry count if it was accepted.
    """
    validated = _conform_and_write(
        read_table(spark, data_dir, "sparse_examples"), tables.SPARSE_DATASETS
    )
    entry_count = F.array_size("feature_ids").alias("entry_count")
    masked = mask_columns_by_status(validated, ["label", "feature_ids"])
    return masked.select("example_id", "dataset", "status", "label", entry_count)


def sparse_to_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sparse examples into coordinate (COO) format: one row per entry, with its position.

    Entries can then be joined to weights, counted by feature id, or sent in a request.
    """
    return features.to_coordinates(
        read_table(spark, data_dir, "sparse_examples"), EXAMPLE_KEY
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label of each biopsy and flower example as a one-hot vector.

    The vector length comes from the declared class count rather than the data, so it always matches
    the model's output size. Invalid labels produce null.
    """
    class_counts = {
        name: spec.classes
        for name, spec in tables.DENSE_DATASETS.items()
        if spec.classes
    }
    num_classes = F.coalesce(
        *(F.when(F.col("dataset") == name, class_counts[name]) for name in class_counts)
    )
    examples = read_table(spark, data_dir, "dense_examples").filter(
        F.col("dataset").isin(*class_counts)
    )
    return examples.select(
        "example_id", one_hot(F.col("label"), num_classes).alias("one_hot")
    )


def reshape_to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each valid biopsy vector into three time steps of three features, one row per step.

    This is the input layout of the recurrent networks. The small CNN reads each step as an image row.
    """
    examples = tables.BIOPSY.scorable(read_dataset(spark, data_dir, "biopsy"))
    time_steps = F.posexplode(reshape("features", (3, 3))).alias("step_no", "inputs")
    return examples.select("example_id", time_steps)


def resize_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize photos to 224x224x3 and subtract a mean of 117 for input to an image model.

    Resized images are written to a table, and those with missing pixels or channels are quarantined.
    Returns a sum and a weighted sum per written channel for use as checksums.
    """
    photos = images.validate_images(
        ensure_parallelism(read_table(spark, data_dir, "photos")), channels=3
    )
    resized = images.resize(photos, 224, 224, channels=3, mean=117.0, deviation=1.0)
    options = images.parquet_options(224 * 224 * 3)
    write_result = write_with_quarantine(
        resized, scratch_folder(spark, "photos"), options
    )
    channel_stats = images.channel_statistics(
        write_result.accepted.select("photo_id", "features"), "features", 3
    )
    return channel_stats.select("photo_id", "channel", "value_sum", "weighted_sum")


def batch_normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each housing feature within batches of 64 consecutive examples per split.

    This reproduces the output of a batch normalisation layer with scale 1.5 and shift 0.25 over the
    whole table. Returns one row per example and feature.
    """
    examples = tables.HOUSING.scorable(read_dataset(spark, data_dir, "housing"))
    return features.normalize_in_batches(
        examples, "example_id", size=64, by=["split"], scale=1.5, shift=0.25
    )


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sparse examples roughly 90/10 into train and test sets by hashing the example id.

    Assignments are stable as rows are added or removed, so an earlier model's training data never
    leaks into a later test set.
    """
    examples = read_table(spark, data_dir, "sparse_examples").select(
        "example_id", "dataset"
    )
    return sampling.split_by_hash(examples, EXAMPLE_KEY)


def ordered_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign census training rows to batches of 64 for ten epochs and shuffle the batch order.

    Consecutive rows stay together, which suits trainers that read sequentially. Returns each row's
    batch, its position within the batch, and the batch's position in the shuffled order.
    """
    ids = _read_training_ids(spark, data_dir, "census")
    batches = sampling.ordered_batches(ids, "example_id", size=64, epochs=10)
    return batches.select("epoch", "example_id", "batch_no", "slot", "visit_no")


def shuffled_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign biopsy training rows to batches of 1,024 for ten epochs, reshuffling every epoch.

    The order depends only on the seed and example ids, so runs are reproducible. The final partial
    batch is dropped for trainers that require a fixed batch size.
    """
    ids = _read_training_ids(spark, data_dir, "biopsy")
    batches = sampling.shuffled_batches(ids, EXAMPLE_KEY, size=1024, epochs=10)
    return batches.select("batch_no", "slot", "epoch", "example_id")


def _conform_and_write(examples: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    output_dir = scratch_folder(examples.sparkSession, "conformed")
    return write_with_quarantine(conform(examples, specs), output_dir).readable


def _read_training_ids(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    examples = read_dataset(spark, data_dir, dataset)
    return examples.filter(F.col("split") == "train").select("example_id")
