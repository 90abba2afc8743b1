"""Model evaluation during training, and metric logging."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit import storage
from emberfit.models.layers import Tensors
from emberfit.models.network import log_softmax, predict
from emberfit.operators.history import metric_history
from emberfit.operators.roc import BUCKETS, histogram_auc
from emberfit.sources.events import append_scalars
from emberfit.training.descent import compute_loss_and_gradient, encode_targets
from emberfit.training.recipe import Recipe
from emberfit.training.shards import Shard

_METRIC_LOG_SCHEMA = pa.schema(
    {
        "run_name": pa.string(),
        "wall_time": pa.float64(),
        "step": pa.int64(),
        "tag": pa.string(),
        "metric_value": pa.float64(),
    }
)


def tally(recipe: Recipe, tensors: Tensors, shard: Shard) -> dict:
    """Compute the metric counters for one shard. They can be summed across shards."""
    outputs = predict(recipe.network.kind, tensors, shard.x)
    targets = encode_targets(recipe, shard.y)
    counters = {
        "rows": len(outputs),
        "loss": compute_loss_and_gradient(recipe, outputs, targets)[0],
    }
    if not recipe.spec.classes:
        return counters
    labels = targets.argmax(axis=1)
    is_true_class = labels[:, None] == np.arange(recipe.outputs)
    buckets = np.maximum(np.ceil(BUCKETS * np.exp(log_softmax(outputs))) - 1, 0).astype(
        np.int64
    )
    return counters | {
        "correct": (outputs.argmax(axis=1) == labels).sum(),
        "positives": np.bincount(buckets[is_true_class], minlength=BUCKETS),
        "negatives": np.bincount(buckets[~is_true_class], minlength=BUCKETS),
    }


def compute_metrics(
    train_counters: dict, validation_counters: dict | None = None
) -> dict[str, float]:
    """Compute metrics, keyed by tag, from both splits' counters. Regression reports only loss."""
    metrics = (
        {"loss": train_counters["loss"] / train_counters["rows"]}
        if train_counters
        else {}
    )
    for split, counters in {
        "train": train_counters,
        "validate": validation_counters or {},
    }.items():
        if "correct" in counters:
            metrics[f"{split}_accuracy"] = counters["correct"] / counters["rows"]
            metrics[f"{split}_auc"] = histogram_auc(
                counters["positives"], counters["negatives"]
            )
    return {tag: float(value) for tag, value in metrics.items()}


class MetricLog:
    """A Parquet table of ``run_name``, ``wall_time``, ``step``, ``tag`` and ``metric_value``.

    Metrics are also written as event logs to a per-run directory under ``event_folder``, for
    dashboards or streaming queries to consume.
    """

    def __init__(self, spark: SparkSession, folder: str, event_folder: str) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        self.event_folder = storage.resolve_uri(spark, event_folder)

    def append(self, run_name: str, step: int, metrics: dict[str, float]) -> None:
        """Append one step's metrics as new files, which are readable as soon as this returns."""
        common_fields = {"run_name": run_name, "wall_time": time.time(), "step": step}
        rows = [
            common_fields | {"tag": tag, "metric_value": value}
            for tag, value in metrics.items()
        ]
        scalars = pa.RecordBatch.from_pylist(rows, _METRIC_LOG_SCHEMA)
        with storage.replace_file(
            f"{self._folder}/{storage.generate_unique_name()}.parquet"
        ) as stream:
            pq.write_table(pa.table(scalars), stream)
        append_scalars(scalars, storage.safe_join(self.event_folder, run_name))

    def read(self) -> DataFrame:
        """Return all logged scalars."""
        return self._spark.read.schema(from_arrow_schema(_METRIC_LOG_SCHEMA)).parquet(
            self._folder
        )

    def history(self) -> DataFrame:
        """Pivot the log to one row per run and step, with one column per tag."""
        return metric_history(self.read(), order=["wall_time"])
