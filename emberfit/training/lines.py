"""Univariate linear regression: an independent ``label = w * x + b`` for each feature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import double_array_literal
from emberfit.models.model import CHECKPOINT, Model
from emberfit.models.store import ModelStore

LINES_KIND = "lines"


@dataclass(frozen=True)
class LineMoments:
    """Per-feature sufficient statistics for the gradient, with ``x`` scaled to [-1, 1]."""

    row_count: np.ndarray
    x_scale: np.ndarray
    x: np.ndarray
    y: np.ndarray
    xx: np.ndarray
    xy: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame) -> LineMoments:
        exploded_df = examples.select(
            F.posexplode(F.col("features").cast("array<double>")), "label"
        )
        scale = "coalesce(nullif(max(abs(col)), 0), 1)"
        agg_exprs = {
            "row_count": "count(*)",
            "x_scale": scale,
            "x": f"avg(col) / {scale}",
            "y": "avg(label)",
            "xx": f"avg(col * col) / pow({scale}, 2)",
            "xy": f"avg(col * label) / {scale}",
        }
        columns = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
        feature_stats = (
            exploded_df.groupBy("pos").agg(*columns).toArrow().sort_by("pos")
        )
        if not feature_stats.num_rows:
            raise ValueError("there are no usable training examples")
        return cls(**{name: feature_stats[name].to_numpy() for name in agg_exprs})


def fit_univariate_regressions(
    name: str,
    moments: LineMoments,
    store: ModelStore,
    steps: int = 10,
    learning_rate: float = 0.1,
) -> Model:
    """Fit ``label = w * x + b`` for each feature by gradient descent from ``w = b = 1``.

    The MSE gradient depends on the data only through ``moments``, so no further scans are needed.
    Every step is checkpointed, and training resumes from the latest checkpoint.
    """
    initial = {
        "w": np.ones_like(moments.x),
        "b": np.ones_like(moments.x),
        "x_scale": moments.x_scale,
    }
    has_checkpoint = store.versions(name, CHECKPOINT)
    model = (
        store.load(name, CHECKPOINT)
        if has_checkpoint
        else Model(name, LINES_KIND, initial)
    )
    for step in range(model.version + 1, steps + 1):
        w, b = model.tensors["w"], model.tensors["b"]
        updated = {
            "w": w - 2 * learning_rate * (w * moments.xx + b * moments.x - moments.xy),
            "b": b - 2 * learning_rate * (w * moments.x + b - moments.y),
        }
        model = Model(name, LINES_KIND, initial | updated, step)
        store.checkpoint(model)
    return model


def predict_univariate_regressions(examples: DataFrame, model: Model) -> DataFrame:
    """Explode ``features`` into one row per ``pos`` with that feature's ``prediction``."""
    w, b, x_scale = (
        double_array_literal(model.tensors[name])[F.col("pos")]
        for name in ("w", "b", "x_scale")
    )
    exploded_df = examples.select(
        "*", F.posexplode("features").alias("pos", "_x")
    ).drop("features")
    return exploded_df.withColumn("prediction", w * (F.col("_x") / x_scale) + b).drop(
        "_x"
    )
