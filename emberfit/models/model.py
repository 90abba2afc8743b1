"""The model class and its serialization to and from a row of the saves table."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberfit.models.layers import Tensors

EXPORT, CHECKPOINT = "export", "checkpoint"

# Name prefix of checkpoint-only tensors, such as optimizer slots.
TRAINING_STATE_PREFIX = "training/"

_TENSOR = pa.struct(
    {
        "tensor_name": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float64()),
    }
)

# One row per save. ``model_version`` is an export's version or a checkpoint's step.
SAVES_SCHEMA = pa.schema(
    {
        "model_path": pa.string(),
        "model_name": pa.string(),
        "stage": pa.string(),
        "model_version": pa.int64(),
        "complete": pa.bool_(),
        "dataset": pa.string(),
        "kind": pa.string(),
        "class_names": pa.list_(pa.string()),
        "tensors": pa.list_(_TENSOR),
    }
)

# Optional column of the saves table: the path to a model's feature weights table, if any.
WEIGHTS_LOCATION = "weights_location"

# The column of a checkpoint's feature weights that holds the optimizer's slots.
SLOTS_COLUMN = "slots"


class ModelNotFound(LookupError):
    """Raised when the requested model has no complete save."""

    def __init__(self, name: str, stage: str, version: int | None) -> None:
        version_suffix = "" if version is None else f" {version}"
        super().__init__(f"model {name!r} has no complete {stage}{version_suffix}")


@dataclass(frozen=True, eq=False)
class Model:
    """A network with its weights.

    For very large id spaces, matrices with one row per input feature are stored in the
    ``feature_weights`` table instead of ``tensors``. The table is keyed by ``feature_no`` and has
    one column per matrix, named by :func:`row_column`.
    """

    name: str
    kind: str
    tensors: Tensors
    version: int = 0
    dataset: str | None = None
    class_names: list[str] | None = None
    feature_weights: DataFrame | None = None

    @classmethod
    def from_save(cls, saves: pa.Table | pa.RecordBatch, row_index: int = 0) -> Model:
        """Deserialize a model from one row of the saves table, in double precision."""
        name, kind, version, dataset, class_names = (
            saves[column][row_index].as_py()
            for column in (
                "model_name",
                "kind",
                "model_version",
                "dataset",
                "class_names",
            )
        )
        tensors = {
            tensor["tensor_name"]
            .as_py(): np.array(tensor["weights"].values, np.float64)
            .reshape(tensor["shape"].as_py())
            for tensor in saves["tensors"][row_index]
        }
        return cls(name, kind, tensors, version, dataset, class_names)

    def to_save(self, stage: str) -> pa.Table:
        """Serialize the model to one row of the saves table, marked complete."""
        tensors = [
            (name, values.shape, values.ravel())
            for name, values in self.tensors.items()
        ]
        row = {
            "model_path": save_path(self.name, stage, self.version),
            "model_name": self.name,
            "stage": stage,
            "model_version": self.version,
            "complete": True,
            "dataset": self.dataset,
            "kind": self.kind,
            "class_names": self.class_names,
            "tensors": tensors,
        }
        return pa.Table.from_pylist([row], SAVES_SCHEMA)


def without_training_state(checkpoint: Model) -> Model:
    """Return a copy of the checkpoint for export, keeping only what inference needs."""
    tensors = checkpoint.tensors
    weights_df = checkpoint.feature_weights
    return replace(
        checkpoint,
        tensors={
            name: tensors[name]
            for name in tensors
            if not name.startswith(TRAINING_STATE_PREFIX)
        },
        feature_weights=None if weights_df is None else weights_df.drop(SLOTS_COLUMN),
    )


def save_path(name: str, stage: str, version: int) -> str:
    """Return the path of a save relative to the store root."""
    return f"{stage}s/{name}/{version}"


def row_column(matrix: str) -> str:
    """Return the feature weights column name for a matrix, e.g. ``wide_row`` for ``wide/w``."""
    return matrix.replace("/w", "_row")
