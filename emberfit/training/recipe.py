"""Model training configuration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from emberfit.models.layers import Tensors
from emberfit.models.network import FULLY_CONNECTED, INPUT_MATRICES, Network
from emberfit.specs import SparseSpec, Spec, require_one_of
from emberfit.training.optimizers import Optimizer

# ``cross_entropy`` also accepts soft labels: arrays with one target probability per class.
LOSSES = ("sparse_cross_entropy", "cross_entropy", "mean_square")

_MAX_REPLICATED_ID_WEIGHTS = 1 << 20


@dataclass(frozen=True)
class Schedule:
    """Training duration and per-step settings. A step is one Spark job over all training rows.

    Attributes:
        optimizer: The update rule.
        steps: The number of steps, or ``None`` to train until stopped.
        batch_size: The maximum mini-batch size. In each step, every shard trains on reshuffled
            mini-batches, then weights and slots are averaged across shards. Rows have the same
            weight in partial and full batches. With ``None``, each step is a single full-batch
            gradient update, regardless of the number of shards.
        epochs: The number of passes over each shard's mini-batches per step.
        shard_rows: The approximate number of rows per shard. More data adds shards rather than
            enlarging them. Sharding is independent of cluster size, so the trained model is too.
        validate_every: The validation and checkpoint interval in steps, or ``None`` to disable.
        checkpoint_seconds: If set, checkpoint at this time interval instead of on validation.
        seed: The random seed for weight initialisation, shuffling and dropout.
    """

    optimizer: Optimizer = Optimizer()
    steps: int | None = 100
    batch_size: int | None = 64
    epochs: int = 1
    shard_rows: int = 4096
    validate_every: int | None = 10
    checkpoint_seconds: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("batch_size", "epochs", "shard_rows", "validate_every"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be positive")

    @property
    def precision(self) -> type:
        """The training dtype: float64 for full-batch steps; float32 suffices for noisy mini-batches."""
        return np.float32 if self.batch_size else np.float64

    def updates_per_step(self, num_rows: int) -> int:
        """Return the number of optimizer updates per step for a shard of ``num_rows`` rows."""
        return (
            self.epochs * math.ceil(num_rows / self.batch_size)
            if self.batch_size
            else 1
        )


@dataclass(frozen=True)
class Recipe:
    """A model's name, dataset spec, network and training settings.

    Attributes:
        loss: One of ``LOSSES``. Defaults to cross-entropy for classification and MSE for regression.
        l2: The L2 regularisation strength. Adds ``l2 / 2`` times the sum of squared weights,
            excluding biases, to the mean loss.
        standardize: Whether to standardise dense features and regression labels using training
            statistics. The scaling is saved with the model, so callers always pass raw features.
        feature_range: The minimum and maximum dense feature values, if known in advance.
            When set, features are scaled using this range instead of training statistics.
    """

    name: str
    spec: Spec
    network: Network = Network()
    schedule: Schedule = Schedule()
    loss: str | None = None
    l2: float = 0.0
    standardize: bool = True
    feature_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        require_one_of("loss", self.loss or LOSSES[0], LOSSES)
        if not self.spec.classes and self.loss not in (None, "mean_square"):
            raise ValueError(f"{self.loss} needs classes")
        if self.is_sparse:
            require_one_of("sparse model", self.network.kind, FULLY_CONNECTED)
        if self.network.batch_norm_epsilon and self.schedule.batch_size is None:
            raise ValueError("batch normalisation needs mini-batches")

    def new_tensors(self, num_features: int) -> Tensors:
        """Initialise the network's tensors for ``num_features`` input features."""
        return self.network.new_tensors(
            num_features, self.outputs, self.schedule.seed, self.is_sparse
        )

    @property
    def is_sparse(self) -> bool:
        return isinstance(self.spec, SparseSpec)

    @property
    def needs_table(self) -> bool:
        """Whether the declared id space has too many weights to replicate to every task.

        This affects where the weights are stored, not what is learned.
        """
        if not self.is_sparse:
            return False
        id_tensors = self.new_tensors(1)
        weights_per_id = sum(
            id_tensors[name].size for name in INPUT_MATRICES if name in id_tensors
        )
        return self.spec.width * weights_per_id > _MAX_REPLICATED_ID_WEIGHTS

    @property
    def draws_at_random(self) -> bool:
        """Whether mini-batching or dropout makes a step depend on how rows are sharded."""
        return self.schedule.batch_size is not None or self.network.keep_probability < 1

    @property
    def outputs(self) -> int:
        return self.spec.classes or 1

    @property
    def has_squared_loss(self) -> bool:
        return self.loss == "mean_square" or not self.spec.classes
