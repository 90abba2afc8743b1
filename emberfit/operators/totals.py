"""Array-valued aggregations, such as gradients and covariance matrices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from emberfit.batches import Batches, map_batches, to_matrix

FAN_IN = 64

PARTIAL_SCHEMA = pa.schema({"partial": pa.binary()})


def tree_aggregate(
    df: DataFrame, aggregate_fn: Callable[[pa.RecordBatch], dict], fan_in: int = FAN_IN
) -> dict:
    """Apply ``aggregate_fn`` to each batch of ``df`` and sum the resulting dictionaries by key."""

    def aggregate_partition(batches: Batches) -> Batches:
        yield serialize_partial(sum_by_key(aggregate_fn(batch) for batch in batches))

    return merge_partials(
        map_batches(df, aggregate_partition, PARTIAL_SCHEMA),
        df.rdd.getNumPartitions(),
        fan_in,
    )


def merge_partials(
    partials: DataFrame, num_partials: int, fan_in: int = FAN_IN
) -> dict:
    """Sum ``num_partials`` rows produced by :func:`serialize_partial` using a tree reduction.

    Each task, and the driver, receives at most about ``fan_in`` partial aggregates.
    """

    def merge_partition(batches: Batches) -> Batches:
        yield serialize_partial(
            sum_by_key(
                partial for batch in batches for partial in _deserialize_partials(batch)
            )
        )

    while num_partials > fan_in:
        num_partials = -(-num_partials // fan_in)
        partials = map_batches(
            partials.repartition(num_partials), merge_partition, PARTIAL_SCHEMA
        )
    return sum_by_key(_deserialize_partials(partials.toArrow()))


def sum_by_key(partials: Iterable[dict]) -> dict:
    """Sum dictionaries by key within a single task."""
    total = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total


def serialize_partial(partial: dict) -> pa.RecordBatch:
    """Serialize a task's partial aggregate as a single-row batch."""
    return pa.record_batch([[pickle.dumps(partial)]], schema=PARTIAL_SCHEMA)


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (summed outer products of deviations) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        # Shift by the first vector so the deviations of a constant feature are exactly zero.
        shifted = vectors.astype(np.float64) - vectors[0]
        offset = shifted.mean(axis=0)
        return cls(
            len(vectors), vectors[0] + offset, (shifted - offset).T @ (shifted - offset)
        )

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)


def moments_by(df: DataFrame, vector: Column, group: Column) -> dict[int, Moments]:
    """Compute :class:`Moments` of ``vector`` by a low-cardinality integer ``group`` in one pass."""

    def compute_moments(batch: pa.RecordBatch) -> dict[int, Moments]:
        vectors = to_matrix(batch["vector"])
        groups = batch["group"].to_numpy()
        return {
            int(value): Moments.of(vectors[groups == value])
            for value in np.unique(groups)
        }

    return tree_aggregate(
        df.select(vector.alias("vector"), group.alias("group")), compute_moments
    )


def _deserialize_partials(partials: pa.RecordBatch | pa.Table) -> Iterable[dict]:
    return (pickle.loads(partial.as_buffer()) for partial in partials["partial"])
