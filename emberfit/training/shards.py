"""Training rows packed into cached shards for iterative algorithms."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import Batches, map_batches, to_matrix
from emberfit.models.inputs import Inputs, to_inputs
from emberfit.operators.totals import FAN_IN, tree_aggregate, sum_by_key
from emberfit.runtime import parallelism, ship_library, ensure_parallelism
from emberfit.specs import Spec
from emberfit.storage import generate_unique_name
from emberfit.training.recipe import Schedule

# Packing a shard makes about five copies of it.
VALUES_PER_SHARD = 1 << 20
_VALUES_PER_TASK = 1 << 24
_MAX_SHARD_VALUES = 1 << 26

_PACKED_SHARD_SCHEMA = pa.schema(
    {
        "shard_no": pa.int32(),
        "row_count": pa.int64(),
        "feature_nos": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)

# Builds a packed shard row from a shard number and its examples.
_PackFn = Callable[[int, pa.Table], pa.Table]


@dataclass(frozen=True)
class Shard:
    """The inputs and labels for a subset of the rows."""

    number: int
    x: Inputs
    y: np.ndarray

    @classmethod
    def unpack(cls, content: pa.BinaryScalar) -> Shard:
        """Deserialise a shard from the ``content`` column of :attr:`Shards.frame`."""
        return pickle.loads(content.as_buffer())


class Shards:
    """Labelled examples in shards of bounded size.

    Each shard is cached as one row of prebuilt arrays, avoiding conversion on every pass. The
    number of shards grows with the data.

    Given a unique ``key``, rows are hash-partitioned into shards of about ``shard_rows`` rows. Each
    shard is then a random sample, as mini-batch training requires, and is independent of the cluster
    and the input partitioning. Without a key, rows are packed within their partitions into shards of
    about ``shard_values`` feature values, which avoids the shuffle and is sufficient for sums.

    With ``own_columns``, a sparse shard reindexes its columns by its own sorted ``feature_nos``.
    ``encode`` is applied to the inputs once, before they are cached.

    Attributes:
        rows: The number of examples.
        count: The highest shard number plus one.
        tasks: The number of partitions the shards are distributed across.
        frame: The cached DataFrame, with one row per shard.
    """

    def __init__(
        self,
        examples: DataFrame,
        spec: Spec,
        key: Sequence[str] | None = None,
        *,
        shard_rows: int = Schedule.shard_rows,
        shard_values: int = VALUES_PER_SHARD,
        own_columns: bool = False,
        encode: Callable[[Inputs], Inputs] = lambda x: x,
    ) -> None:
        def pack(shard_no: int, rows: pa.Table) -> pa.Table:
            x = to_inputs([rows[name] for name in spec.feature_columns], spec.width)
            labels = rows["label"]
            y = (
                to_matrix(labels)
                if pa.types.is_list(labels.type)
                else labels.to_numpy()
            )
            feature_nos, x = x.compact() if own_columns else (None, x)
            content = pickle.dumps(Shard(shard_no, encode(x), y))
            return pa.table(
                [[shard_no], [len(y)], [feature_nos], [content]],
                schema=_PACKED_SHARD_SCHEMA,
            )

        projected_df = examples.select(*spec.feature_columns, "label", *(key or ()))
        if key:
            packed_df, self.tasks = _shard_by_key(projected_df, key, shard_rows, pack)
        else:
            packed_df, self.tasks = _shard_within_partitions(
                projected_df, shard_values, pack
            )
        # Identical plans share a cache entry; a unique owner stops one fit unpersisting another's.
        self.frame = packed_df.withColumn(
            "owner", F.lit(generate_unique_name())
        ).persist()
        # This materialises the cache, so the caller can unpersist anything upstream.
        sizes_df = self.frame.agg(F.sum("row_count"), F.max("shard_no") + 1)
        self.rows, self.count = (size or 0 for size in sizes_df.first())

    def total(self, summarise: Callable[[Shard], dict], fan_in: int = FAN_IN) -> dict:
        """Apply ``summarise`` to each shard and sum the results by key in a single pass."""

        def summarise_batch(batch: pa.RecordBatch) -> dict:
            return sum_by_key(
                summarise(Shard.unpack(content)) for content in batch["content"]
            )

        return tree_aggregate(self.frame, summarise_batch, fan_in)

    def require_rows(self) -> None:
        """Raise ``ValueError`` if there are no training examples."""
        if not self.rows:
            raise ValueError("there are no usable training examples")

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *exc_info) -> None:
        self.frame.unpersist()


def group_round_robin(df: DataFrame, group_no: Column, num_tasks: int) -> GroupedData:
    """Group by a zero-based ``group_no``, assigning groups to tasks round-robin.

    Unlike hash partitioning, this stays balanced when there are few groups.
    """
    keyed_df = df.withColumn("group_no", group_no.cast("int"))
    return keyed_df.repartitionById(num_tasks, "group_no").groupBy("group_no")


def _shard_by_key(
    examples: DataFrame, key: Sequence[str], shard_rows: int, pack: _PackFn
) -> tuple[DataFrame, int]:
    num_rows, num_values = examples.agg(
        F.count("*"), F.sum(F.array_size(examples[0]))
    ).first()
    num_shards = max(-(-num_rows // shard_rows), 1)
    num_values = num_values or 0
    if num_values > num_shards * _MAX_SHARD_VALUES:
        raise ValueError(
            f"a task cannot hold {shard_rows} rows of this width; lower shard_rows"
        )
    num_tasks = min(
        num_shards,
        max(parallelism(examples.sparkSession), num_values // _VALUES_PER_TASK),
    )

    def sort_and_pack(group: pa.Table) -> pa.Table:
        sorted_rows = group.sort_by([(name, "ascending") for name in key])
        return pack(group["group_no"][0].as_py(), sorted_rows)

    ship_library(examples.sparkSession)
    groups = group_round_robin(
        examples, F.pmod(F.xxhash64(*key), num_shards), num_tasks
    )
    return (
        groups.applyInArrow(sort_and_pack, from_arrow_schema(_PACKED_SHARD_SCHEMA)),
        num_tasks,
    )


def _shard_within_partitions(
    examples: DataFrame, shard_values: int, pack: _PackFn
) -> tuple[DataFrame, int]:
    """Split each partition into shards, all of which use the partition id as their shard number."""

    def pack_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        pending = []
        num_values = 0
        for batch in batches:
            pending.append(batch)
            num_values += len(batch) + len(batch[0].flatten())
            if num_values >= shard_values:
                yield from pack(
                    partition_id, pa.Table.from_batches(pending)
                ).to_batches()
                pending, num_values = [], 0
        if num_values:
            yield from pack(partition_id, pa.Table.from_batches(pending)).to_batches()

    num_tasks = max(examples.rdd.getNumPartitions(), parallelism(examples.sparkSession))
    return (
        map_batches(ensure_parallelism(examples), pack_partition, _PACKED_SHARD_SCHEMA),
        num_tasks,
    )
