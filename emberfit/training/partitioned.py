"""Training over a very large feature id space, with the weights in a distributed table.

Shards are packed into *shard groups*, each sized so that its weights fit in one UDF call. In each
step, a group receives the weight row for each of its ids once and returns one summed update per
id. The updates are then aggregated by id and applied. The id-to-group routing is computed only
once. The *head* (the dense layers plus the hot ids most groups use) is broadcast instead of joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import Batches, flat_values, from_matrix, map_batches, to_matrix
from emberfit.functions.arrays import double_array_literal
from emberfit.models.model import SLOTS_COLUMN
from emberfit.operators.totals import (
    PARTIAL_SCHEMA,
    merge_partials,
    serialize_partial,
    sum_by_key,
)
from emberfit.runtime import truncate_lineage
from emberfit.training.blocks import WEIGHT_ROW_SCHEMA, BlockLayout
from emberfit.training.descent import (
    State,
    run_epochs,
    compute_shard_gradient,
    get_weights,
)
from emberfit.training.recipe import Recipe
from emberfit.training.shards import Shard, Shards, group_round_robin
from emberfit.training.validation import tally

# Target size of a shard group's examples and weight rows, assuming its shards share no ids. A
# worker uses several times this: the received rows, their block, the sums and the previous result.
BUNDLE_BYTES = 32 << 20
# Maximum total size of the weight rows broadcast for hot ids.
HEAD_BYTES = 16 << 20
# Maximum number of updates per id that a single task aggregates.
FAN_IN = 1024

# Merging copies its rows several times, and smaller partitions add no shuffle volume.
_PARTITIONS_PER_SHARD_GROUP = 4
_UPDATE_SCHEMA = WEIGHT_ROW_SCHEMA.append(pa.field("lane", pa.int32()))
_MERGED_SCHEMA = WEIGHT_ROW_SCHEMA.append(pa.field("in_head", pa.bool_()))

# Yields each shard in a group with the indices of its weight rows in the group's block.
_ShardIterator = Iterator[tuple[np.ndarray, Shard]]


class ShardGroups(Shards):
    """Shards split into ``bundles`` groups, with ``frame`` partitioned by ``group_no`` and cached."""

    def __init__(
        self, examples: DataFrame, recipe: Recipe, key: Sequence[str], row_bytes: int
    ) -> None:
        shard_rows = recipe.schedule.shard_rows
        super().__init__(
            examples, recipe.spec, key, shard_rows=shard_rows, own_columns=True
        )
        ungrouped_df, self._routing = self.frame, None
        # With narrow weight rows or few ids, the examples dominate a group's size.
        shard_bytes = row_bytes * F.size("feature_nos").cast("bigint") + F.octet_length(
            "content"
        )
        total_bytes = ungrouped_df.agg(F.sum(shard_bytes)).first()[0] or 0
        self.bundles = max(
            min(math.ceil(total_bytes / BUNDLE_BYTES), self.count), self.tasks
        )
        keyed_df = ungrouped_df.withColumn("group_no", F.col("shard_no") % self.bundles)
        self.frame = keyed_df.repartitionById(self.tasks, "group_no").persist()
        self.frame.count()
        ungrouped_df.unpersist()

    def common_ids(self, limit: int) -> np.ndarray:
        """Return up to ``limit`` hot ids: those used by at least half the groups (minimum two)."""
        counts_df = self._needs().groupBy("feature_no").count()
        hot_ids_df = counts_df.where(F.col("count") >= max(2, self.bundles / 2))
        return (
            hot_ids_df.orderBy(F.desc("count"))
            .limit(limit)
            .toArrow()["feature_no"]
            .to_numpy()
        )

    def routing(self, head_ids_df: DataFrame) -> DataFrame:
        """Return ``(receiver, feature_no)`` pairs for ids outside the head, cached for joining."""
        if self._routing is None:
            rare_ids_df = self._needs().join(
                F.broadcast(head_ids_df), "feature_no", "left_anti"
            )
            partitioned_df = rare_ids_df.repartition(self.tasks, "feature_no")
            self._routing = partitioned_df.sortWithinPartitions("feature_no").persist()
            self._routing.count()
        return self._routing

    def _needs(self) -> DataFrame:
        exprs = "group_no AS receiver", "explode(feature_nos) AS feature_no"
        return self.frame.selectExpr(*exprs).distinct()

    def __exit__(self, *exc_info) -> None:
        super().__exit__(*exc_info)
        if self._routing is not None:
            self._routing.unpersist()


class PartitionedWeights:
    """Training state that stores the input matrices as one table row per id seen in training.

    Has the same interface as :class:`emberfit.training.replicated.ReplicatedWeights` and learns
    the same weights. The table is checkpointed at every step.
    """

    def __init__(
        self,
        spark: SparkSession,
        recipe: Recipe,
        state: State,
        feature_weights: DataFrame | None,
    ) -> None:
        self._spark, self._recipe = spark, recipe
        self._layout = layout = BlockLayout.of(state, recipe)
        block = layout.block(layout.shared_nos, WEIGHT_ROW_SCHEMA.empty_table())
        views = layout.views(block)
        for name, stack in state.items():
            views[name][...] = stack
        self._head = layout.pack(layout.shared_nos, np.hstack(block))
        self._table = spark.createDataFrame(self._head).coalesce(1)
        # An existing weight table may need far more partitions than the new examples do.
        self._parts = 1
        if feature_weights is not None:
            self._table = truncate_lineage(
                self._table.union(_pack_feature_weights(feature_weights, layout))
            )
            self._parts = math.ceil(
                self._table.count() * layout.blank.nbytes / BUNDLE_BYTES
            )

    def deal(
        self, examples: DataFrame, key: Sequence[str], shuffle: bool
    ) -> ShardGroups:
        # Weight rows are routed by group number, so always shard by key, regardless of `shuffle`.
        return ShardGroups(examples, self._recipe, key, self._layout.blank.nbytes)

    def meet(self, shards: ShardGroups) -> None:
        hot_ids = shards.common_ids(HEAD_BYTES // self._layout.blank.nbytes)
        self._head_nos = np.append(self._layout.shared_nos, hot_ids)
        self._common = self._spark.createDataFrame(
            pa.table({"feature_no": self._head_nos})
        )
        self._head = self._table.join(F.broadcast(self._common), "feature_no").toArrow()

    def descend(self, shards: ShardGroups, step: int, updates_done: int) -> None:
        recipe = self._recipe
        layout = self._layout.without_slots()
        row_count = shards.rows

        def compute_update(block: np.ndarray, shard: Shard) -> np.ndarray:
            _, gradients = compute_shard_gradient(
                recipe, get_weights(layout.views(block)), shard, step
            )
            update = np.zeros(block.shape)
            for name, view in layout.views(update).items():
                view[0] = gradients[name]
            return update[0] / row_count

        def apply_update(block: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            return recipe.schedule.optimizer.update(block, gradient, updates_done)

        self._step(shards, layout, compute_update, apply_update)

    def average_epochs(self, shards: ShardGroups, step: int, updates_done: int) -> None:
        recipe, layout = self._recipe, self._layout

        def compute_update(block: np.ndarray, shard: Shard) -> np.ndarray:
            local_block = block.copy()
            run_epochs(recipe, layout.views(local_block), shard, step, updates_done)
            local_block -= block
            return len(shard.y) * np.hstack(
                [*local_block, np.ones_like(block[0, :, :1])]
            )

        def apply_update(block: np.ndarray, sums: np.ndarray) -> np.ndarray:
            return block + layout.as_block(sums[:, :-1] / sums[:, -1:])

        self._step(shards, layout, compute_update, apply_update)

    def tally(self, shards: ShardGroups) -> dict:
        recipe = self._recipe
        layout = self._layout.for_scoring()

        def evaluate_group(
            group_no: int,
            feature_nos: np.ndarray,
            block: np.ndarray,
            group_shards: _ShardIterator,
        ) -> pa.Table:
            counters = (
                tally(
                    recipe,
                    get_weights(layout.views(block.take(indices, axis=1))),
                    shard,
                )
                for indices, shard in group_shards
            )
            return pa.table(serialize_partial(sum_by_key(counters)))

        return merge_partials(
            self._visit(shards, layout, evaluate_group, PARTIAL_SCHEMA), shards.bundles
        )

    def fetch(self) -> tuple[State, DataFrame]:
        layout = self._layout
        block = layout.block(
            layout.shared_nos, self._head.filter(pc.field("feature_no") < 0)
        )
        state = {
            name: view
            for name, view in layout.views(block).items()
            if name in layout.shapes
        }
        return state, _unpack_feature_weights(
            self._table.where(F.col("feature_no") >= 0), layout
        )

    def _step(
        self,
        shards: ShardGroups,
        worker_layout: BlockLayout,
        compute_update: Callable,
        apply_update: Callable,
    ) -> None:
        layout, head_nos = self._layout, self._head_nos

        def sum_group_updates(
            group_no: int,
            feature_nos: np.ndarray,
            block: np.ndarray,
            group_shards: _ShardIterator,
        ) -> pa.Table:
            sums = None
            for indices, shard in group_shards:
                update = compute_update(block.take(indices, axis=1), shard)
                if sums is None:
                    sums = np.zeros((len(feature_nos), update.shape[1]), update.dtype)
                sums[indices] += update
                del update
            return _with_salt(layout.pack(feature_nos, sums), group_no)

        def merge_updates(rows: pa.Table, updates: pa.Table) -> pa.Table:
            feature_nos = np.union1d(rows["feature_no"], updates["feature_no"])
            block = layout.block(feature_nos, rows)
            if updates.num_rows:
                updated_nos, sums = _sum_by_feature(updates, layout)
                indices = np.searchsorted(feature_nos, updated_nos)
                block[:, indices] = apply_update(block[:, indices], sums)
            in_head = pa.array(np.isin(feature_nos, head_nos))
            return layout.pack(feature_nos, np.hstack(block)).append_column(
                "in_head", in_head
            )

        updates_df = self._visit(
            shards, worker_layout, sum_group_updates, _UPDATE_SCHEMA
        )
        num_partitions = _PARTITIONS_PER_SHARD_GROUP * max(shards.bundles, self._parts)
        num_tasks = max(shards.tasks, self._parts)
        grouped_weights = group_round_robin(
            self._table, _feature_partition_id(num_partitions), num_tasks
        )
        grouped_updates = group_round_robin(
            _pre_aggregate_updates(updates_df, layout, shards),
            _feature_partition_id(num_partitions),
            num_tasks,
        )
        merged_df = truncate_lineage(
            grouped_weights.cogroup(grouped_updates).applyInArrow(
                merge_updates, from_arrow_schema(_MERGED_SCHEMA)
            )
        )
        self._table = merged_df.drop("in_head")
        self._head = merged_df.where("in_head").drop("in_head").toArrow()

    def _visit(
        self,
        shards: ShardGroups,
        layout: BlockLayout,
        group_fn: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Call ``group_fn`` with each group's number, feature numbers, weight block and shards."""
        row_bytes = layout.blank.nbytes
        head_columns = [
            self._head["feature_no"],
            pc.binary_slice(self._head["row"], 0, row_bytes),
        ]
        # Captured in the UDF closure, which Spark broadcasts automatically once it is large enough.
        head = pa.table(head_columns, schema=WEIGHT_ROW_SCHEMA)

        def process_group(
            packed_shards: pa.Table, joined_weights: pa.Table
        ) -> pa.Table:
            # Arrow's pool retains the previous group's memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            feature_nos = np.union1d(
                layout.shared_nos, flat_values(packed_shards["feature_nos"])[0]
            )
            head_rows = head.filter(np.isin(head["feature_no"], feature_nos))
            rows = pa.concat_tables(
                [
                    head_rows,
                    joined_weights.select(WEIGHT_ROW_SCHEMA.names).cast(
                        WEIGHT_ROW_SCHEMA
                    ),
                ]
            )
            packed_shards = packed_shards.sort_by("shard_no")
            group_shards = (
                (
                    feature_nos.searchsorted(np.append(layout.shared_nos, ids.values)),
                    Shard.unpack(content),
                )
                for ids, content in zip(
                    packed_shards["feature_nos"], packed_shards["content"]
                )
            )
            return group_fn(
                packed_shards["group_no"][0].as_py(),
                feature_nos,
                layout.block(feature_nos, rows),
                group_shards,
            )

        weights_df = self._table.withColumn("row", F.substring("row", 1, row_bytes))
        routed_df = shards.routing(self._common).join(
            weights_df.hint("merge"), "feature_no"
        )
        grouped_weights = group_round_robin(routed_df, F.col("receiver"), shards.tasks)
        cogrouped = shards.frame.groupBy("group_no").cogroup(grouped_weights)
        return cogrouped.applyInArrow(process_group, from_arrow_schema(schema))


def _pre_aggregate_updates(
    updates_df: DataFrame, layout: BlockLayout, shards: ShardGroups
) -> DataFrame:
    """Tree-aggregate updates by salt (``lane``) until no id has more than ``FAN_IN`` of them."""

    def sum_salted_updates(updates: pa.Table) -> pa.Table:
        return _with_salt(
            layout.pack(*_sum_by_feature(updates, layout)), updates["lane"][0].as_py()
        )

    num_salts = shards.bundles
    while num_salts > FAN_IN:
        num_salts = math.ceil(num_salts / FAN_IN)
        partitions_per_salt = math.ceil(shards.bundles / num_salts)
        salted_df = updates_df.withColumn("lane", F.col("lane") % num_salts)
        partition_id = F.col("lane") * partitions_per_salt + _feature_partition_id(
            partitions_per_salt
        )
        groups = group_round_robin(salted_df, partition_id, shards.tasks)
        updates_df = groups.applyInArrow(
            sum_salted_updates, from_arrow_schema(_UPDATE_SCHEMA)
        )
    return updates_df


def _feature_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("feature_no"), num_partitions)


def _sum_by_feature(
    updates: pa.Table, layout: BlockLayout
) -> tuple[np.ndarray, np.ndarray]:
    sorted_updates = updates.sort_by(
        [("feature_no", "ascending"), ("lane", "ascending")]
    )
    feature_nos, offsets = np.unique(
        sorted_updates["feature_no"].to_numpy(), return_index=True
    )
    return feature_nos, np.add.reduceat(layout.unpack(sorted_updates), offsets)


def _with_salt(rows: pa.Table, salt: int) -> pa.Table:
    return rows.append_column(
        "lane", pa.repeat(pa.scalar(salt, pa.int32()), rows.num_rows)
    )


def _pack_feature_weights(feature_weights: DataFrame, layout: BlockLayout) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            matrices = [
                to_matrix(batch[name], width) for name, width in layout.columns.items()
            ]
            yield from layout.pack(
                batch["feature_no"], np.hstack(matrices)
            ).to_batches()

    if SLOTS_COLUMN not in feature_weights.columns:
        initial_slots = double_array_literal(layout.blank[1:].ravel())
        feature_weights = feature_weights.withColumn(SLOTS_COLUMN, initial_slots)
    return map_batches(feature_weights, pack, WEIGHT_ROW_SCHEMA)


def _unpack_feature_weights(rows: DataFrame, layout: BlockLayout) -> DataFrame:
    list_type = pa.list_(pa.from_numpy_dtype(layout.blank.dtype))
    schema = pa.schema(
        {"feature_no": pa.int64()} | dict.fromkeys(layout.columns, list_type)
    )
    end_offsets = np.cumsum(list(layout.columns.values()))

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            matrices = np.hsplit(layout.unpack(pa.table(batch)), end_offsets[:-1])
            yield pa.record_batch(
                [batch["feature_no"], *map(from_matrix, matrices)], schema=schema
            )

    return map_batches(rows, unpack, schema)
