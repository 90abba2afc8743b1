"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.runtime import ship_library, task_count

HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.02
_MAX_SALTS = 256
_MAX_BROADCAST_KEYS = 1_000_000


def look_up(
    rows: DataFrame, table: DataFrame, on: str, max_broadcast_rows: int
) -> DataFrame:
    """Left join to a lookup ``table`` of any size with at most one row per join key.

    A table of up to ``max_broadcast_rows`` is broadcast. Otherwise, only its rows for the
    ``HOT_KEYS`` most frequent keys are broadcast, so rows with hot or null keys avoid a shuffle.
    The rest are shuffled, and none of their keys accounts for much more than 0.1% of all rows.
    Hot keys are estimated from a sample, which only affects which join a row is routed to.
    """
    if _has_at_most(table, max_broadcast_rows):
        return rows.join(F.broadcast(table), on, "left")

    join_key = F.col(on)
    sampled_keys = (
        rows.select(join_key)
        .where(join_key.isNotNull())
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    repeated_keys = sampled_keys.groupBy(on).count().where(F.col("count") > 1)
    top_keys = repeated_keys.orderBy(F.desc("count")).limit(HOT_KEYS).select(on)
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    )

    flagged_df = rows.join(hot_keys.withColumn("_hot", F.lit(True)), on, "left")
    is_hot_or_null = F.col("_hot").isNotNull() | join_key.isNull()
    broadcast_joined_df = flagged_df.where(is_hot_or_null).join(
        F.broadcast(table.join(hot_keys, on, "left_semi")), on, "left"
    )
    shuffle_joined_df = flagged_df.where(~is_hot_or_null).join(table, on, "left")
    return broadcast_joined_df.unionByName(shuffle_joined_df).drop("_hot")


def look_up_salted(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    max_broadcast_rows: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Single-pass :func:`look_up` for expensive ``rows`` much larger than the table, such as images.

    A table too large to broadcast is replicated once per salt. Each row is salted with a hash of
    ``spread_by``, which distributes rows with the same key across many tasks.
    """
    if _has_at_most(table, max_broadcast_rows):
        return rows.join(F.broadcast(table), on, "left")
    num_salts = min(task_count(rows.sparkSession), _MAX_SALTS)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [on, "_salt"], "left").drop("_salt")


def apply_cogrouped(
    rows: DataFrame,
    shared_df: DataFrame,
    on: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    *,
    spread_by: Sequence[str],
    rows_per_call: int,
) -> DataFrame:
    """Cogroup ``rows`` with ``shared_df`` and call ``func`` for each non-null key.

    A key with more than about ``rows_per_call`` rows is salted with a hash of ``spread_by``. Its
    shared rows are replicated once per salt and must be bounded in number. Either table passed
    to ``func`` may be empty.
    """
    ship_library(rows.sparkSession)
    salt_counts = rows.groupBy(on).agg(
        F.ceil(F.count("*") / rows_per_call).alias("_parts")
    )
    skewed_keys = salt_counts.where(F.col("_parts") > 1)
    # At most one key per ``rows_per_call`` rows needs salting, so this is almost always small.
    collected_keys = skewed_keys.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows <= _MAX_BROADCAST_KEYS:
        skewed_keys = F.broadcast(
            rows.sparkSession.createDataFrame(collected_keys, skewed_keys.schema)
        )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        joined_df = df.join(skewed_keys, on, "left").fillna({"_parts": 1})
        salted_df = joined_df.withColumn("_part", salt).drop("_parts")
        # Re-alias the columns to avoid an ambiguous self-join when both sides share a source.
        return salted_df.toDF(*salted_df.columns).groupBy(on, "_part")

    left = group_by_salted_key(rows, F.pmod(F.xxhash64(*spread_by), F.col("_parts")))
    right = group_by_salted_key(shared_df, F.expr("explode(sequence(0L, _parts - 1))"))
    return left.cogroup(right).applyInArrow(func, from_arrow_schema(schema))


def _has_at_most(df: DataFrame, rows: int) -> bool:
    return df.count() <= rows
