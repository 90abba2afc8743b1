"""Distributed ranks and cumulative sums that avoid processing a whole group in one task.

A plain window sorts each group in a single task. Here, groups are range-partitioned by a *bucket*,
any value that is non-decreasing in the sort order. Each bucket is summed independently, and only
the per-bucket totals pass through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberfit.functions.arrays import double_array_literal
from emberfit.runtime import task_count

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 8
_STRATA_PER_PARTITION = 256

# Bucket assigned to every row of a group that is too small to need splitting.
DEFAULT_BUCKET = 0


def running_totals(
    df: DataFrame,
    amounts: dict[str, Column],
    *,
    order: Sequence[Column | str],
    bucket: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's inclusive cumulative sum, and its group total as ``<name>_total``."""
    input_cols = {name: f"_own_{name}" for name in amounts}
    bucketed_df = df.withColumns(
        {"_bucket": bucket} | {input_cols[name]: amounts[name] for name in amounts}
    )
    bucket_cols = [*by, "_bucket"]
    # The join and window share a key, so rows are shuffled once. Null struct fields compare equal.
    join_key = F.struct(*bucket_cols) if by else F.col("_bucket")

    group_window = Window.partitionBy(*by).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_df.groupBy(bucket_cols).agg(
        *(F.sum(input_cols[name]).alias(name) for name in amounts)
    )
    offsets = bucket_totals.select(
        join_key.alias("_stretch"),
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
    )

    bucket_window = Window.partitionBy("_stretch").orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed_df.withColumn("_stretch", join_key)
        .join(offsets, "_stretch")
        .withColumns(
            {
                name: F.col(name) + F.sum(input_cols[name]).over(running_window)
                for name in amounts
            }
        )
        .drop("_stretch", "_bucket", *input_cols.values())
    )


def with_position(
    df: DataFrame,
    name: str,
    *,
    order: Sequence[Column | str],
    bucket: Column,
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, and optionally the group size as ``count``."""
    counted_df = running_totals(df, {name: F.lit(1)}, order=order, bucket=bucket, by=by)
    numbered_df = counted_df.withColumn(name, F.col(name) - 1)
    total_col = f"{name}_total"
    return (
        numbered_df.withColumnRenamed(total_col, count)
        if count
        else numbered_df.drop(total_col)
    )


def with_rank(df: DataFrame, name: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`with_position`, ordering by a unique numeric ``key``."""
    return with_position(
        df, name, order=[key], bucket=quantile_bucket(df, F.col(key), by), by=by
    )


def with_shuffled_position(
    df: DataFrame,
    name: str,
    key: Sequence[str],
    seed: int,
    *,
    epoch: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Apply :func:`with_position` in a pseudorandom order determined only by the keys and seed.

    Given an integer ``epoch`` column, rows are ordered by epoch and shuffled independently in each.
    """
    epoch_cols = [epoch] if epoch else []
    bucket_bits = (_bucket_count(df) - 1).bit_length()
    row_hash = random_bits([*epoch_cols, *key], seed)
    bucket = F.shiftright(row_hash, 64 - bucket_bits)
    if epoch:
        bucket += F.shiftleft(F.col(epoch).cast("bigint"), bucket_bits)
    return with_position(df, name, order=[row_hash, *key], bucket=bucket, count=count)


def random_bits(key: Sequence[str], seed: int) -> Column:
    """Return a 64-bit key hash that, unlike ``rand()``, is stable across runs and task attempts."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key)


def quantile_bucket(df: DataFrame, value: Column, by: Sequence[str] = ()) -> Column:
    """Return a bucket id that increases with a numeric ``value`` and splits large groups evenly.

    Other groups get ``DEFAULT_BUCKET``, so that many small groups do not produce one bucket per
    row. Boundaries are estimated from a sample and never affect the final results.
    """
    group = F.hash(*by) if by else F.lit(0)
    value = value.cast("double")
    groups, values = _sorted_sample(
        df, group, value, _SAMPLES_PER_BUCKET * _bucket_count(df)
    )
    ranks = np.arange(len(groups)) - np.searchsorted(groups, groups)
    is_boundary = (ranks > 0) & (ranks % _SAMPLES_PER_BUCKET == 0) & np.isfinite(values)
    if not is_boundary.any():
        return F.lit(DEFAULT_BUCKET)
    bucket_index = _search_boundaries(
        group, value, groups[is_boundary], values[is_boundary]
    )
    return F.when(
        group.isin(np.unique(groups[is_boundary]).tolist()), bucket_index + 1
    ).otherwise(DEFAULT_BUCKET)


def _bucket_count(df: DataFrame) -> int:
    return _BUCKETS_PER_TASK * task_count(df.sparkSession)


def _sorted_sample(
    df: DataFrame, group: Column, value: Column, num_strata: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one row per non-empty stratum and return the sorted groups and values.

    This takes one pass and, unlike a quantile sketch, no single task merges all partition results.
    Each partition assigns its rows to a fixed number of strata, so it shuffles only that many rows.
    """
    first_stratum = F.spark_partition_id().cast("bigint") * _STRATA_PER_PARTITION
    stratum = (
        first_stratum + F.floor(F.rand(seed=0) * _STRATA_PER_PARTITION)
    ) % num_strata
    # Spark adds the partition index to the seed, so keep the two seeds far apart.
    candidates = df.select(group, value, stratum, F.rand(seed=1 << 30)).toDF(
        "group", "value", "lot", "draw"
    )
    sample_exprs = [F.min_by(name, "draw").alias(name) for name in ("group", "value")]
    sample = candidates.groupBy("lot").agg(*sample_exprs).toArrow()
    sample = sample.sort_by([("group", "ascending"), ("value", "ascending")])
    return sample["group"].to_numpy(), sample["value"].to_numpy()


def _search_boundaries(
    group: Column, value: Column, groups: np.ndarray, values: np.ndarray
) -> Column:
    """Count the boundaries at or below ``(group, value)`` by binary search over two array literals."""
    boundary_groups = double_array_literal(groups)
    boundary_values = double_array_literal(values)
    strides = F.lit([1 << power for power in reversed(range(len(groups).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        boundary_group, boundary_value = (
            F.get(array, index + stride - 1)
            for array in (boundary_groups, boundary_values)
        )
        is_at_or_below = (boundary_group < group) | (
            (boundary_group == group) & (boundary_value <= value)
        )
        return F.when(is_at_or_below, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
