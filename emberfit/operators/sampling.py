"""Train/test splits, epochs and mini-batches.

Random values are derived by hashing the seed and a unique key, so results are deterministic
regardless of storage layout, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.operators.ordering import random_bits, with_rank, with_shuffled_position

TRAIN, TEST = "train", "test"


def split_by_hash(
    df: DataFrame, key: Sequence[str], fraction: float = 0.9, seed: int = 0
) -> DataFrame:
    """Add a ``side`` column: ``train`` for about ``fraction`` of the rows, otherwise ``test``.

    This needs no shuffle, and a row's assignment is stable when other rows are added or removed.
    """
    _validate_fraction(fraction)
    return df.withColumn("side", _split_name(_uniform(key, seed) < fraction))


def split_exactly(
    df: DataFrame, key: Sequence[str], fraction: float = 0.9, seed: int = 0
) -> DataFrame:
    """Add ``shuffled_pos`` and assign the first ``floor(fraction * n)`` positions to ``train``."""
    _validate_fraction(fraction)
    shuffled = with_shuffled_position(df, "shuffled_pos", key, seed, count="_rows")
    train_size = F.floor(F.col("_rows") * F.lit(Decimal(str(fraction))))
    return shuffled.withColumn(
        "side", _split_name(F.col("shuffled_pos") < train_size)
    ).drop("_rows")


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample approximately ``size`` rows, or return all rows if the input has fewer."""
    return df.filter(_uniform(key, seed) < size / max(df.count(), 1))


def repeat_epochs(df: DataFrame, epochs: int) -> DataFrame:
    """Repeat each row once per epoch, adding a zero-based ``epoch`` column."""
    if epochs < 1:
        raise ValueError("a table can only hold a positive number of epochs")
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))


def ordered_batches(
    df: DataFrame, key: str, size: int, epochs: int, seed: int = 0
) -> DataFrame:
    """Repeat the rows in key order, assign them to batches, and shuffle the batch order.

    Adds ``epoch``, ``batch_no``, ``slot`` and ``visit_no``, the batch's position after shuffling.
    Batches can span epoch boundaries, and the final partial batch is kept.
    """
    row_count = df.count()
    repeated = repeat_epochs(with_rank(df, "_rank", key), epochs)
    batched = _assign_batches(
        repeated, F.col("epoch").cast("bigint") * row_count + F.col("_rank"), size
    )
    batch_ids = df.sparkSession.range(-(-row_count * epochs // size)).toDF("batch_no")
    batch_order = with_shuffled_position(batch_ids, "visit_no", ["batch_no"], seed)
    return batched.join(batch_order, "batch_no").drop("_rank")


def shuffled_batches(
    df: DataFrame,
    key: Sequence[str],
    size: int,
    epochs: int,
    seed: int = 0,
    drop_remainder: bool = True,
) -> DataFrame:
    """Reshuffle the rows each epoch and assign them to batches.

    Adds ``epoch``, ``batch_no`` and ``slot``. Batches can span epoch boundaries.
    """
    repeated = repeat_epochs(df, epochs)
    shuffled = with_shuffled_position(
        repeated, "_place", key, seed, epoch="epoch", count="_rows"
    )
    batched = _assign_batches(shuffled, F.col("_place"), size)
    if drop_remainder:
        batched = batched.filter((F.col("batch_no") + 1) * size <= F.col("_rows"))
    return batched.drop("_place", "_rows")


def _assign_batches(df: DataFrame, position: Column, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("a batch needs at least one row")
    batch_no = F.call_function("div", position, F.lit(size))
    return df.withColumns({"batch_no": batch_no, "slot": (position % size).cast("int")})


def _uniform(key: Sequence[str], seed: int) -> Column:
    return F.shiftrightunsigned(random_bits(key, seed), 11) / float(1 << 53)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
