"""Multiplication of sparse examples by a weight table too large for a single machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import double_array_literal
from emberfit.operators.joins import look_up

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_UNITS_PER_CHUNK = 32


def embed_sum(
    examples: DataFrame,
    key_cols: Sequence[str],
    weights: DataFrame,
    bias: Sequence[float],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``embedding``: the bias plus the sum of each feature's value times its weight row.

    ``weights`` has one ``row`` per ``feature_no``. Duplicate ids are summed, and ids with no
    weight row contribute nothing. ``key_cols`` must uniquely identify each example.
    """
    zipped = F.arrays_zip("feature_ids", "feature_values")
    entries = examples.select(
        *key_cols, F.inline_outer(zipped).alias("feature_no", "_value")
    )
    weight_rows = weights.select("feature_no", F.col("row").alias("_row"))
    row_bytes = _ROW_OVERHEAD_BYTES + 8 * len(bias)
    joined_df = look_up(
        entries, weight_rows, "feature_no", max_broadcast_bytes // row_bytes
    )
    if len(bias) <= _UNITS_PER_CHUNK:
        sums_df = joined_df.groupBy(*key_cols).agg(
            _weighted_sums(len(bias), "0").alias("_sums")
        )
    else:
        # Spark cannot compile an aggregate with hundreds of sums, so sum wide rows in chunks.
        chunk_offsets = F.explode(F.lit(list(range(0, len(bias), _UNITS_PER_CHUNK))))
        chunk_sums = F.struct(
            "_first", _weighted_sums(_UNITS_PER_CHUNK, "_first").alias("sums")
        )
        exploded_df = joined_df.withColumn("_first", chunk_offsets)
        chunks_df = exploded_df.groupBy(*key_cols, "_first").agg(
            chunk_sums.alias("_part")
        )
        merged_sums = F.flatten(F.sort_array(F.collect_list("_part"))["sums"])
        sums_df = chunks_df.groupBy(*key_cols).agg(merged_sums.alias("_sums"))
    sums = F.slice("_sums", 1, len(bias))
    embedding = F.zip_with(
        double_array_literal(bias),
        sums,
        lambda unit_bias, total: unit_bias + F.zeroifnull(total),
    )
    return sums_df.select(*key_cols, embedding.alias("embedding"))


def _weighted_sums(num_units: int, first: str) -> Column:
    sums = (
        f"sum(double(_value) * get(_row, {first} + {unit}))"
        for unit in range(num_units)
    )
    return F.expr(f"array({', '.join(sums)})")
