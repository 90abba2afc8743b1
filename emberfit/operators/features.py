"""Feature assembly, sparse format conversion and batch normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberfit.operators.ordering import with_rank


def assemble(
    df: DataFrame,
    keep: Sequence[str],
    features: Sequence[str],
    label: str,
    default: float = 0.0,
) -> DataFrame:
    """Assemble columns into dense examples, filling null features (not labels) with ``default``."""
    values = [F.coalesce(name, F.lit(default)).cast("float") for name in features]
    return df.select(
        *keep, F.array(*values).alias("features"), F.col(label).alias("label")
    )


def to_coordinates(examples: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode sparse examples to one row per entry: ``pos``, ``feature_id`` and ``feature_value``.

    Entries are preserved as stored. Examples whose id and value arrays differ in length are dropped.
    """
    valid_df = examples.filter(
        F.array_size("feature_ids") == F.array_size("feature_values")
    )
    entries = F.posexplode(F.arrays_zip("feature_ids", "feature_values")).alias(
        "pos", "entry"
    )
    return valid_df.select(*key, entries).select(
        *key,
        "pos",
        F.col("entry.feature_ids").alias("feature_id"),
        F.col("entry.feature_values").alias("feature_value"),
    )


def from_coordinates(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect entries into one sparse example per ``key``; the inverse of :func:`to_coordinates`."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("pos", "feature_id", "feature_value"))
    )
    examples = entries.groupBy(*key).agg(sorted_entries.alias("entries"))
    return examples.select(
        *key,
        F.col("entries.feature_id").alias("feature_ids"),
        F.col("entries.feature_value").alias("feature_values"),
    )


def normalize_in_batches(
    examples: DataFrame,
    key: str,
    size: int,
    *,
    by: Sequence[str] = (),
    scale: float | Sequence[float] = 1.0,
    shift: float | Sequence[float] = 0.0,
    epsilon: float = 0.001,
) -> DataFrame:
    """Split each group into batches in ``key`` order and apply batch normalization.

    Returns one row per example and feature ``pos``, with ``batch_no`` and ``normalized``. ``scale``
    and ``shift`` are scalars or per-feature sequences. No window partition exceeds one batch.
    """
    batch_cols = [*by, "batch_no"]
    ranked_df = with_rank(examples.select(key, *by, "features"), "_rank", key, by=by)
    exploded_df = (
        ranked_df.withColumn(
            "batch_no", F.call_function("div", F.col("_rank"), F.lit(size))
        )
        .repartition(*batch_cols)
        .select(key, *batch_cols, F.posexplode("features").alias("pos", "value"))
    )
    window = Window.partitionBy(*batch_cols, "pos")
    value = F.col("value").cast("double")
    z_score = (value - F.avg(value).over(window)) / F.sqrt(
        F.var_pop(value).over(window) + epsilon
    )
    normalized = _per_feature(scale) * z_score + _per_feature(shift)
    return exploded_df.select(key, "pos", *batch_cols, normalized.alias("normalized"))


def _per_feature(value: float | Sequence[float]) -> Column:
    return (
        F.lit(list(value))[F.col("pos")]
        if isinstance(value, Sequence)
        else F.lit(value)
    )
