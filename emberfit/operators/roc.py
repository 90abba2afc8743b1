"""ROC curves and area under the curve (AUC).

AUC is computed as the fraction of (positive, negative) pairs in which the positive ranks higher,
with ties counting as half. Pairs are never materialized: rows are aggregated by distinct score,
and each negative count is then multiplied by the cumulative count of higher-scoring positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberfit.batches import Batches, map_batches
from emberfit.functions.logits import softmax
from emberfit.operators.metrics import filter_valid_labels
from emberfit.operators.ordering import DEFAULT_BUCKET, quantile_bucket, running_totals

# The AUC in training logs uses 200 evenly spaced thresholds, which define 199 buckets.
BUCKETS = 199

_COUNT_COLUMNS = ("positives", "negatives")


def roc_curve(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point (``fpr``, ``tpr``) per distinct score.

    ``point_no`` starts at 1 and follows descending score. Label 1 is the positive class. A rate is
    null if the group has no rows with the corresponding label.
    """
    increments = {
        "point_no": F.lit(1),
        "hits": F.col("positives"),
        "alarms": F.col("negatives"),
    }
    points = running_totals(
        _count_labels(scored, [*by, score_col]),
        increments,
        by=by,
        order=[F.desc(score_col)],
        bucket=-quantile_bucket(scored, F.col(score_col), by),
    )
    fpr = F.try_divide("alarms", "alarms_total")
    tpr = F.try_divide("hits", "hits_total")
    return points.select(*by, "point_no", score_col, fpr.alias("fpr"), tpr.alias("tpr"))


def exact_auc(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (null if either label is absent).

    Large groups are range-partitioned by score to distribute them across tasks. Pairs within a
    range are counted locally, and pairs across ranges are derived from the per-range totals.
    """
    return _range_partitioned_auc(
        _count_labels(scored, [*by, score_col]), score_col, by, sampled=scored
    )


def auc_from_counts(
    counts: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`exact_auc` from ``positives`` and ``negatives`` counts per distinct score."""
    return _range_partitioned_auc(counts, score_col, by, sampled=counts)


def probability_bucket(probability: Column) -> Column:
    """Return the index of the fixed-threshold bucket that contains ``probability``."""
    return F.greatest(F.ceil(BUCKETS * probability) - 1, F.lit(0)).cast("int")


def threshold_counts(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per probability ``bucket``. Supports streaming input.

    Each row counts once per class in ``logits``: as positive for its label, otherwise as negative.
    """
    return _count_labels(_explode_classes(outputs, by), [*by, "bucket"])


def threshold_histograms(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return threshold counts as one ``histogram`` per group, so a stream updates them together."""
    # Spark's approximate histogram is exact when there is a bin for every possible value.
    bin_id = (2 * F.col("bucket") + F.col("label")).cast("double")
    histogram = F.histogram_numeric(bin_id, F.lit(2 * BUCKETS)).alias("histogram")
    return _explode_classes(outputs, by).groupBy(*by).agg(histogram)


def histogram_counts(histograms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the output of :func:`threshold_histograms` to the :func:`threshold_counts` format."""
    bin_id = F.round("x").cast("int")
    count = F.col("y").cast("bigint")
    bins = histograms.select(*by, F.inline("histogram"))
    sums = F.sum(count * (bin_id % 2)), F.sum(count * (1 - bin_id % 2))
    return (
        bins.groupBy(*by, F.shiftright(bin_id, 1))
        .agg(*sums)
        .toDF(*by, "bucket", *_COUNT_COLUMNS)
    )


def pooled_auc(
    counts: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate :func:`threshold_counts` into ``row_count``, ``auc`` and any ``extra_aggs``."""
    auc_df = _auc_from_pairs(
        _count_concordant_pairs(counts, by, "bucket", **extra_aggs)
    )
    # Each row has exactly one positive class, so the positive count equals the row count.
    return auc_df.select(*by, F.col("positives").alias("row_count"), "auc", *extra_aggs)


def bucketed_auc(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and the fixed-threshold ``auc``, micro-averaged over all classes."""
    return pooled_auc(threshold_counts(outputs, by), by)


def running_auc(outputs: DataFrame, step_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative :func:`bucketed_auc` and ``rows_so_far`` at each step.

    This matches a metric whose counters are never reset. Large groups are range-partitioned by
    step; each range is initialized with the totals of the preceding ranges and then scanned in
    order. Rows with a null step are dropped.
    """
    partition_cols = [*by, "_range"]
    step = F.col(step_col)
    ranged = outputs.where(step.isNotNull()).withColumn(
        "_range", quantile_bucket(outputs, step, by)
    )
    counts = threshold_counts(ranged, [*partition_cols, step_col])
    # Counts from preceding ranges have a null step, so they sort first and emit no output row.
    counts = counts.unionByName(
        _preceding_range_counts(ranged, by), allowMissingColumns=True
    )

    step_window = Window.partitionBy(partition_cols).orderBy(step_col)
    boundary_flags = {
        "opens_range": F.row_number().over(step_window) == 1,
        "ends_step": step.isNotNull()
        & ~step.eqNullSafe(F.lead(step_col).over(step_window)),
    }
    flagged = counts.withColumns(boundary_flags).sortWithinPartitions(
        *partition_cols, step_col
    )
    key_schema = to_arrow_schema(counts.select(*by, step_col).schema)
    schema = pa.schema(
        [*key_schema, ("rows_so_far", pa.int64()), ("auc", pa.float64())]
    )
    return map_batches(flagged, partial(_accumulate_step_auc, schema), schema)


def histogram_auc(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Compute AUC from positive and negative counts, with buckets along the last axis."""
    pos_frac, neg_frac = (
        counts / counts.sum(axis=-1, keepdims=True) for counts in (positives, negatives)
    )
    return (pos_frac * (neg_frac.cumsum(axis=-1) - neg_frac / 2)).sum(axis=-1)


def _explode_classes(outputs: DataFrame, by: Sequence[str]) -> DataFrame:
    exploded = filter_valid_labels(outputs).select(
        *by,
        "label",
        F.posexplode(softmax(F.col("logits"))).alias("class_no", "probability"),
    )
    is_target = (F.col("class_no") == F.col("label")).cast("int")
    return exploded.withColumns(
        {"bucket": probability_bucket(F.col("probability")), "label": is_target}
    )


def _range_partitioned_auc(
    counts: DataFrame, score_col: str, by: Sequence[str], sampled: DataFrame
) -> DataFrame:
    ranged = counts.withColumn("_range", quantile_bucket(sampled, F.col(score_col), by))
    return _auc_from_pairs(
        _count_concordant_pairs(
            _count_concordant_pairs(ranged, [*by, "_range"], score_col), by, "_range"
        )
    )


def _preceding_range_counts(ranged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the counts of all preceding ranges for each ``_range`` of a range-partitioned group."""
    totals = threshold_counts(
        ranged.where(F.col("_range") != DEFAULT_BUCKET), [*by, "_range"]
    )
    totals = totals.withColumn("_last", F.max("_range").over(Window.partitionBy(*by)))
    bucket_window = Window.partitionBy(*by, "bucket").orderBy("_range")
    # Forward-fill each bucket's cumulative sum up to the next range that updates it.
    fill_end = F.coalesce(F.lead("_range").over(bucket_window), F.col("_last")).alias(
        "_until"
    )
    sums = [F.sum(name).over(bucket_window).alias(name) for name in _COUNT_COLUMNS]
    cumulative = totals.select(*by, "_range", fill_end, "bucket", *sums).where(
        "_until > _range"
    )
    target_range = F.explode(F.sequence(F.col("_range") + 1, "_until")).alias("_range")
    return cumulative.select(*by, target_range, "bucket", *_COUNT_COLUMNS)


def _accumulate_step_auc(schema: pa.Schema, batches: Batches) -> Batches:
    """Accumulate sorted counts within each range and emit the AUC at the end of each step."""
    running_counts = np.zeros((len(_COUNT_COLUMNS), BUCKETS), np.int64)
    for batch in batches:
        range_starts = np.asarray(batch["opens_range"])
        step_ends = np.asarray(batch["ends_step"])
        # Segment 0 stays zero, 1 continues the previous batch, and each range or step adds one.
        segments = 1 + np.cumsum(range_starts | np.append(False, step_ends[:-1]))
        counters = np.zeros((segments[-1] + 1, *running_counts.shape), np.int64)
        counters[1] = running_counts
        for col_idx, name in enumerate(_COUNT_COLUMNS):
            np.add.at(
                counters,
                (segments, col_idx, batch["bucket"].to_numpy()),
                batch[name].to_numpy(),
            )
        baseline_idx = np.zeros(len(counters), np.int64)
        baseline_idx[segments[range_starts]] = segments[range_starts] - 1
        counters = counters.cumsum(axis=0)
        counters -= counters[np.maximum.accumulate(baseline_idx)]
        running_counts = counters[-1]

        positives, negatives = counters[segments[step_ends]].swapaxes(0, 1)
        keys = batch.select(schema.names[:-2]).filter(step_ends).columns
        aucs = histogram_auc(positives, negatives)
        yield pa.record_batch([*keys, positives.sum(axis=1), aucs], schema=schema)


def _count_labels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_positive = F.col("label") == 1
    return df.groupBy(*by).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def _count_concordant_pairs(
    counts: DataFrame, by: Sequence[str], rank_col: str, **extra_aggs: Column
) -> DataFrame:
    """Sum label counts and concordant pairs per group, given one row per ``rank_col`` value."""
    positives = F.col("positives")
    negatives = F.col("negatives").cast("double")
    pairs_within_rank = (
        F.col("wins") if "wins" in counts.columns else negatives * positives / 2
    )
    positives_above = (
        F.sum(positives).over(Window.partitionBy(*by).orderBy(F.desc(rank_col)))
        - positives
    )
    aggs = [F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "wins")]
    aggs += [agg.alias(name) for name, agg in extra_aggs.items()]
    return (
        counts.withColumn("wins", pairs_within_rank + negatives * positives_above)
        .groupBy(*by)
        .agg(*aggs)
    )


def _auc_from_pairs(pair_counts: DataFrame) -> DataFrame:
    total_pairs = F.col("positives").cast("double") * F.col("negatives")
    return pair_counts.withColumn("auc", F.try_divide(F.col("wins"), total_pairs)).drop(
        "wins"
    )
