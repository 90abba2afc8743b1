"""Label and class name lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.functions.logits import top_k_classes
from emberfit.operators.joins import look_up_salted
from emberfit.sources.quarantine import apply_checks

# Prefix added to the class number when a class has no name.
UNNAMED_CLASS = "Prediction: "

_MAX_BROADCAST_LABELS = 1_000_000


def get_latest_labels(labels: DataFrame, on: str, label: str, order: str) -> DataFrame:
    """Return the latest ``label`` per id by ``order``, ignoring rows with a null id or label."""
    latest = F.max_by(label, order).cast("bigint").alias("label")
    return labels.dropna(subset=[on, label]).groupBy(on).agg(latest)


def attach_labels(
    validated_df: DataFrame, labels: DataFrame, on: str, key: Sequence[str]
) -> DataFrame:
    """Left join ``labels`` (one row per id) and mark valid rows with no label as ``unlabelled``."""
    joined_df = look_up_salted(
        validated_df, labels, on, _MAX_BROADCAST_LABELS, spread_by=key
    )
    return apply_checks(joined_df, unlabelled=F.col("label").isNotNull())


def top_classes(
    outputs: DataFrame, keep: Sequence[str], count: int = 5, threshold: float = 0.1
) -> DataFrame:
    """Return a row for each of the top ``count`` classes in ``logits``, named from ``class_names``.

    Classes with a probability below ``threshold`` are dropped.
    """
    # A separate column gets codegen; inside the generator the expression would be interpreted.
    top_k_df = outputs.withColumn("_best", top_k_classes(F.col("logits"), count))
    ranked_df = top_k_df.select(
        *keep, "class_names", F.posexplode_outer("_best").alias("pos", "entry")
    )
    ranked_df = ranked_df.filter(F.col("entry.probability") >= threshold)
    class_no = F.col("entry.class_no")
    name = F.coalesce(
        F.get("class_names", class_no), F.concat(F.lit(UNNAMED_CLASS), class_no)
    )
    rank_no = (F.col("pos") + 1).alias("rank_no")
    return ranked_df.select(
        *keep, rank_no, class_no, "entry.probability", name.alias("class_name")
    )
