"""Binary AdaBoost with decision stumps (Freund and Schapire 1997).

Sample weights are not stored. They are recomputed from the ensemble's current votes, which are
accumulated in one small lookup table indexed by feature and bin. Each stump therefore costs one
pass over the cached shards, with no shuffle, write or checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import to_matrix
from emberfit.classical.decision import Classifier, with_array_column
from emberfit.operators.sampling import sample_rows
from emberfit.specs import DenseSpec
from emberfit.training.shards import Shard, Shards


def fit_adaboost(
    train: DataFrame,
    spec: DenseSpec,
    key: Sequence[str],
    stumps: int = 50,
    bins: int = 64,
    quantile_rows: int = 12_800,
) -> Classifier:
    """Fit an AdaBoost classifier that adds ``margin``: (class 1 votes - class 0 votes) / total.

    Candidate splits are the edges of each feature's quantile ``bins``, estimated from a sample of
    about ``quantile_rows`` rows. The best split is then selected using all rows.
    """
    if spec.classes != 2:
        raise ValueError("boosting is offered for two classes")
    to_bins = partial(
        _bin_features,
        _candidate_thresholds(sample_rows(train, key, quantile_rows), bins),
    )
    with Shards(train, spec, encode=to_bins) as shards:
        shards.require_rows()
        votes, total_stump_weight = np.zeros((spec.width, bins)), 0.0
        for _ in range(stumps):
            histogram = shards.total(partial(_weighted_histogram, votes))["weights"]
            feature, bin_predictions, error = _best_stump(histogram)
            if error >= 0.5:
                break
            # A zero-error stump would get infinite weight; it only needs to outweigh all the others.
            stump_weight = (
                np.log((1 - error) / error) if error else total_stump_weight + 1
            )
            votes[feature] += stump_weight * bin_predictions
            total_stump_weight += stump_weight
            if not error:
                break

    def compute_margins(x: np.ndarray) -> np.ndarray:
        return _vote_margin(votes, to_bins(x))[:, None] / (total_stump_weight or 1.0)

    def classify(examples: DataFrame) -> DataFrame:
        scored = with_array_column(examples, "margin", compute_margins).withColumn(
            "margin", F.get("margin", 0)
        )
        return scored.withColumn("prediction", (F.col("margin") > 0).cast("bigint"))

    return classify


def _candidate_thresholds(sample: DataFrame, bins: int) -> list[np.ndarray]:
    """Return each feature's sample quantiles as candidate split thresholds, as MLlib's trees do."""
    sample_table = sample.select("features").toArrow()
    quantile_levels = np.arange(1, bins) / bins
    columns = to_matrix(sample_table["features"]).T
    return [
        np.unique(np.quantile(values, quantile_levels, method="inverted_cdf"))
        for values in columns
    ]


def _bin_features(thresholds: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.array(list(map(np.searchsorted, thresholds, x.T)), np.uint16).T


def _vote_margin(votes: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return each row's weighted votes for class 1 minus those for class 0."""
    return sum(
        feature_votes.take(bin_indices)
        for feature_votes, bin_indices in zip(votes, binned.T)
    )


def _weighted_histogram(votes: np.ndarray, shard: Shard) -> dict:
    """Sum the shard's sample weights by feature, bin and label."""
    labels = shard.y.astype(np.int64)
    weights = np.exp((0.5 - labels) * _vote_margin(votes, shard.x))
    sums = [
        np.bincount(2 * bin_indices + labels, weights, 2 * votes.shape[1])
        for bin_indices in shard.x.T
    ]
    return {"weights": np.reshape(sums, (*votes.shape, 2))}


def _best_stump(histogram: np.ndarray) -> tuple[int, np.ndarray, float]:
    """Return the lowest-error split's feature, per-bin predictions (1 or -1) and weighted error."""
    left_weights = histogram.cumsum(axis=1)
    right_weights = left_weights[:, -1:] - left_weights
    errors = left_weights.min(axis=2) + right_weights.min(axis=2)
    feature, split_bin = np.unravel_index(errors.argmin(), errors.shape)
    left_sign, right_sign = (
        2 * side[feature, split_bin].argmax() - 1
        for side in (left_weights, right_weights)
    )
    bin_predictions = np.where(
        np.arange(histogram.shape[1]) <= split_bin, left_sign, right_sign
    )
    return (
        feature,
        bin_predictions,
        errors[feature, split_bin] / histogram[feature].sum(),
    )
