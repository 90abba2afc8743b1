"""Test classical classifiers on the sample tables using brute force or validation accuracy."""

import numpy as np
import pytest

from emberfit.classical.comparison import BASELINES
from emberfit.plans import baselines
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formulas import softmax, add_bias_column


def find_exact_neighbours(tables):
    ids, x, y = tables.arrays("biopsy", "train")
    for id_, query, label in zip(*tables.arrays("biopsy", "validation")):
        distances = np.sqrt(((x - query) ** 2).sum(axis=1))
        a, b = np.lexsort((ids, distances))[:2]
        yield id_, label, ids[a], distances[a], ids[b], distances[b], y[a] * y[b]


def count_majority_class_errors(tables, dataset):
    majority_class = np.bincount(tables.arrays(dataset, "train")[2]).argmax()
    return (tables.arrays(dataset, "validation")[2] != majority_class).sum()


def test_nearest_neighbours_are_exact(spark, tables):
    actual_df = baselines.nearest_neighbour_classifier(spark, tables.folder)
    assert_same_rows(actual_df, find_exact_neighbours(tables), 0)


def test_approximate_neighbours_are_valid_and_within_distance_tolerance(spark, sample):
    rows_by_id = {row["example_id"]: row for row in sample.dense("biopsy")}
    actual = sorted(
        collect_rows(baselines.approximate_nearest_neighbours(spark, sample.folder))
    )
    for row, exact_row in zip(
        actual, sorted(find_exact_neighbours(sample)), strict=True
    ):
        id_, _, first_id, first_distance, second_id, second_distance, prediction = row
        neighbour_features = np.array(
            [rows_by_id[first_id]["features"], rows_by_id[second_id]["features"]]
        )
        diffs = neighbour_features - rows_by_id[id_]["features"]
        assert np.linalg.norm(diffs, axis=1) == pytest.approx(
            [first_distance, second_distance]
        )
        assert (
            first_id != second_id
            and first_distance <= second_distance <= 1.5 * exact_row[5]
        )
        assert (
            prediction == rows_by_id[first_id]["label"] * rows_by_id[second_id]["label"]
        )


@pytest.mark.parametrize(
    "query", [baselines.linear_discriminant, baselines.quadratic_discriminant]
)
def test_discriminants_match_gaussian_posterior(spark, tables, query):
    _, x, y = tables.arrays("biopsy", "train")
    ids, x_val, y_val = tables.arrays("biopsy", "validation")
    x_by_class = [x[y == 0], x[y == 1]]
    log_scores = []
    pooled_cov = sum(
        np.cov(x_class.T) * (len(x_class) - 1) for x_class in x_by_class
    ) / (len(y) - 2)
    for x_class in x_by_class:
        covariance = (
            pooled_cov if query is baselines.linear_discriminant else np.cov(x_class.T)
        )
        centred = x_val - x_class.mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_scores.append(
            np.log(len(x_class))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    p1 = softmax(np.column_stack(log_scores))[:, 1]
    assert_same_rows(
        query(spark, tables.folder), zip(ids, y_val, p1, (p1 > 0.5).astype(int))
    )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (baselines.decision_tree_classifier, "biopsy"),
        (baselines.random_forest_classifier, "biopsy"),
        (baselines.adaboost_classifier, "biopsy"),
        (baselines.linear_svm_classifier, "biopsy"),
        (baselines.rbf_svm_classifier, "flower"),
    ],
)
def test_baseline_has_low_validation_error(spark, sample, query, dataset):
    ids, x, labels = sample.arrays(dataset, "validation")
    result = query(spark, sample.folder).toPandas().set_index("example_id")
    assert sorted(result.index) == sorted(ids)
    result = result.loc[ids]
    assert (result["label"] == labels).all()
    assert (result["prediction"] != labels).sum() <= 0.3 * count_majority_class_errors(
        sample, dataset
    )
    if query is baselines.decision_tree_classifier:
        assert result["p1"].nunique() <= 32
    if query is baselines.linear_svm_classifier:
        assert np.linalg.lstsq(add_bias_column(x), result["margin"])[1] < 1e-15


def test_each_perceptron_solver_outperforms_majority_class(spark, sample):
    result = baselines.perceptron_solvers(spark, sample.folder).toPandas()
    errors = (result["label"] != result["prediction"]).groupby(result["solver"]).sum()
    assert set(errors.index) == {"sgd", "lbfgs", "adam"}
    assert len(result) == 3 * len(sample.labelled("biopsy", "validation"))
    assert errors.max() <= 0.5 * count_majority_class_errors(sample, "biopsy")


def test_comparison_covers_all_baselines(spark, sample):
    labels = sample.arrays("biopsy", "validation")[2]
    result = collect_rows(baselines.compare_classical_classifiers(spark, sample.folder))
    assert sorted(row[0] for row in result) == sorted(BASELINES)
    for (
        name,
        positives,
        negatives,
        true_positives,
        true_negatives,
        accuracy,
        auc,
    ) in result:
        assert [negatives, positives] == list(np.bincount(labels))
        assert accuracy == pytest.approx(
            (true_positives + true_negatives) / len(labels)
        )
        assert auc == pytest.approx(
            (true_positives / positives + true_negatives / negatives) / 2
        )
        errors = len(labels) - true_positives - true_negatives
        assert (
            name == "rbf_svm"
            or errors <= count_majority_class_errors(sample, "biopsy") / 2
        )
