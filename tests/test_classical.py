"""Test edge cases of the classical classifiers on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LinearSVC

from emberfit.batches import from_matrix
from emberfit.classical import cells, gaussian, neighbours
from emberfit.classical.boosting import fit_adaboost
from emberfit.classical.neighbours import fit_nearest_neighbours
from emberfit.classical.perceptron import fit_perceptron
from emberfit.classical.svm import fit_linear_svm
from emberfit.classical.trees import fit_decision_tree
from emberfit.specs import DenseSpec
from emberfit.training.linear import as_mllib_input
from emberfit.training.recipe import Schedule
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formulas import add_bias_column
from tests.support.memory import measure_peak_memory

SPEC_2D = DenseSpec(2)


def examples(spark, x, y):
    columns = {
        "id": np.arange(len(y)),
        "features": list(np.array(x, np.float32)),
        "label": y,
    }
    return spark.createDataFrame(pa.table(columns))


def round_to_float32(values):
    return values.astype(np.float32).astype(float)


def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(0)
    duplicates = np.zeros((2000, 3))
    grid = rng.integers(-4, 5, (2000, 3))
    x = round_to_float32(
        rng.permutation(np.vstack([duplicates, grid, rng.normal(0, 3, (2000, 3))]))
    )
    midpoints = rng.integers(-5, 6, (150, 3)) / 2
    outliers = rng.normal(0, 300, (50, 3))
    queries = round_to_float32(np.vstack([midpoints, outliers, [[-0.0] * 3]]))
    y, expected = rng.integers(0, 3, len(x)), []
    for query_id, query in enumerate(queries):
        nearest = np.argsort(np.sqrt(((x - query) ** 2).sum(axis=1)), kind="stable")[:3]
        expected.append((query_id, nearest, np.bincount(y[nearest]).argmax()))
    classify = fit_nearest_neighbours(examples(spark, x, y), DenseSpec(3, 3), "id", k=3)
    actual_df = classify(examples(spark, queries, [0] * len(queries)))
    assert_same_rows(
        actual_df.selectExpr("id", "neighbours.id AS ids", "prediction"), expected
    )


def test_kd_tree_search_is_independent_of_batch_size(monkeypatch):
    points = np.random.default_rng(0).normal(size=(200, 3))
    tree = cells.KDTree.around(points, most=10, fewest=2)

    def find_point_cell_pairs():
        batches = tree.others_within(points, np.full(200, 0.8))
        return sorted(pair for batch in batches for pair in zip(*batch))

    unbatched_pairs = find_point_cell_pairs()
    cell_ids = tree.home(points)
    neighbour_pairs = np.argwhere(
        np.linalg.norm(points[:, None] - points, axis=2) <= 0.8
    )
    assert {
        (a, cell_ids[b]) for a, b in neighbour_pairs if cell_ids[a] != cell_ids[b]
    } <= set(unbatched_pairs)
    monkeypatch.setattr(cells, "_MAX_OPEN_VALUES", 50)
    assert find_point_cell_pairs() == unbatched_pairs


def test_cell_search_with_many_ties_uses_bounded_memory():
    # Each query lies on the axis through the centre of a hypercube, equidistant from its 256 corners.
    corners = (np.arange(256)[:, None] >> np.arange(9) & 1).astype(np.float32)
    queries = np.full((8000, 9), 0.5, np.float32)
    queries[:, 8] = np.arange(8000) / 1024
    ids = np.arange(256)[::-1]
    train_table = pa.table(
        {"features": from_matrix(corners), "id": ids, "label": ids % 2}
    )
    query_table = pa.table(
        {"features": from_matrix(queries), "radius": np.full(8000, np.inf)}
    )
    result, peak_bytes = measure_peak_memory(
        lambda: neighbours._search_cell(query_table, train_table, 2, 1.0)
    )
    distances, neighbour_ids, _ = (
        result["neighbours"].combine_chunks().flatten().flatten()
    )
    assert neighbour_ids.to_pylist() == [0, 1] * 8000
    assert np.allclose(distances, np.sqrt(2 + queries[:, 8] ** 2).repeat(2))
    assert peak_bytes < 150 << 20


def test_neighbours_with_single_row_or_empty_training_set(spark):
    train_df = examples(spark, [[0, 0]], [1])
    query_df = examples(spark, [[3, 4]], [0])
    actual_df = fit_nearest_neighbours(train_df, SPEC_2D, "id")(query_df)
    assert_same_rows(actual_df.select("neighbours.distance", "prediction"), [([5], 1)])
    actual_df = fit_nearest_neighbours(train_df.limit(0), SPEC_2D, "id")(query_df)
    assert_same_rows(actual_df.select("neighbours", "prediction"), [(None, None)])


def test_classifiers_handle_class_without_training_rows(spark):
    train_df = examples(spark, [[0, 1], [1, 0], [2, 2]], [0, 0, 0])
    outlier_df = examples(spark, [[3e38, -3e38]], [1])
    cases = {
        fit_decision_tree: ([1, 0], 0),
        gaussian.fit_naive_bayes: ([1, 0], 0),
        gaussian.fit_linear_discriminant: (None, None),
        gaussian.fit_quadratic_discriminant: (None, None),
    }
    for fit, expected in cases.items():
        assert_same_rows(
            fit(train_df, SPEC_2D)(outlier_df).select("probabilities", "prediction"),
            [expected],
        )


@pytest.mark.parametrize("second", [lambda first: 0.1, lambda first: 3 * first + 1])
def test_discriminants_return_nulls_for_singular_covariance(spark, second):
    train_df = examples(
        spark, [[first, second(first)] for first in range(40)], [0] * 20 + [1] * 20
    )
    for fit in (gaussian.fit_linear_discriminant, gaussian.fit_quadratic_discriminant):
        assert (
            fit(train_df, SPEC_2D)(train_df).filter("prediction IS NOT NULL").isEmpty()
        )
    assert (
        gaussian.fit_naive_bayes(train_df, SPEC_2D)(train_df)
        .filter("prediction = label")
        .count()
        == 40
    )


def test_boosting_stops_at_a_perfect_stump_and_combines_weak_learners(spark):
    x = [[i, 0] for i in range(9)]
    step_df = examples(spark, x, [0] * 4 + [1] * 5)
    actual_df = fit_adaboost(step_df, SPEC_2D, ["id"])(step_df)
    assert_same_rows(actual_df.select("label", "margin").distinct(), [(0, -1), (1, 1)])
    interval_df = examples(spark, x, [0, 0, 0, 1, 1, 1, 0, 0, 0])
    assert (
        fit_adaboost(interval_df, SPEC_2D, ["id"], stumps=3)(interval_df)
        .filter("prediction <> label")
        .isEmpty()
    )


def test_linear_svm_objective_is_close_to_mllib(spark):
    rng, c = np.random.default_rng(0), 0.5
    y = rng.integers(0, 2, 400)
    x = round_to_float32(rng.normal(5, 1, (400, 2)) + 1.5 * y[:, None])
    train_df = examples(spark, x, y).coalesce(1)

    def objective(bias_and_weights):
        hinge = np.maximum(1 - (2 * y - 1) * (add_bias_column(x) @ bias_and_weights), 0)
        return (bias_and_weights[1:] ** 2).sum() / 2 + c * hinge.sum()

    margins_df = (
        fit_linear_svm(train_df, SPEC_2D, c)(train_df).orderBy("id").select("margins")
    )
    fitted_params = np.linalg.lstsq(
        add_bias_column(x), np.ravel(collect_rows(margins_df))
    )[0]
    mllib_model = LinearSVC(regParam=1 / (c * 400), standardization=False).fit(
        as_mllib_input(train_df, 2)
    )
    assert objective(fitted_params) <= 1.01 * objective(
        np.array([mllib_model.intercept, *mllib_model.coefficients])
    )


def test_solvers_log_non_convergence_at_iteration_limit(spark, caplog):
    x = np.random.default_rng(0).normal(size=(200, 2))
    train_df = examples(spark, x, (x[:, 0] > 0).astype(int))
    fit_linear_svm(train_df, SPEC_2D, max_passes=2)
    fit_perceptron(
        train_df, SPEC_2D, ["id"], "lbfgs", schedule=Schedule(steps=1, batch_size=None)
    )
    assert sum("has not converged" in message for message in caplog.messages) == 2
