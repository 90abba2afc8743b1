"""Test the linear model training queries against single-node NumPy reference implementations."""

import numpy as np
import pytest

from emberfit.plans import linear
from tests.support import formulas
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formulas import descend, add_bias_column


def cells(weights):
    return [
        (row - 1, class_no, weight)
        for (row, class_no), weight in np.ndenumerate(weights)
    ]


def test_adaptive_optimizers(spark, tables):
    _, x, y = tables.arrays("flower", "train")
    optimizers = ("adagrad", "rmsprop", "adadelta", "adam", "ftrl")
    expected = [
        (name, *cell)
        for name in optimizers
        for cell in cells(descend(x, y, 3, name, 10))
    ]
    assert_same_rows(
        linear.compare_adaptive_optimizers(spark, tables.folder), expected, 1e-11
    )


def test_momentum_and_rate_decay(spark, tables):
    (_, x, y), expected = tables.arrays("flower", "train"), []
    for optimizer in ("sgd", "momentum", "sgd_decay"):
        weights = descend(x, y, 3, optimizer, 20)
        loss = formulas.mean_loss(add_bias_column(x) @ weights, y)
        expected += [(optimizer, *cell, loss) for cell in cells(weights)]
    assert_same_rows(
        linear.compare_momentum_and_rate_decay(spark, tables.folder), expected, 1e-11
    )


def test_resumed_run_matches_uninterrupted_run(spark, sample):
    _, x, y = sample.arrays("biopsy", "train")
    expected = [(*cell, 10) for cell in cells(descend(x, y, 2, "adagrad", 20))]
    assert_same_rows(
        linear.resume_training_from_checkpoint(spark, sample.folder), expected, 1e-11
    )


def test_history_metrics_are_recomputed_on_full_splits(spark, sample):
    _, x, y = sample.arrays("biopsy", "train")
    (_, x_val, y_val), expected = sample.arrays("biopsy", "validation"), []
    for step in (10, 20, 30):
        weights = descend(x, y, 2, "adagrad", step)
        row = [step, formulas.mean_loss(add_bias_column(x) @ weights, y)]
        for logits, labels in (
            (add_bias_column(x) @ weights, y),
            (add_bias_column(x_val) @ weights, y_val),
        ):
            accuracy = (logits.argmax(axis=1) == labels).mean()
            row += [accuracy, formulas.bucketed_auc(logits, labels)]
        expected.append(row)
    assert_same_rows(linear.training_history(spark, sample.folder), expected)


def test_logistic_regression_converges_to_minimum_loss(spark, sample):
    _, x, y = sample.arrays("biopsy", "train")
    x, weights = add_bias_column(x), np.zeros(10)
    for _ in range(20):
        p = formulas.sigmoid(x @ weights)
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (p - y))
    min_loss = formulas.mean_loss(np.column_stack([0 * y, x @ weights]), y)

    result = np.array(
        sorted(collect_rows(linear.train_dense_logistic(spark, sample.folder)))
    )
    actual_loss = formulas.mean_loss(x @ result[:, 2].reshape(10, 2), y)
    assert result[:, 3] == pytest.approx(actual_loss, rel=1e-9)
    assert actual_loss == pytest.approx(min_loss, rel=1e-5)


def test_linear_regression_matches_least_squares(spark, tables):
    _, x, y = tables.arrays("housing", "train")
    ids, x_val, y_val = tables.arrays("housing", "validation")
    weights, [squared_error], *_ = np.linalg.lstsq(add_bias_column(x), y)
    expected = zip(
        ids,
        y_val,
        add_bias_column(x_val) @ weights,
        [squared_error / len(y)] * len(ids),
    )
    assert_same_rows(linear.train_linear_regression(spark, tables.folder), expected)
