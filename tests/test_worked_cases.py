"""Query and operator tests on small synthetic inputs with hand-computed expected results."""

from math import inf, log, nan

import pytest

from emberfit.operators.history import evaluation_scalars
from emberfit.operators.images import resize
from emberfit.plans import evaluation, linear, preparation
from emberfit.plans.tables import SCHEMAS
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def on_rows(spark, tmp_path):
    def run_query(query, table_name, rows):
        spark.createDataFrame(rows, SCHEMAS[table_name]).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
        return query(spark, str(tmp_path))

    return run_query


def test_soft_cross_entropy(on_rows):
    cases = [
        ([0.0, 0.0], [0.25, 0.75]),
        ([0.0, log(3)], [0.5, 0.5]),
        ([0.0, 0.0], [1.0]),
    ]
    rows = [
        (i, 1, None, 10, "train", None, None, *case) for i, case in enumerate(cases)
    ]
    expected_loss = (log(2) + 0.5 * log(4) + 0.5 * log(4 / 3)) / 2
    result = on_rows(evaluation.soft_cross_entropy, "eval_outputs", rows)
    assert_same_rows(result, [(1, 10, "train", 2, expected_loss)], 1e-7)


def test_one_hot_labels(on_rows):
    cases = [
        ("biopsy", 1.0),
        ("flower", 1.0),
        ("biopsy", 2.0),
        ("flower", 0.5),
        ("housing", 0.0),
    ]
    rows = [
        (i, dataset, "train", None, label) for i, (dataset, label) in enumerate(cases)
    ]
    result = on_rows(preparation.one_hot_labels, "dense_examples", rows)
    assert_same_rows(result, enumerate([[0, 1], [0, 1, 0], None, None]))


def test_assemble_feature_vectors(on_rows):
    rows = [(1, 2, 17.0, 99.5, 0.25, 0.5), (1, 2, None, None, nan, inf)]
    result = on_rows(preparation.assemble_feature_vectors, "lineitem", rows)
    assert_same_rows(
        result, [(1, 2, [17, 0.25, 0.5], 99.5), (1, 2, [0, nan, inf], None)]
    )


def test_conform_sparse_examples(on_rows):
    cases = [
        ("census", [123, 0, 0], [1.0, 0.0, 2.0], 1, ("ok", 1, 3)),
        ("census", None, [], None, ("ok", 0, 0)),
        ("advert", [124], [1.0], 0, ("ok", 0, 1)),
        ("census", [124], [nan], 0, ("bad_id", None, None)),
        ("census", [124], [], 0, ("unequal_lengths", None, None)),
        ("census", [1], [inf], 2, ("bad_value", None, None)),
        ("census", [1], [1.0], -1, ("bad_label", None, None)),
        ("Census", [1], [], 1, ("unknown_dataset", None, None)),
    ]
    rows = [(i, case[0], "train", *case[1:4]) for i, case in enumerate(cases)]
    result = on_rows(preparation.conform_sparse_examples, "sparse_examples", rows)
    assert_same_rows(result, [(i, case[0], *case[4]) for i, case in enumerate(cases)])


def test_score_fitted_lines(on_rows):
    # With x scaled to 1 and y = 1, each step multiplies the residual (w + b - 1) by 0.6.
    rows = [
        (1, "housing", "train", [2.0] * 13, 1.0),
        (2, "housing", "validation", [6.0] * 13, 7.0),
    ]
    w = b = (1 + 0.6**10) / 2
    result = on_rows(linear.score_fitted_lines, "dense_examples", rows)
    assert_same_rows(result, [(2, pos, 7, 3 * w + b) for pos in range(13)])


def test_evaluation_scalars_uses_single_scan(spark):
    cases = [(1.0, 1.0, [0.0, log(3)]), (2.0, 0.0, [0.0, log(3)]), (3.0, None, None)]
    columns = "run_name", "step", "split", "wall_time", "label", "logits"
    outputs_df = spark.createDataFrame(
        [("a", 5, "train", *case) for case in cases], columns
    )
    scalars_df = evaluation_scalars(outputs_df).select(
        "wall_time", "tag", "metric_value"
    )
    assert get_physical_plan(scalars_df).count("Scan") == 1
    expected_loss = (log(4 / 3) + log(4)) / 2
    expected = {"loss": expected_loss, "train_accuracy": 0.5, "train_auc": 0.5}
    assert_same_rows(scalars_df, [(3, *scalar) for scalar in expected.items()])


def test_resize_with_blend_uses_all_pixels(spark):
    rows = [(3, 2, [1, 3, 0, 0, 4, 8]), (1, 1, [5])]
    images_df = spark.createDataFrame(rows, ["height", "width", "pixels"])
    assert_same_rows(
        resize(images_df, 2, 1, blend=True).select("features"), [([2, 3],), ([5, 5],)]
    )
