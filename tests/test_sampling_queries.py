"""Test seeded sampling queries against properties that must hold for any seed."""

import numpy as np

from emberfit.plans import conversion, preparation
from tests.support.compare import assert_same_rows


def get_training_ids(tables, table_name, dataset):
    rows = [row for row in tables.rows(table_name) if row["dataset"] == dataset]
    return sorted(row["example_id"] for row in rows if row["split"] == "train")


def test_exact_split_preserves_and_shuffles_all_rows(spark, tables):
    examples = tables.labelled("flower", "train") + tables.labelled(
        "flower", "validation"
    )
    split_df = conversion.split_to_train_test_csv(spark, tables.folder)
    expected = [
        (row["example_id"], int(row["label"]), row["features"]) for row in examples
    ]
    assert_same_rows(split_df.drop("shuffled_pos", "side"), expected, 0)
    rows = split_df.toPandas().sort_values("shuffled_pos")
    assert list(rows["shuffled_pos"]) == list(range(len(examples)))
    assert (
        (rows["side"] == "train") == (rows["shuffled_pos"] < 9 * len(examples) // 10)
    ).all()
    for series in (rows["example_id"].rank(), rows["label"]):
        assert abs(rows["shuffled_pos"].corr(series)) < 0.15


def test_hash_split_preserves_train_ratio_in_every_slice(spark, tables):
    split_by_id = dict(
        preparation.split_by_key(spark, tables.folder).drop("dataset").collect()
    )
    rows = sorted(tables.rows("sparse_examples"), key=lambda row: row["example_id"])
    slices = {}
    for index, row in enumerate(rows):
        for name in (
            "all",
            row["dataset"],
            row["label"],
            f"half {2 * index // len(rows)}",
        ):
            slices.setdefault(name, []).append(
                split_by_id[row["example_id"]] == "train"
            )
    assert len(split_by_id) == len(rows)
    for in_train in slices.values():
        assert (
            abs(sum(in_train) - 0.9 * len(in_train)) <= 1.5 * len(in_train) ** 0.5 + 1
        )


def test_ordered_batches_are_sorted_by_id_with_shuffled_visit_order(spark, tables):
    ids = get_training_ids(tables, "sparse_examples", "census")
    batches_df = preparation.ordered_epoch_batches(spark, tables.folder)
    expected = [
        (index // len(ids), id_, *divmod(index, 64))
        for index, id_ in enumerate(ids * 10)
    ]
    assert_same_rows(batches_df.drop("visit_no"), expected)
    batch_numbers, visit_numbers = np.array(
        batches_df.select("batch_no", "visit_no").distinct().collect()
    ).T
    assert (
        sorted(batch_numbers)
        == sorted(visit_numbers)
        == list(range(expected[-1][2] + 1))
    )
    assert (batch_numbers != visit_numbers).mean() > 0.9


def test_shuffled_batches_are_full_and_reshuffled_each_epoch(spark, tables):
    ids = get_training_ids(tables, "dense_examples", "biopsy")
    rows = preparation.shuffled_epoch_batches(spark, tables.folder).toPandas()
    rows["place"] = 1024 * rows["batch_no"] + rows["slot"]
    assert sorted(rows["place"]) == list(range(10 * len(ids) // 1024 * 1024))
    assert (rows["epoch"] == rows["place"] // len(ids)).all()
    positions = rows.pivot(index="example_id", columns="epoch", values="place").dropna(
        axis=1
    )
    assert list(positions.index) == ids and positions.shape[1] >= 9
    correlations = np.corrcoef(np.c_[positions, np.arange(len(ids))].T)
    assert np.abs(correlations - np.eye(len(correlations))).max() < 0.15
