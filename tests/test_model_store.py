"""Test model persistence, lookup and serving."""

import numpy as np
import pytest

from emberfit import storage
from emberfit.models.catalog import load_model
from emberfit.models.model import Model, ModelNotFound
from emberfit.models.store import ModelStore
from emberfit.operators.scoring import score_by_model, score_with_all_models
from emberfit.sources.folders import publish_folder_distributed
from tests.support.compare import assert_same_rows


def model(name, bias, version=0):
    return Model(
        name, "lr", {"wide/w": np.eye(2), "wide/b": np.array([0.0, bias])}, version
    )


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def store(spark, tmp_path):
    store = ModelStore(spark, tmp_path)
    for version in (2, 10):
        store.export(model("a", version), version)
    return store


def test_latest_is_the_numerically_highest_complete_version(store, tmp_path):
    (tmp_path / "exports/a/11").mkdir()
    (tmp_path / "exports/a/11/leftover").touch()
    assert store.load("a").version == load_model(store.saves(), "a").version == 10
    assert store.load("a", version=2).tensors["wide/b"].tolist() == [0, 2]
    for name, version in (("a", 11), ("b", None)):
        with pytest.raises(ModelNotFound):
            store.load(name, version=version)
        with pytest.raises(ModelNotFound):
            load_model(store.saves(), name, version=version)
    for existing_version in (2, 11):
        with pytest.raises(FileExistsError):
            store.export(model("a", 0), existing_version)


def test_uncommitted_and_truncated_models_are_listed_but_not_served(store, tmp_path):
    (tmp_path / "exports/a/10/_SUCCESS").unlink()
    (tmp_path / "checkpoints/a/3").mkdir(parents=True)
    # Simulate an interrupted write with a synthetic truncated Parquet file.
    (tmp_path / "checkpoints/a/3/model.parquet").write_bytes(b"PAR1")
    versions_df = store.saves().select("stage", "model_version", "complete")
    assert_same_rows(
        versions_df,
        [("export", 2, True), ("export", 10, False), ("checkpoint", 3, False)],
    )
    assert store.load("a").version == load_model(store.saves(), "a").version == 2
    assert store.next_version("a") == 11


def test_executors_move_files_when_folder_rename_is_unsupported(
    spark, tmp_path, monkeypatch
):
    # Both patches apply only to the driver process, not to the executors.
    monkeypatch.setattr(storage, "_CAN_RENAME_FOLDERS", ())
    monkeypatch.setattr(storage, "move_file", None)
    with publish_folder_distributed(spark, tmp_path / "result") as staging_dir:
        spark.range(30, numPartitions=30).write.parquet(staging_dir)
        spark.range(2).write.parquet(f"{staging_dir}/_rejected")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 30
    assert [path.name for path in tmp_path.iterdir()] == ["result"]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 2


def test_interrupted_publish_leaves_no_files(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt):
        with storage.publish_folder(
            storage.resolve_uri(spark, tmp_path / "result")
        ) as staging_dir:
            spark.range(3).write.parquet(staging_dir)
            raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_orphaned_staging_file_does_not_reserve_a_version(spark, store, tmp_path):
    (tmp_path / "copy/exports/a/2").mkdir(parents=True)
    (tmp_path / "copy/exports/a/2/.draft-lost").touch()
    target_store = ModelStore(spark, tmp_path / "copy")
    target_store.add(store.saves())
    assert target_store.versions("a") == [2, 10]


def test_path_traversal_in_model_name_is_rejected(store):
    with pytest.raises(ValueError):
        store.export(model("../../elsewhere", 0), 1)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_each_row_is_scored_by_its_own_model(spark, store, max_broadcast):
    paths = ["exports/a/2", None, "exports/a/10", "exports/gone/1", "exports/a/2"]
    rows = [(row_id, path, [5.0, float(row_id)]) for row_id, path in enumerate(paths)]
    examples_df = spark.createDataFrame(
        rows, "id int, model_path string, features array<float>"
    )
    scored_df = score_by_model(
        examples_df.coalesce(1), store.saves(), ["id"], max_broadcast
    )
    expected = [
        (0, [5, 2], 0),
        (1, None, None),
        (2, [5, 12], 1),
        (3, None, None),
        (4, [5, 6], 1),
    ]
    assert_same_rows(scored_df.select("id", "logits", "prediction"), expected)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_each_row_is_scored_by_every_model(spark, store, max_broadcast):
    examples_df = spark.createDataFrame(
        [(1, [5.0, 1.0])], "id int, features array<float>"
    )
    scored_df = score_with_all_models(examples_df, store.saves(), max_broadcast).select(
        "model_path", "logits"
    )
    assert_same_rows(scored_df, [("exports/a/2", [5, 3]), ("exports/a/10", [5, 11])])
