"""Model versions and checkpoints stored as Parquet files in a shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.batches import Batches, map_batches
from emberfit.models.catalog import has_weight_table, load_model
from emberfit.models.model import (
    CHECKPOINT,
    EXPORT,
    SAVES_SCHEMA,
    WEIGHTS_LOCATION,
    Model,
    ModelNotFound,
    save_path,
    without_training_state,
)
from emberfit.runtime import force_evaluation
from emberfit.sources.folders import publish_folder_distributed

_MODEL_FILE = "model.parquet"
_WEIGHTS_FOLDER_KEY = b"feature_weights"
_SAVE_KEY_COLUMNS = ("model_name", "stage", "model_version")
_WRITE_RESULT_SCHEMA = pa.schema({"model_path": pa.string()})
_STORED_SAVES_SCHEMA = SAVES_SCHEMA.append(pa.field(WEIGHTS_LOCATION, pa.string()))


class ModelStore:
    """A folder of saved models at ``exports/<name>/<version>`` or ``checkpoints/<name>/<step>``.

    Each save is staged and then published, so an interrupted job never leaves a partial save
    that appears complete. Nothing in a store is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.root = storage.resolve_uri(spark, root)

    def versions(self, name: str, stage: str = EXPORT) -> list[int]:
        """Return the complete versions of a model in ascending order."""
        folder = storage.safe_join(self.root, f"{stage}s/{name}")
        candidates = filter(str.isdecimal, storage.list_folder(folder))
        complete = [
            version
            for version in candidates
            if storage.is_finished(f"{folder}/{version}")
        ]
        return sorted(map(int, complete))

    def load(self, name: str, stage: str = EXPORT, version: int | None = None) -> Model:
        """Load a complete version of a model, defaulting to the highest."""
        matches = [
            number for number in self.versions(name, stage) if version in (None, number)
        ]
        if not matches:
            raise ModelNotFound(name, stage, version)
        save = _read_save(self._folder(name, stage, matches[-1]))
        model = Model.from_save(save)
        weights_path = save[WEIGHTS_LOCATION][0].as_py()
        return replace(
            model,
            feature_weights=weights_path and self._spark.read.parquet(weights_path),
        )

    def next_version(self, name: str) -> int:
        """Return the highest export version plus one, counting incomplete exports."""
        existing = storage.list_folder(
            storage.safe_join(self.root, f"{EXPORT}s/{name}")
        )
        return max(map(int, filter(str.isdecimal, existing)), default=0) + 1

    def require_free(self, name: str, version: int) -> None:
        """Raise ``FileExistsError`` if this export version exists, even if it is incomplete."""
        if storage.list_folder(self._folder(name, EXPORT, version)):
            raise FileExistsError(f"model {name!r} already has a version {version}")

    def export(self, model: Model, version: int) -> None:
        """Publish a model under an unused version."""
        self.require_free(model.name, version)
        self._save(replace(model, version=version), EXPORT)

    def checkpoint(self, model: Model) -> None:
        """Save a training checkpoint under its step, completing any earlier partial write."""
        self._save(model, CHECKPOINT)

    def saves(self) -> DataFrame:
        """Return all saves as a DataFrame, with the ``weights_location`` of each weight table.

        A save with no completion marker is listed as incomplete, and its files are never opened.
        """
        root = self.root
        models = [
            (name, stage)
            for stage in (EXPORT, CHECKPOINT)
            for name in _list_subfolders(f"{root}/{stage}s")
        ]

        def read(batches: Batches) -> Batches:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for save in _iter_saves(root, *models[index]):
                    yield from save.to_batches()

        return map_batches(self._spark.range(len(models)), read, _STORED_SAVES_SCHEMA)

    def add(self, saves: DataFrame) -> None:
        """Write a DataFrame of saves from the executors, skipping those that already exist.

        Feature weight tables are copied too, so the store never depends on the source location.
        """
        root = self.root
        needs_copy = has_weight_table(saves) & F.col("complete")

        def write(batches: Batches) -> Batches:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    _write_save(
                        root, pa.table(batch.slice(row_index, 1)).cast(SAVES_SCHEMA)
                    )
            yield pa.RecordBatch.from_pylist([], _WRITE_RESULT_SCHEMA)

        force_evaluation(
            map_batches(
                saves.filter(~needs_copy).select(SAVES_SCHEMA.names),
                write,
                _WRITE_RESULT_SCHEMA,
            )
        )
        for name, stage, version in (
            saves.filter(needs_copy).select(*_SAVE_KEY_COLUMNS).collect()
        ):
            if not storage.list_folder(self._folder(name, stage, version)):
                model = load_model(saves, name, stage, version)
                self._save(
                    without_training_state(model) if stage == EXPORT else model, stage
                )

    def _folder(self, name: str, stage: str, version: int) -> str:
        return storage.safe_join(self.root, save_path(name, stage, version))

    def _save(self, model: Model, stage: str) -> None:
        folder = self._folder(model.name, stage, model.version)
        save = model.to_save(stage)
        with publish_folder_distributed(
            self._spark, folder, over_unfinished=stage == CHECKPOINT
        ) as staging_dir:
            if model.feature_weights is not None:
                weights_folder = f"feature_weights-{storage.generate_unique_name()}"
                model.feature_weights.write.parquet(f"{staging_dir}/{weights_folder}")
                save = save.replace_schema_metadata(
                    {_WEIGHTS_FOLDER_KEY: weights_folder}
                )
            _write_model_file(save, staging_dir)


def _list_subfolders(folder: str) -> list[str]:
    names = (name for name, size in storage.list_entries(folder) if size is None)
    return [name for name in names if not name.startswith(storage.STAGING_PREFIX)]


def _iter_saves(root: str, name: str, stage: str) -> Iterator[pa.Table]:
    for subfolder in _list_subfolders(f"{root}/{stage}s/{name}"):
        folder = f"{root}/{stage}s/{name}/{subfolder}"
        if not subfolder.isdecimal():
            yield from _iter_saves(root, f"{name}/{subfolder}", stage)
        elif storage.is_finished(folder):
            yield _read_save(folder)
        elif storage.list_folder(folder):
            save_key = name, stage, int(subfolder)
            row = {"model_path": save_path(*save_key), "complete": False, "tensors": []}
            yield pa.Table.from_pylist(
                [row | dict(zip(_SAVE_KEY_COLUMNS, save_key))], _STORED_SAVES_SCHEMA
            )


def _read_save(folder: str) -> pa.Table:
    with storage.open_file(f"{folder}/{_MODEL_FILE}") as stream:
        save = pq.ParquetFile(stream).read()
    weights_folder = (save.schema.metadata or {}).get(_WEIGHTS_FOLDER_KEY)
    location = pa.array(
        [weights_folder and f"{folder}/{weights_folder.decode()}"], pa.string()
    )
    return save.append_column(WEIGHTS_LOCATION, location).cast(_STORED_SAVES_SCHEMA)


def _write_save(root: str, save: pa.Table) -> None:
    save_key = (save[column][0].as_py() for column in _SAVE_KEY_COLUMNS)
    folder = storage.safe_join(root, save_path(*save_key))
    if storage.list_folder(folder):
        return
    if save["complete"][0].as_py():
        with storage.publish_folder(folder) as staging_dir:
            _write_model_file(save, staging_dir)
    else:
        _write_model_file(save, folder)


def _write_model_file(save: pa.Table, folder: str) -> None:
    with storage.replace_file(f"{folder}/{_MODEL_FILE}") as stream:
        pq.write_table(save, stream, use_dictionary=False)
