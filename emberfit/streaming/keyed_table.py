"""An upsert sink on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.runtime import force_evaluation

SNAPSHOT_INTERVAL = 16


class KeyedTable:
    """A merge-on-read table with one current row per key, written through ``foreachBatch``.

    Each micro-batch writes only its changed rows, partitioned by batch id. Only one committed
    attempt per id is read, so replays are idempotent. Every ``SNAPSHOT_INTERVAL`` batches a full
    snapshot is written instead, which bounds the number of deltas a reader has to merge.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._key = key
        self._folder = storage.resolve_uri(spark, folder)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df``, which must have one row per key."""
        if self._finished_attempt(batch_id):
            # Spark commits a micro-batch's state only if the batch is evaluated.
            force_evaluation(updates_df)
            return
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            batch_df = updates_df.withColumn("batch", F.lit(batch_id))
            updates_df = self._current(
                batch_df.unionByName(self._stored(self._live_folders()))
            )
        updates_df.write.parquet(
            f"{self._folder}/batch={batch_id}/attempt={storage.generate_unique_name()}"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join with ``keys_df``."""
        folders = self._live_folders()
        df = self._stored(folders)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return self._current(df) if len(folders) > 1 else df.drop("batch")

    def _finished_attempt(self, batch_id: int) -> str | None:
        folder = f"{self._folder}/batch={batch_id}"
        attempts = (f"{folder}/{name}" for name in storage.list_folder(folder))
        return next(filter(storage.is_finished, attempts), None)

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest snapshot and all subsequent deltas."""
        names = [
            name
            for name in storage.list_folder(self._folder)
            if name.startswith("batch=")
        ]
        folders = []
        for batch_id in sorted(
            (int(name.removeprefix("batch=")) for name in names), reverse=True
        ):
            if attempt := self._finished_attempt(batch_id):
                folders.append(attempt)
                if batch_id % SNAPSHOT_INTERVAL == 0:
                    break
        return folders

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        if not folders:
            return self._spark.createDataFrame([], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*folders).drop("attempt")

    def _current(self, df: DataFrame) -> DataFrame:
        row = F.struct(*df.drop("batch").columns)
        return (
            df.groupBy(*self._key)
            .agg(F.max_by(row, "batch").alias("row"))
            .select("row.*")
        )
