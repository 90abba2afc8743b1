"""Online learning from labelled rows that are posted to the service."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberfit import storage
from emberfit.models.model import CHECKPOINT, Model
from emberfit.models.store import ModelStore
from emberfit.runtime import cached
from emberfit.sources import requests as bodies
from emberfit.sources.quarantine import is_ok
from emberfit.streaming.keyed_table import KeyedTable
from emberfit.streaming.queries import start_query
from emberfit.training.progress import TrainingProgress
from emberfit.training.recipe import Recipe
from emberfit.training.trainer import Trainer


class OnlineLearner:
    """Runs one training step of a recipe per micro-batch, without revisiting earlier rows.

    Every row is weighted equally, regardless of micro-batch size. Features are scaled only by a
    declared range, since the first micro-batch may be too small to estimate statistics from.

    The state after each micro-batch is checkpointed, versioned by the number of micro-batches
    processed, so replays are detected and skipped. Invalid requests go to the ``rejected`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, recipe: Recipe) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        online_schedule = replace(
            recipe.schedule, validate_every=None, checkpoint_seconds=None
        )
        self._recipe = replace(recipe, schedule=online_schedule, standardize=False)
        self.store = ModelStore(spark, f"{self._folder}/models")
        schema = "request_id bigint, status string, body string"
        self.rejected = KeyedTable(
            spark, f"{self._folder}/rejected", schema, ["request_id"]
        )

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that trains on deduplicated training requests."""
        deduplicated_df = bodies.deduplicate_requests(
            requests_df, bodies.TRAINING_ROUTE
        )
        validated_df = bodies.explode_examples(
            bodies.parse_labelled(deduplicated_df, self._recipe.spec)
        )
        projected_df = validated_df.select(
            "request_id", "pos", "features", "label", "status", "body"
        )
        writer = projected_df.writeStream.foreachBatch(self.learn)
        return start_query(self._spark, writer, self._folder, interval)

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on one micro-batch of validated examples, unless it was already processed."""
        with cached(batch_df):
            valid_df = batch_df.filter(is_ok())
            rejected_df = batch_df.filter(~is_ok())
            self.rejected.upsert(
                rejected_df.select("request_id", "status", "body"), batch_id
            )
            completed_batches = max(
                self.store.versions(self._recipe.name, CHECKPOINT), default=0
            )
            if completed_batches > batch_id or valid_df.isEmpty():
                return
            key_cols = ["request_id", "pos"]
            with Trainer(
                self._recipe, valid_df, key=key_cols, store=self.store, resume=True
            ) as trainer:
                trainer.advance()
                trainer.checkpoint(batch_id + 1)

    def model(self) -> Model:
        """Return the latest checkpoint, or an untrained model if no row has been accepted yet."""
        if not self.store.versions(self._recipe.name, CHECKPOINT):
            return TrainingProgress.at_start(self._recipe).to_checkpoint(self._recipe)
        return self.store.load(self._recipe.name, CHECKPOINT)
