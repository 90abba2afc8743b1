"""A resumable end-to-end pipeline from text files to predictions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from emberfit import storage
from emberfit.jobs import examples
from emberfit.jobs.convert import examples_to_shards
from emberfit.jobs.infer import write_predictions
from emberfit.jobs.train import Workspace, train_and_export
from emberfit.operators.scoring import score
from emberfit.sources import tfrecord
from emberfit.sources.files import list_files, relative_to
from emberfit.sources.folders import publish_folder_distributed
from emberfit.sources.quarantine import is_ok
from emberfit.training.recipe import Recipe


def lines_to_predictions(
    recipe: Recipe,
    layout: examples.Layout,
    train_lines: DataFrame,
    validation_lines: DataFrame,
    workspace: Workspace,
    version: int = 1,
) -> DataFrame:
    """Convert both splits to TFRecord, train from those files, export, reload and score.

    Each stage publishes its output in the workspace, under ``records``, ``models`` or
    ``predictions``, and is skipped if that output already exists. Training resumes from the latest
    checkpoint. Returns the scored validation lines.
    """
    spark = train_lines.sparkSession
    store = workspace.store
    stored_spec = replace(
        recipe.spec, label_type="int64" if recipe.spec.classes else "float"
    )

    def convert_and_load(lines: DataFrame, split: str) -> DataFrame:
        folder = f"{workspace.folder}/records/{split}"
        if storage.is_finished(folder):
            files = list_files(spark, folder, tfrecord.SUFFIX, missing_ok=True)
        else:
            files = examples_to_shards(
                examples.from_lines(lines, layout, recipe.spec), folder
            )
        # Relative paths match in both branches, which keeps sharding stable across restarts.
        return examples.from_records(relative_to(files, folder), stored_spec)

    if version not in store.versions(recipe.name):
        train = convert_and_load(train_lines, "train")
        validation = convert_and_load(validation_lines, "validation")
        key = examples.RECORD_KEY
        train_and_export(
            recipe, train, validation, key, workspace, version=version, resume=True
        )

    model = store.load(recipe.name, version=version)
    validation_examples = examples.from_lines(validation_lines, layout, recipe.spec)
    scored = score(
        validation_examples.filter(is_ok()).drop("status", "line_text"), model
    )
    predictions_dir = f"{workspace.folder}/predictions/{version}"
    if not storage.is_finished(predictions_dir):
        with publish_folder_distributed(spark, predictions_dir) as staging_dir:
            write_predictions(scored, model, examples.LINE_KEY, staging_dir)
    return scored
