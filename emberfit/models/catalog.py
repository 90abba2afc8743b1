"""Model lookups in the saves table. *Latest* means the complete save with the highest version."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.models.model import EXPORT, WEIGHTS_LOCATION, Model, ModelNotFound
from emberfit.operators.joins import look_up
from emberfit.runtime import truncate_lineage

_MAX_BROADCAST_BYTES = 32 << 20


def filter_complete_saves(saves: DataFrame, stage: str) -> DataFrame:
    """Return the fully written saves for the given stage."""
    return saves.filter(F.col("complete") & (F.col("stage") == stage))


def get_latest_saves(saves: DataFrame, stage: str) -> DataFrame:
    """Return each model's latest save. Only names and versions are aggregated, not weights."""
    complete_df = filter_complete_saves(saves, stage)
    latest_df = complete_df.groupBy("model_name").agg(
        F.max("model_version").alias("model_version")
    )
    return complete_df.join(latest_df, ["model_name", "model_version"], "left_semi")


def has_weight_table(saves: DataFrame) -> Column:
    """Return a predicate for saves that depend on a separate feature weights table."""
    if WEIGHTS_LOCATION not in saves.columns:
        return F.lit(False)
    return F.col(WEIGHTS_LOCATION).isNotNull()


def with_class_names(df: DataFrame, saves: DataFrame) -> DataFrame:
    """Add the ``class_names`` of the latest export of each row's ``model_name``, or null."""
    class_names_df = truncate_lineage(
        get_latest_saves(saves, EXPORT).select("model_name", "class_names")
    )
    max_row_bytes = (
        class_names_df.agg(F.max(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 1
    )
    return look_up(
        df, class_names_df, "model_name", _MAX_BROADCAST_BYTES // max_row_bytes
    )


def load_model(
    saves: DataFrame, name: str, stage: str = EXPORT, version: int | None = None
) -> Model:
    """Load a model version, defaulting to the latest. Incomplete saves are treated as missing."""
    matching_df = filter_complete_saves(saves, stage).filter(
        F.col("model_name") == name
    )
    if version is not None:
        matching_df = matching_df.filter(F.col("model_version") == version)
    save = matching_df.orderBy(F.desc("model_version")).limit(1).toArrow()
    if not save.num_rows:
        raise ModelNotFound(name, stage, version)
    model = Model.from_save(save)
    if WEIGHTS_LOCATION in saves.columns and (
        location := save[WEIGHTS_LOCATION][0].as_py()
    ):
        return replace(model, feature_weights=saves.sparkSession.read.parquet(location))
    return model
