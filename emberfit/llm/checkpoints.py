"""Checkpointing for jobs with corpus-sized shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberfit.runtime import truncate_lineage

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint with :func:`emberfit.runtime.truncate_lineage` and delete upstream shuffle files.

    These files are no longer needed after the checkpoint, but would otherwise accumulate on the
    executors' disks with every step until the application happens to run garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, True)
    try:
        # A query plan captures the setting when it is created, so build a new plan.
        return truncate_lineage(df.select("*"))
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)
