"""Distributed listing and publishing of directories with any number of files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.batches import Batches, map_batches
from emberfit.runtime import truncate_lineage, parallelism, force_evaluation, union_all

# Name prefixes that jobs use for internal files and that Spark's readers ignore.
HIDDEN_PREFIXES = ("_", ".")

_LISTING_SCHEMA = pa.schema({"location": pa.string(), "file_size": pa.int64()})


def list_files_recursive(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = (),
    into_hidden: bool = False,
) -> DataFrame:
    """List the ``location`` and ``file_size`` of all files under ``folder``, breadth-first.

    Names at depth ``i`` must match ``patterns[i]``, if given. Hidden directories are traversed only
    if ``into_hidden`` is set or the pattern explicitly starts with a hidden prefix.
    """

    def list_level(depth: int, batches: Batches) -> Batches:
        pattern = patterns[depth] if depth < len(patterns) else "*"
        include_files = depth + 1 >= len(patterns)
        excluded_prefixes = (
            ()
            if into_hidden or pattern.startswith(HIDDEN_PREFIXES)
            else HIDDEN_PREFIXES
        )
        for parent in (
            parent for batch in batches for parent in batch["location"].to_pylist()
        ):
            entries = [
                {"location": f"{parent}/{name}", "file_size": size}
                for name, size in storage.list_entries(parent)
                if fnmatchcase(name, pattern)
                and (
                    not name.startswith(excluded_prefixes)
                    if size is None
                    else include_files
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    parents_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(folder).alias("location")
    )
    is_file = F.col("file_size").isNotNull()
    level_dfs = []
    while True:
        entries_df = truncate_lineage(
            map_batches(
                parents_df, partial(list_level, len(level_dfs)), _LISTING_SCHEMA
            )
        )
        level_dfs.append(entries_df.filter(is_file))
        if not (folder_count := entries_df.filter(~is_file).count()):
            return union_all(level_dfs)
        parents_df = entries_df.filter(~is_file).repartition(
            min(folder_count, parallelism(spark))
        )


def publish_folder_distributed(
    spark: SparkSession, folder: str, *, over_unfinished: bool = False
) -> AbstractContextManager[str]:
    """Publish an output with many files using :func:`emberfit.storage.publish_folder`.

    Object stores implement moves as copies, so those moves are distributed across the executors.
    """
    folder = storage.resolve_uri(spark, folder)
    move = partial(_move_contents, spark)
    return storage.publish_folder(folder, over_unfinished=over_unfinished, move=move)


def _move_contents(spark: SparkSession, source: str, target: str) -> None:
    def move_files(batches: Batches) -> Batches:
        for batch in batches:
            for location, size in zip(*batch.to_pydict().values()):
                storage.move_file(
                    location, target + location.removeprefix(source), size
                )
            yield batch

    files_df = list_files_recursive(spark, source, into_hidden=True)
    files_df = files_df.filter(
        F.col("location") != f"{source}/{storage.SUCCESS_MARKER}"
    )
    force_evaluation(
        map_batches(
            files_df.repartition(parallelism(spark), "location"),
            move_files,
            _LISTING_SCHEMA,
        )
    )
