"""Spark session configuration and shared runtime utilities."""

from __future__ import annotations

import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emberfit import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use concurrent writers for accepted and rejected rows to avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Training checkpoints at every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session tuned for emberfit jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("emberfit")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = Path(tempfile.mkdtemp(prefix="emberfit-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return storage.resolve_uri(spark, folder)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/emberfit/{prefix}-{storage.generate_unique_name()}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory, spilling to disk if needed, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages where row size does not reflect processing cost."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism(spark))


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to one partition per core, unless it already has at least that many.

    A streaming DataFrame has no partition count, so pass a comparable batch scan as ``like``.
    """
    num_cores = parallelism(df.sparkSession)
    reference_df = df if like is None else like
    return (
        df
        if reference_df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Run ``func(item)`` in one thread per item. Spark jobs inherit the caller's job group."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive the workers already have.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        archive_path = f"{scratch_folder(spark, 'library')}.zip"
        with storage.replace_file(archive_path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
