"""Streaming jobs that maintain metrics tables from the outputs and logs of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberfit import storage
from emberfit.operators.history import LOGGING_ORDER, latest_metrics
from emberfit.operators.roc import histogram_counts, pooled_auc, threshold_histograms
from emberfit.sources.events import read_scalars
from emberfit.sources.quarantine import is_ok
from emberfit.streaming.keyed_table import KeyedTable
from emberfit.streaming.queries import start_query

OUTPUT_SCHEMA = "run_id bigint, split string, label double, logits array<float>"

_RUN_KEY_COLUMNS = ["run_id", "split"]
_SCALAR_KEY_COLUMNS = ["run_name", "step", "tag"]
_CURVE_SCHEMA = (
    "run_name string, step bigint, tag string, wall_time double, metric_value float"
)
_AUC_SCHEMA = "run_id bigint, split string, row_count bigint, auc double"
_LATEST_METRICS_SCHEMA = (
    "run_name string, tag string, step bigint, wall_time double, metric_value float, "
    "scalar_count bigint"
)


class AucMonitor:
    """Maintains the thresholded AUC per run and split in ``table``.

    The state for each run and split is a single histogram, regardless of row count. A micro-batch
    recomputes the AUC only for the runs it contains, without reading the others.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        self.table = KeyedTable(
            spark, f"{self._folder}/auc", _AUC_SCHEMA, _RUN_KEY_COLUMNS
        )

    def start(
        self, outputs_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream with the columns of ``OUTPUT_SCHEMA``."""
        writer = threshold_histograms(
            outputs_df, _RUN_KEY_COLUMNS
        ).writeStream.outputMode("update")
        return start_query(
            self._spark, writer.foreachBatch(self._renew), self._folder, interval
        )

    def _renew(self, histograms_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            pooled_auc(
                histogram_counts(histograms_df, _RUN_KEY_COLUMNS), _RUN_KEY_COLUMNS
            ),
            batch_id,
        )


class LearningCurves:
    """Maintains all logged metric values in ``table``, keyed by run, step and tag.

    If a restarted run logs a step again, the most recently logged value is kept, regardless of
    arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        self.table = KeyedTable(
            spark, f"{self._folder}/curves", _CURVE_SCHEMA, _SCALAR_KEY_COLUMNS
        )

    def start(
        self, event_files_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of ``file_path``, ``run_name`` and ``file_bytes``."""
        latest_value = F.max(F.struct(*LOGGING_ORDER, "metric_value")).alias("last")
        points_df = (
            read_scalars(event_files_df)
            .filter(is_ok())
            .groupBy(_SCALAR_KEY_COLUMNS)
            .agg(latest_value)
        )
        writer = points_df.select(
            *_SCALAR_KEY_COLUMNS, "last.wall_time", "last.metric_value"
        ).writeStream
        writer = writer.outputMode("update").foreachBatch(self.table.upsert)
        return start_query(self._spark, writer, self._folder, interval)


class LatestMetrics:
    """Maintains the latest value per run and metric in ``table``, even with out-of-order files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        self.table = KeyedTable(
            spark, f"{self._folder}/latest", _LATEST_METRICS_SCHEMA, ["run_name", "tag"]
        )

    def start(
        self, event_files_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of ``file_path``, ``run_name`` and ``file_bytes``."""
        updates_df = latest_metrics(read_scalars(event_files_df))
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )
        return start_query(self._spark, writer, self._folder, interval)
