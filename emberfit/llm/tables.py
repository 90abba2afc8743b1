"""Schemas and readers for the corpus tables.

- ``documents``: the texts, each with its language and source.
- ``labels``: binary ``quality`` and ``toxic`` labels for a subset of the documents.
- ``embeddings``: a single- or double-precision ``embedding`` per ``vec_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.batches import ARROW_BATCH_BYTES as ARROW_BATCH_BYTES
from emberfit.batches import ARROW_BATCH_SETTING as ARROW_BATCH_SETTING
from emberfit.batches import limit_arrow_batch_size
from emberfit.runtime import ensure_parallelism

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or directory, casting known columns to their types in ``COLUMNS``."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    column_types = [
        (column, dtype)
        for column, dtype in COLUMNS[name].items()
        if column in table.columns
    ]
    return table.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in column_types}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and apply :func:`repartition_documents`."""
    return repartition_documents(read_table(spark, data_dir, "documents"))


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Partition documents across cores and apply :func:`limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_parallelism(docs)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that selects the rows in ``fold``.

    The fold is the CRC-32 of the ``doc_id`` string modulo ``n_folds``, so other tools can
    reproduce the split.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
