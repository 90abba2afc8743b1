"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages but the last return the retained documents with their columns unchanged, including any
extra columns, regardless of their names.

Every stage drops rows with a null id, treats null text as empty, and returns no rows for empty
input. The classifier scores duplicate rows identically, and the next three stages count them once.
Empty texts are exact duplicates of each other, are never near-duplicates, and are excluded from the
mix. A null source is mixed like any other source.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.llm.corpus import select_texts
from emberfit.llm.exact_copies import drop_exact_duplicates
from emberfit.llm.jaccard import drop_near_duplicates
from emberfit.llm.quality import filter_by_quality
from emberfit.llm.queries import (
    DECISION_THRESHOLD,
    encode_and_verify,
    mix_with_cyclic_weights,
    quality_model,
)
from emberfit.llm.sketches import Similarity
from emberfit.llm.tables import (
    limit_arrow_batch_size,
    repartition_documents,
    read_table,
)
from emberfit.runtime import build_session, scratch_folder, task_count
from emberfit.sources.folders import publish_folder_distributed


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(
        repartition_documents(docs), quality_model(spark, sf_dir), DECISION_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(repartition_documents(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(
        repartition_documents(docs), Similarity(width=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat whole documents, up to three times, to match each source's target weight."""
    return mix_with_cyclic_weights(repartition_documents(docs)).whole_documents(docs)


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row. Copies of a document are numbered so each gets its own segmentation."""
    limit_arrow_batch_size(spark)
    copy_no = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    texts = select_texts(docs).repartition(task_count(spark), "doc_id")
    return encode_and_verify(texts.withColumn("copy_no", copy_no), vary_by=["copy_no"])


STAGES = [
    ("quality", filter_quality),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("mix", mix_to_weights),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Convert documents to token ids, writing each stage's output as Parquet under its name.

    Outputs go to ``folder``, which defaults to a new shared scratch directory. Each is published
    atomically, and rerunning the job on the same ``folder`` skips completed stages.
    """
    folder = storage.resolve_uri(spark, folder or scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not storage.is_finished(output_path):
            with publish_folder_distributed(spark, output_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
