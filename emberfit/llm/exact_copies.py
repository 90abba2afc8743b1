"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Duplicate candidates are narrowed down by length and then by prefix hash. Only the remaining
candidates are read again and hashed in full. Only ids and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.llm.corpus import WHITESPACE_CHARS, drop_documents, select_texts
from emberfit.llm.grouping import drop_singleton_groups, prefilter_by_ids
from emberfit.runtime import truncate_lineage

# Matches any whitespace run except a single space, which is the common case and needs no change.
_IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space, without trimming."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def text_digest(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the whitespace-normalized UTF-8 text."""
    return F.sha2(normalize_whitespace(text), 256)


def find_exact_duplicates(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Texts are duplicates if they are identical after :func:`normalize_whitespace`, and the smallest
    id in each group is kept. ``prefix_bytes`` affects only how many texts are hashed in full, never
    the result. Null and empty texts form one group; whitespace-only texts form another. Each
    occurrence of a repeated row counts toward ``group_size`` and gets the same result.
    """
    texts = select_texts(docs)
    normalized = texts.select(
        "doc_id", normalize_whitespace(F.col("text")).cast("binary").alias("content")
    )
    prefix_hash = F.xxhash64(F.substring("content", 1, prefix_bytes))
    fingerprints = truncate_lineage(
        normalized.select(
            "doc_id", F.length("content").alias("length"), prefix_hash.alias("opening")
        )
    )

    same_length = truncate_lineage(
        drop_singleton_groups(fingerprints, ["length"]).drop("group_size")
    )
    same_prefix = drop_singleton_groups(same_length, ["length", "opening"])
    digest = F.unhex(text_digest(F.col("text"))).alias("digest")
    digests = truncate_lineage(
        prefilter_by_ids(texts, same_prefix).select("doc_id", digest)
    )
    duplicates = drop_singleton_groups(
        digests, ["digest"], F.min("doc_id").alias("keep_id")
    )

    group = F.min(F.struct("keep_id", "group_size")).alias("group")
    keep_id = F.coalesce("group.keep_id", "doc_id")
    return fingerprints.join(
        duplicates.groupBy("doc_id").agg(group), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group.group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id in each group with all its columns."""
    return drop_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))
