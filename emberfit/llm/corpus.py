"""Shared helpers for reading, sampling and filtering documents, and for counting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.operators.ordering import random_bits
from emberfit.runtime import truncate_lineage

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

MAX_BROADCAST_IDS = 1 << 21


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def select_with_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    doc_id = F.col("doc_id")
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.cast("bigint").alias("doc_id"), *columns
    )


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select non-null ``doc_id`` and sanitized ``text``, followed by the given columns."""
    return select_with_id(docs, sanitized_text().alias("text"), *columns)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+")).cast("bigint")


def sample_by_hash(
    df: DataFrame, max_rows: int, seed: int, key: str = "doc_id"
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, independent of partitioning.

    Rows very unlikely to be selected are filtered out first, so only about twice ``max_rows`` rows
    reach the final sort, regardless of the number of partitions.
    """
    key_hash = F.shiftrightunsigned(random_bits([key], seed), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**63 <= fraction).orderBy(key_hash, key).limit(max_rows)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values. Conflicts resolve to 1."""
    valid_labels = select_with_id(labels.filter(F.col("label").isin(0, 1)), "label")
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_with_texts(
    docs: DataFrame, rows: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` narrow ``rows`` and join their texts without shuffling ``docs``."""
    return select_texts(docs).join(
        F.broadcast(sample_by_hash(rows, max_rows, seed)), "doc_id"
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Deduplicate ``docs`` by id and join to ``decisions``, a narrow table keyed by ``doc_id``.

    Up to ``max_broadcast_ids`` decisions are broadcast to avoid shuffling the texts. Larger tables
    use a shuffle hash join, which avoids sorting them. The duplicate check reads only the ids, and
    duplicates are dropped before the join to prevent skew.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    decisions = truncate_lineage(decisions)
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    strategy = "broadcast" if decisions.count() <= max_broadcast_ids else "shuffle_hash"
    return docs.join(decisions.hint(strategy), "doc_id", how)


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``doc_id`` not in ``ids_to_drop``."""
    remaining_docs = join_decisions(
        docs, ids_to_drop.select("doc_id").distinct(), "left_anti"
    )
    return remaining_docs.select(*map(quoted, docs.columns))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"
