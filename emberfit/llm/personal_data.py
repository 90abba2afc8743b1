"""PII detection by bootstrapped pattern extraction (Brin, 1998; Agichtein and Gravano, 2000).

E-mail addresses, IP addresses, card numbers and phone numbers are detected by format and serve as
seeds. The words around seeds and other candidate identifiers form context patterns. Confidence
propagates over the bipartite graph of patterns and instances: each pattern is scored from the
instances it matches, and high-confidence patterns label their remaining instances, which in turn
help score new patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.batches import Batches, map_batches
from emberfit.llm import identifiers
from emberfit.llm.corpus import select_with_id, select_texts
from emberfit.llm.grouping import with_group_aggregates
from emberfit.llm.words import split_batches
from emberfit.operators.joins import look_up
from emberfit.runtime import truncate_lineage

# Fallback kind for a pattern whose known instances have no dominant kind.
UNSPECIFIED = "identifier"

MAX_BROADCAST_ROWS = 200_000

_MENTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "impersonal": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Findings:
    """Detected PII spans and the context patterns used to find them.

    ``spans`` has ``doc_id``, ``kind``, ``start``, ``end``, ``confidence`` and ``by_form``. Offsets
    are zero-based code point positions, with ``end`` exclusive. ``patterns`` has each accepted
    ``pattern`` with its ``kind`` and ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame

    def by_document(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its ``spans`` sorted by start, or an empty array if none."""
        span = F.struct("start", "end", "kind", "confidence", "by_form")
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        joined = select_with_id(docs).distinct().join(spans_by_doc, "doc_id", "left")
        return joined.withColumn("spans", F.coalesce("spans", F.array()))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text``, replacing each span or run of overlapping spans with ``[kind]``."""
        text = F.col("text")

        def redact_span(acc: Column, span: Column) -> Column:
            preceding_text = F.substr(
                text, (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
            )
            with_placeholder = F.concat(
                acc.text, preceding_text, F.lit("["), span.kind, F.lit("]")
            )
            redacted_text = F.when(span.start >= acc.end, with_placeholder).otherwise(
                acc.text
            )
            return F.struct(
                redacted_text.alias("text"), F.greatest(acc.end, span.end).alias("end")
            )

        def append_tail(acc: Column) -> Column:
            return F.concat(acc.text, F.substr(text, (acc.end + 1).cast("int")))

        initial = F.struct(
            F.lit("").alias("text"), F.lit(0).cast("bigint").alias("end")
        )
        docs_with_spans = select_texts(docs).join(self.by_document(docs), "doc_id")
        return docs_with_spans.select(
            "doc_id",
            F.aggregate("spans", initial, redact_span, append_tail).alias("text"),
        )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_instances: int = 5,
) -> Findings:
    """Detect identifiers by format, then discover more from their context patterns.

    ``seeds`` may supply additional known identifiers as ``kind`` and ``value``. A pattern's
    confidence is ``sum(confidence) / (count + 1)`` over its distinct instances, so duplicate texts
    have no effect, while dates, amounts and unknown instances lower it. A pattern that meets
    ``min_instances`` and ``min_confidence`` propagates its confidence and kind to its unknown
    instances; if several match, the most confident is used. This repeats up to ``iterations``
    times, stopping early when no new instances are found. Every occurrence of a known instance is
    reported, and spans detected by format are always kept. Texts without digits or ``@`` are skipped.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    instance_key = F.xxhash64(F.lower("value")).alias("instance")
    scanned = map_batches(
        select_texts(docs.filter(F.col("text").rlike("[0-9@]"))),
        _scan_mentions,
        _MENTION_SCHEMA,
    )
    mentions = truncate_lineage(
        scanned.select("*", instance_key).drop("value").distinct()
    )

    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.unionByName(seeds.select(instance_key, "kind"))
    seed_aggs = F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    known_instances = truncate_lineage(
        seed_instances.dropna().groupBy("instance").agg(*seed_aggs)
    )

    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "impersonal"
    )
    has_min_support = F.col("group_size") >= min_instances
    graph = truncate_lineage(
        with_group_aggregates(edges.distinct(), ["pattern"], having=has_min_support)
    )
    for _ in range(iterations):
        labelled_edges = look_up(graph, known_instances, "instance", MAX_BROADCAST_ROWS)
        patterns = truncate_lineage(
            _score_patterns(labelled_edges).filter(
                F.col("confidence") >= min_confidence
            )
        )
        new_instances = truncate_lineage(_score_instances(labelled_edges, patterns))
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)

    span_cols = ("doc_id", "start", "end")
    is_format_match = F.col("kind").isNotNull()
    format_spans = mentions.filter(is_format_match).select(
        *span_cols, "kind", F.lit(1.0), F.lit(True)
    )
    candidates = look_up(
        mentions.filter(~is_format_match).drop("kind"),
        known_instances,
        "instance",
        MAX_BROADCAST_ROWS,
    )
    context_spans = candidates.dropna(subset="kind").select(
        *span_cols, "kind", "confidence", F.lit(False)
    )
    return Findings(
        format_spans.union(context_spans).toDF(
            *span_cols, "kind", "confidence", "by_form"
        ),
        patterns,
    )


def _score_patterns(labelled_edges: DataFrame) -> DataFrame:
    # Decimal sums are order-independent, so reruns accept the same patterns.
    confidence_sum = F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("trust")
    kind_totals = (
        labelled_edges.dropna(subset="kind")
        .groupBy("pattern", "group_size", "kind")
        .agg(confidence_sum)
    )
    has_dominant_kind = 3 * F.max("trust") >= 2 * F.sum("trust")
    scored_patterns = kind_totals.groupBy("pattern", "group_size").agg(
        F.when(has_dominant_kind, F.max_by("kind", "trust"))
        .otherwise(UNSPECIFIED)
        .alias("kind"),
        (F.sum("trust").cast("double") / (F.col("group_size") + 1)).alias("confidence"),
    )
    return scored_patterns.drop("group_size")


def _score_instances(labelled_edges: DataFrame, patterns: DataFrame) -> DataFrame:
    is_candidate = F.col("kind").isNull() & ~F.col("impersonal")
    candidates = labelled_edges.filter(is_candidate).select("pattern", "instance")
    matches = look_up(candidates, patterns, "pattern", MAX_BROADCAST_ROWS).dropna(
        subset="kind"
    )
    best_matches = matches.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best_matches.select("instance", "best.kind", "best.confidence")


def _scan_mentions(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        documents = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        if rows := [
            (doc_id, *mention)
            for doc_id, text in documents
            for mention in _extract_mentions(text)
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_MENTION_SCHEMA)


def _extract_mentions(text: str) -> Iterator[tuple]:
    format_spans = list(identifiers.find_known_identifiers(text))
    candidate_spans = [
        (None, *span) for span in identifiers.find_candidate_spans(text, format_spans)
    ]
    for kind, start, end in format_spans + candidate_spans:
        value = text[start:end]
        patterns = identifiers.extract_context_patterns(text, start, end)
        yield kind, start, end, value, identifiers.is_non_pii(value), patterns
