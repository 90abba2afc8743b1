"""Predefined queries that run the corpus operators on a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.llm import subwords
from emberfit.llm.corpus import select_with_id, sanitized_text
from emberfit.llm.exact_copies import find_exact_duplicates, text_digest
from emberfit.llm.identifiers import KINDS
from emberfit.llm.jaccard import find_near_duplicate_groups
from emberfit.llm.language_model import fit_language_model, score_texts
from emberfit.llm.license_rules import FAMILY_NAMES
from emberfit.llm.licenses import scan_licenses
from emberfit.llm.mixing import Mix, compute_document_sizes, mix_sources
from emberfit.llm.neighbours import build_index, search
from emberfit.llm.personal_data import find_personal_data
from emberfit.llm.quality import QualityModel, fit_quality, score_quality
from emberfit.llm.sketches import Similarity
from emberfit.llm.tables import in_fold, read_documents, read_labels, read_table
from emberfit.llm.toxicity import fit_toxicity, score_toxicity
from emberfit.llm.unigrams import count_tokens, unigram_scores
from emberfit.llm.vocabulary import Vocabulary
from emberfit.operators.ordering import with_position
from emberfit.runtime import truncate_lineage

# Minimum score for a positive prediction.
DECISION_THRESHOLD = 0.5

# Held-out fold for each model, as (fold index, number of folds).
QUALITY_HELD_OUT = 1, 3
TOXICITY_HELD_OUT = 0, 5
LANGUAGE_MODEL_HELD_OUT = 1, 5


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data (PII) spans in each document as ``kind:start:end``.

    The counts and digest cover only format-based matches, so they are independent of the rest of
    the corpus. ``spans`` also appends matches from learned patterns, as ``likely_<kind>``.
    """

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind = F.when(span.by_form, span.kind).otherwise(
                F.concat(F.lit("likely_"), span.kind)
            )
            kind_order = F.array_position(F.lit(list(KINDS)), kind)
            formatted = F.concat_ws(":", kind, span.start, span.end).alias("shown")
            return F.struct(~span.by_form, kind_order, kind, span.start, formatted)

        return F.array_join(
            F.array_sort(F.transform(spans, to_sortable_entry)).shown, ","
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.by_form)
    return (
        find_personal_data(docs)
        .by_document(docs)
        .select(
            "doc_id",
            *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
            F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    return mix_with_cyclic_weights(read_documents(spark, data_dir)).by_document()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions.

    The base columns count plain name matches for the four most common license families, even where
    a more specific rule takes precedence. ``labels`` includes both kinds of match.
    """
    family_matches = F.filter(
        "detections", lambda detection: detection.rule_no < len(FAMILY_NAMES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches.start).alias("first_word"),
        F.array_max(family_matches.start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(family_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union(family_matches.label, "labels")), ","
        ).alias("labels"),
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, with a text digest for matching across datasets."""
    docs = read_documents(spark, data_dir)
    digests = select_with_id(docs, text_digest(sanitized_text()).alias("text_sha256"))
    return find_exact_duplicates(docs).join(
        digests.dropDuplicates(["doc_id"]), "doc_id"
    )


def subword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with 10% BPE dropout and verify the round trip."""
    return encode_and_verify(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with bigram and exact unigram models trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    counts = count_tokens(docs, learn_from=~is_held_out)
    model = fit_language_model(
        docs.filter(~is_held_out), counts.n_tokens, counts.n_types
    )
    scores = score_texts(docs, model).join(
        unigram_scores(docs, counts).drop("n_tokens"), "doc_id"
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on two thirds of the labels."""
    scores = score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _with_prediction(scores, in_fold(*QUALITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four fifths of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HELD_OUT)
    labels = read_labels(spark, data_dir, "toxic")
    model = fit_toxicity(docs.filter(~is_held_out), labels.filter(~is_held_out))
    return _with_prediction(score_toxicity(docs, model), is_held_out)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels outside the held-out fold."""
    labels = read_labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_HELD_OUT))
    return fit_quality(read_documents(spark, data_dir), labels)


def mix_with_cyclic_weights(docs: DataFrame) -> Mix:
    """Mix sources with weights 1, 2, 3, 1, ... and a word budget equal to the corpus size.

    Weights are assigned to sources in code point order, nulls last.
    """
    sizes = compute_document_sizes(docs)
    order = F.asc_nulls_last("source")
    sources = sizes.select("source").distinct().repartitionByRange(order)
    sources = truncate_lineage(sources.withColumn("range", F.spark_partition_id()))
    ranked_sources = with_position(
        sources, "place", order=[order], bucket=F.col("range")
    )
    return mix_sources(
        sizes, ranked_sources.withColumn("weight", F.col("place") % 3 + 1)
    )


def encode_and_verify(docs: DataFrame, vary_by: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = subwords.encode(docs, Vocabulary.load(), vary_by=vary_by, verify=True)
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", *vary_by, "token_ids", n_tokens, "lossless")


def _with_prediction(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
