"""A toxicity classifier trained by weak supervision.

Labeling functions (LFs) vote on every text. They consist of handwritten lexicons and patterns, plus
lexicons mined from any available labels, which extend coverage to other languages. A label model
estimates LF accuracies and correlations from the votes on the whole corpus. Its posteriors are then
used as soft labels to train a linear classifier, which generalizes to terms that no LF covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import Batches, map_batches
from emberfit.llm.corpus import clean_labels, sample_with_texts, select_texts
from emberfit.llm.label_model import LabelModel
from emberfit.llm.logistic import fit_logistic, sigmoid
from emberfit.llm.sketches import ShingleSets
from emberfit.llm.voters import LEXICONS, PATTERNS, TokenizedTexts, LabelingFunctions
from emberfit.llm.words import split_batches
from emberfit.runtime import truncate_lineage, parallelism

# Cap the number of LFs because the label model holds one row per distinct vote pattern.
MAX_VOTERS = 22
MINED_VOTERS = 6

_TERM_PENALTY = 1.0
_SUMMARY_PENALTIES = (0.1, 0.1, 0.1, 0.01)
_TYPICAL_WORDS = 1000

_LONG, _DOUBLE = pa.int64(), pa.float64()
_VOTE_SCHEMA = pa.schema({"doc_id": _LONG, "votes": _LONG})
_EXAMPLE_SCHEMA = pa.schema(
    {"family": _LONG, "doc_id": _LONG, "text": pa.string(), "label": _DOUBLE}
)
_TERM_COUNT_SCHEMA = pa.schema({"term": pa.string(), "texts": _LONG, "toxic": _DOUBLE})
_SPARSE_FEATURE_SCHEMA = pa.schema(
    {"doc_id": _LONG, "label": _DOUBLE, "feature": _LONG, "value": _DOUBLE}
)
_SCORE_SCHEMA = pa.schema({"doc_id": _LONG, "score": _DOUBLE})


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts log-scaled counts of ``terms``, followed by four summary features.

    The summary features are the total matches across all LF lexicons (which lets rare terms share
    a weight), whether any LF pattern matches, the text length, and an intercept.
    """

    terms: list[str]
    voters: LabelingFunctions

    @cached_property
    def is_listed(self) -> np.ndarray:
        """Boolean mask of the terms that appear in an LF lexicon."""
        lexicon_terms = set(self.voters.terms)
        return np.array([term in lexicon_terms for term in self.terms], bool)

    def cells(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: text indices, feature indices, values."""
        tokenized = TokenizedTexts.of(texts)
        rows, term_idx, counts = tokenized.occurrences(
            pa.array(self.terms, pa.string())
        )
        summaries = np.column_stack(
            [
                np.log1p(
                    np.bincount(rows, counts * self.is_listed[term_idx], len(texts))
                ),
                self.voters.any_pattern(tokenized),
                np.log1p(tokenized.lengths / _TYPICAL_WORDS),
                np.ones(len(texts)),
            ]
        )
        summary_rows, summary_columns = np.nonzero(summaries)
        return (
            np.append(rows, summary_rows),
            np.append(term_idx, len(self.terms) + summary_columns),
            np.append(np.log1p(counts), summaries[summary_rows, summary_columns]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted label model and the linear classifier trained on its weak labels."""

    label_model: LabelModel
    features: FeatureExtractor
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    handwritten_lfs: LabelingFunctions = LabelingFunctions(LEXICONS, PATTERNS),
    *,
    max_examples: int = 30_000,
    max_terms: int = 1000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` with optional, partial ``labels`` (1 toxic, 0 non-toxic).

    Votes are aggregated over all documents. Lexicons are mined from at most ``max_examples``
    labelled texts, and the classifier is fitted on at most as many weakly labelled ones; each step
    selects up to ``max_terms`` terms. A ground-truth label overrides the posterior. If ``docs`` is
    empty, the model scores every text 0.5.
    """
    if len(handwritten_lfs.names) + MINED_VOTERS > MAX_VOTERS:
        raise ValueError(
            f"there is room for {MAX_VOTERS - MINED_VOTERS} written voters"
        )
    spark = docs.sparkSession
    empty_labels = spark.createDataFrame([], "doc_id bigint, label int")
    labels = truncate_lineage(clean_labels(empty_labels if labels is None else labels))

    mined_terms = _mine_toxic_terms(
        _examples(docs, labels, max_examples, seed), max_terms
    )
    mined_lexicons = {
        f"mined {i + 1}": mined_terms[i::MINED_VOTERS] for i in range(MINED_VOTERS)
    }
    lfs = LabelingFunctions(
        handwritten_lfs.lexicons | mined_lexicons, handwritten_lfs.patterns
    )
    label_model, weak_labels = _generate_weak_labels(docs, labels, lfs)

    examples = _examples(docs, weak_labels, max_examples, seed + 1)
    terms = dict.fromkeys([*lfs.terms, *_mine_toxic_terms(examples, max_terms)])
    extractor = FeatureExtractor(list(terms), lfs)
    return ToxicityModel(label_model, extractor, _fit_classifier(examples, extractor))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. Empty texts have no toxic matches."""

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows, columns, values = model.features.cells(batch["text"])
            logits = np.bincount(rows, values * model.weights[columns], len(batch))
            yield pa.record_batch(
                [batch["doc_id"], sigmoid(logits)], schema=_SCORE_SCHEMA
            )

    return map_batches(select_texts(docs), score_batches, _SCORE_SCHEMA)


def _examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash per class to avoid overfitting to copies."""

    def add_minhash(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = ShingleSets.of(batch["text"], 3)
            minhashes = np.append(shingles.hashes.view(np.int64), 0)[
                shingles.offsets[:-1]
            ] * (shingles.sizes > 0)
            columns = [
                minhashes,
                batch["doc_id"],
                batch["text"],
                batch["label"].cast(_DOUBLE),
            ]
            yield pa.record_batch(columns, schema=_EXAMPLE_SCHEMA)

    sample = map_batches(
        sample_with_texts(docs, labels, max_examples, seed),
        add_minhash,
        _EXAMPLE_SCHEMA,
    )
    first_example = F.min(F.struct("doc_id", "text", "label")).alias("first")
    deduplicated = (
        sample.groupBy("family", F.round("label")).agg(first_example).select("first.*")
    )
    return truncate_lineage(deduplicated.repartition(parallelism(docs.sparkSession)))


def _mine_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return terms significantly associated with toxicity, by descending log-likelihood ratio."""

    def count_terms(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            tokenized = TokenizedTexts.of(batch["text"])
            terms = pa.concat_arrays(tokenized.spellings()).drop_null().unique()
            rows, term_idx, _ = tokenized.occurrences(terms)
            doc_freq = np.bincount(term_idx, minlength=len(terms))
            toxic_freq = np.bincount(
                term_idx, batch["label"].to_numpy()[rows], len(terms)
            )
            yield pa.record_batch(
                [terms, doc_freq, toxic_freq], schema=_TERM_COUNT_SCHEMA
            )

    n_texts, n_toxic = examples.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    non_toxic_freq = doc_freq - toxic_freq
    toxic_rate = toxic_freq / doc_freq
    toxic_llr = toxic_freq * F.log(toxic_rate / base_rate)
    llr = toxic_llr + F.zeroifnull(
        non_toxic_freq * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    # Correct for multiple testing: with more texts, more rare terms look significant by chance.
    is_significant = (toxic_rate >= (1 + base_rate) / 2) & (llr >= log(n_texts + 1) + 1)
    top_terms = (
        map_batches(examples, count_terms, _TERM_COUNT_SCHEMA)
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .filter(is_significant & (F.col("term") != ""))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _generate_weak_labels(
    docs: DataFrame, labels: DataFrame, lfs: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all documents' votes and fill missing labels with its posteriors."""

    def apply_lfs(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            votes = lfs.votes(TokenizedTexts.of(batch["text"]))
            yield pa.record_batch([batch["doc_id"], votes], schema=_VOTE_SCHEMA)

    def unpack_votes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return rows["votes"].to_numpy()[:, None] >> np.arange(len(lfs.names)) & 1

    votes_df = truncate_lineage(
        map_batches(select_texts(docs), apply_lfs, _VOTE_SCHEMA).join(
            labels, "doc_id", "left"
        )
    )
    vote_patterns = (
        votes_df.groupBy("votes", F.col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    model = LabelModel.fit(
        unpack_votes(vote_patterns),
        vote_patterns["count"].to_numpy(),
        vote_patterns["label"].to_numpy(),
    )

    def fill_missing_labels(batches: Batches) -> Batches:
        for batch in batches:
            label = pc.coalesce(
                batch["label"].cast(_DOUBLE), model.posterior(unpack_votes(batch))
            )
            yield pa.record_batch([batch["doc_id"], label], schema=_SCORE_SCHEMA)

    return model, truncate_lineage(
        map_batches(votes_df, fill_missing_labels, _SCORE_SCHEMA).toDF(
            "doc_id", "label"
        )
    )


def _fit_classifier(examples: DataFrame, extractor: FeatureExtractor) -> np.ndarray:
    """Fit logistic regression on two views of each example: all features, and non-LF terms only.

    LF terms predict the weak labels perfectly and would otherwise leave the remaining terms with no
    weight. The second view has a separate intercept, which is discarded after training.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows, columns, values = extractor.cells(batch["text"])
            doc_columns = batch.select(["doc_id", "label"]).take(rows).columns
            yield pa.record_batch(
                [*doc_columns, columns, values], schema=_SPARSE_FEATURE_SCHEMA
            )

    sparse_features = (
        map_batches(examples, extract_features, _SPARSE_FEATURE_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, labels, columns, values = (
        column.to_numpy() for column in sparse_features.columns
    )
    _, doc_starts, rows = np.unique(doc_ids, return_index=True, return_inverse=True)
    penalties = np.append(
        np.full(len(extractor.terms), _TERM_PENALTY), _SUMMARY_PENALTIES
    )

    is_non_lf_term = np.isin(columns, np.flatnonzero(~extractor.is_listed))
    augmented_rows = len(doc_starts) + np.arange(len(doc_starts))
    weights = fit_logistic(
        np.concatenate([rows, augmented_rows[rows[is_non_lf_term]], augmented_rows]),
        np.concatenate(
            [
                columns,
                columns[is_non_lf_term],
                np.full_like(augmented_rows, len(penalties)),
            ]
        ),
        np.concatenate([values, values[is_non_lf_term], np.ones_like(augmented_rows)]),
        np.tile(labels[doc_starts], 2),
        np.append(penalties, penalties[-1]),
    )
    return weights[:-1]
