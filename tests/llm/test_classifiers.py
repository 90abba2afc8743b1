"""Test the quality and toxicity classifiers on held-out labels. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberfit.llm import queries
from emberfit.llm.label_model import LabelModel
from emberfit.llm.logistic import fit_logistic, sigmoid
from emberfit.llm.quality import fit_quality, filter_by_quality, score_quality
from emberfit.llm.toxicity import fit_toxicity, score_toxicity
from emberfit.llm.voters import LEXICONS, PATTERNS, TokenizedTexts, LabelingFunctions
from tests.llm.support import (
    INSULTS,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    assign_fold,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

CLASSIFIERS = {
    "quality": (queries.quality_scores, lambda doc_id: assign_fold(doc_id, 3) == 1),
    "toxic": (queries.toxicity_scores, lambda doc_id: assign_fold(doc_id, 5) == 0),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_query_predicts_held_out_labels(spark, corpus, name):
    query, is_held_out = CLASSIFIERS[name]
    rows = collect_rows(query(spark, corpus.folder))
    doc_ids = [row["doc_id"] for row in corpus.rows("documents")]
    assert sorted(row[0] for row in rows) == sorted(doc_ids)
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    labels = {row["doc_id"]: row[name] for row in corpus.rows("labels")}
    for label in (0, 1):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) >= 0.8 * len(predictions) > 0


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(spark, built_corpus, tmp_path, name):
    query, is_held_out = CLASSIFIERS[name]
    labels = pq.read_table(f"{built_corpus.folder}/labels.parquet")
    corrupted_labels = [
        row | {name: 1} if is_held_out(row["doc_id"]) else row
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupted_labels[::-1], labels.schema),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{built_corpus.folder}/documents.parquet"
    )
    assert_same_rows(
        query(spark, str(tmp_path)), collect_rows(query(spark, built_corpus.folder))
    )


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [([], 0.5, 0.5), ([1] * 9, 0.5, 1), ([0, 1, 7, None], 0, 1)],
)
def test_quality_classifier_handles_few_or_no_labels(spark, labels, lowest, highest):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_TEXTS))
    model = fit_quality(docs, create_docs_df(spark, labels, LABEL_SCHEMA))
    scores = {row[0]: row[1] for row in collect_rows(score_quality(docs, model))}
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        lowest <= s <= highest for s in scores.values()
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row[0] for row in collect_rows(filtered_df)} == {
        doc_id for doc_id, score in scores.items() if score >= 0.5
    }


def test_weak_supervision_learns_word_missing_from_labeling_functions(spark):
    rng = random.Random(0)
    # Only some toxic texts contain the new word; otherwise it would predict the labels perfectly.
    extras = [rng.sample(INSULTS, 3) + ["blorp"] * (i % 2) for i in range(100)] + [
        []
    ] * 500
    texts = [
        " ".join(generate_words(rng, 40) + extra) for extra in extras
    ] + EDGE_CASE_TEXTS
    model = fit_toxicity(with_conflicting_columns(create_docs_df(spark, texts)))
    eval_df = create_docs_df(
        spark, ["IDIOT, moron and loser!", "ka lo blorp", "ka lo mi", "", None]
    )
    scores = [
        score for _, score in sorted(collect_rows(score_toxicity(eval_df, model)))
    ]
    toxic, new_word, clean, empty, null = scores
    assert toxic > 0.5 > 0.05 > clean and new_word > 5 * clean and empty == null < 0.05


def test_labeling_functions_match_whole_words_stems_and_phrases():
    labeling_functions = LabelingFunctions(LEXICONS | {"stem": ["zorgl*"]}, PATTERNS)
    texts = [
        "",
        "scummy idiom",
        "“Scum!”",
        "Zorglette",
        "you're such a joke",
        "oh sh*t, shut up",
    ]
    matches = [
        [name for bit, name in enumerate(labeling_functions.names) if votes >> bit & 1]
        for votes in labeling_functions.votes(TokenizedTexts.of(pa.array(texts)))
    ]
    assert matches[:4] == [[], [], ["filth"], ["stem"]]
    assert matches[4:] == [["name calling"], ["dismissal", "masked swearing"]]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.1, 0.03, 0.05], [0.6, 0.5, 0.4, 0.7, 0.5]])
    votes = (
        rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    ).astype(int)
    votes = np.column_stack([votes, votes[:, 2] & (rng.random(len(true_labels)) < 0.9)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.parents[5] == 2 and model.correlations[2, 5] > 0.9
    assert abs(model.correlations[0, 1]) < 0.02
    single_prob, correlated_prob = model.posterior(
        np.array([[0, 0, 1, 0, 0, 0], [0, 0, 1, 0, 0, 1]])
    )
    assert correlated_prob == pytest.approx(single_prob, abs=0.02)


def test_logistic_fit_recovers_weights_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    indices = np.nonzero(features)
    fitted = fit_logistic(
        *indices, features[indices], sigmoid(features @ weights), np.full(3, 1e-9)
    )
    assert fitted == pytest.approx(weights, abs=1e-4)
