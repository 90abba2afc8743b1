"""Test language model scores against reference implementations that use exact counts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from emberfit.llm import queries
from emberfit.llm.count_filter import CountFilter, build_shard, key_to_fingerprint
from emberfit.llm.language_model import fit_language_model, score_texts
from emberfit.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assign_fold,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

END_TOKEN = None


def tokens_of(text):
    return [*split_words(text), END_TOKEN]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(log10((counts[token] + 0.5) / total) for token in tokens)
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def quantise_count(count):
    return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0


def reference_ngram_scores(train_texts, texts, order, prior):
    def iter_ngrams_per_token(text):
        tokens = [END_TOKEN, *tokens_of(text)]
        for stop in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[stop - size : stop])
                for size in range(1, min(order, stop) + 1)
            ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams_per_token(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    for text in texts:
        score = 0
        for unigram, *higher_order_ngrams in iter_ngrams_per_token(text):
            prob = (quantise_count(counts[unigram]) + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
            for ngram in higher_order_ngrams:
                ngram_count = quantise_count(counts[ngram])
                context_count = quantise_count(counts[ngram[:-1]])
                prob = (ngram_count + prior * prob) / (context_count + prior)
            score += log10(prob)
        yield score


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.7, 20_000)
    estimates = CountFilter.of(
        [build_shard(key_to_fingerprint(keys[:20_000]), counts)]
    ).counts(keys)
    expected = np.array([quantise_count(int(count)) for count in counts] + [0] * 20_000)
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(rng, 6)) for _ in range(40)]
    train_texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(100)] + [
        "",
        None,
    ]
    fluent_text = " ".join(phrases[:12])
    texts = [
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 72)),
        *train_texts[:5],
        *EDGE_CASE_TEXTS,
    ]
    train_df = create_docs_df(spark, train_texts)
    counts = count_tokens(train_df)
    model = fit_language_model(
        train_df, counts.n_tokens, counts.n_types, order=order, ngrams_per_shard=1000
    )
    docs = with_conflicting_columns(create_docs_df(spark, texts))
    rows = sorted(collect_rows(score_texts(docs, model, prior=5)))
    scores = [score for *_, score in rows]
    assert scores == pytest.approx(
        list(reference_ngram_scores(train_texts, texts, order, 5)), rel=0.01
    )
    assert order == 1 or scores[0] > scores[1] / 2
    assert_same_rows(score_texts(docs, model, prior=5, max_broadcast_bytes=0), rows)
    multi_slice_df = score_texts(
        docs, model, prior=5, max_broadcast_bytes=0, part_bytes=4000
    )
    assert_same_rows(multi_slice_df, rows)


@pytest.mark.parametrize("training", [[], ["one", "again again"]])
def test_scoring_handles_empty_model_slices(spark, small_arrow_batches, training):
    model = fit_language_model(
        create_docs_df(spark, training), 5, 3, ngrams_per_shard=1
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "one")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    slice_options = {"max_broadcast_bytes": -1, "part_bytes": 500}
    assert_same_rows(
        score_texts(docs, model, **slice_options),
        collect_rows(score_texts(docs, model)),
    )
    assert score_texts(docs.filter("doc_id IS NULL"), model, **slice_options).isEmpty()


def test_unigram_scores_match_reference_when_rare_tokens_are_joined(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 50)) for _ in range(40)] + EDGE_CASE_TEXTS[:7]
    rows = [*enumerate(texts), (1, texts[1]), (None, "a")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    counts = count_tokens(docs, learn_from=docs["doc_id"] % 2 == 0)
    expected = [
        (doc_id, *row[:2], row[3])
        for doc_id, row in enumerate(reference_unigram_scores(texts[::2], texts))
    ]
    assert_same_rows(unigram_scores(docs, counts, max_broadcast_tokens=100), expected)


def test_query_trains_on_four_of_five_folds(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    ]
    baseline = zip(texts, reference_unigram_scores(train_texts, texts.values()))
    result = queries.language_model_scores(spark, corpus.folder)
    assert_same_rows(
        result.drop("score"),
        [(doc_id, assign_fold(doc_id, 5) == 1, *row) for doc_id, row in baseline],
    )
    scores = dict(collect_rows(result.select("doc_id", "score")))
    expected = np.array(
        list(reference_ngram_scores(train_texts, texts.values(), 2, 500))
    )
    assert np.median(np.abs([scores[doc_id] for doc_id in texts] / expected - 1)) < 0.01
