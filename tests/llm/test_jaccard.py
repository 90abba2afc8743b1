"""Test the similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberfit.llm import jaccard, queries, queries_sql
from emberfit.llm.components import connected_components
from emberfit.llm.sketches import Bands, ShingleSets, Similarity
from emberfit.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    non_empty = [(doc_id, members) for doc_id, members in enumerate(sets) if members]
    scores = {
        (left_id, right_id): Fraction(len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(non_empty, 2)
    }
    min_score = Fraction(str(threshold))
    return {pair: float(score) for pair, score in scores.items() if score >= min_score}


def components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


@pytest.fixture(scope="module")
def texts():
    """Near-duplicate clusters around the threshold, a transitive chain, and texts sharing a passage."""
    rng, word_lists = random.Random(1), []
    for size in (3, 8, 14, 27, 45, 70, 110, 180, 700):
        base = generate_words(rng, size)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, size // 20 + 1))
            for _ in range(25)
        ]
        word_lists += [
            base[: size - n_dropped]
            for n_dropped in range(0, size // 3, size // 20 + 1)
        ]
    chain_words = generate_words(rng, 400)
    passage = generate_words(rng, 60)
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    word_lists += [passage + generate_words(rng, rng.randint(1, 30)) for _ in range(60)]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("width", "threshold", "flock_size"), [(4, 0.85, 4096), (5, 0.8, 4)]
)
def test_groups_match_brute_force(spark, texts, width, threshold, flock_size):
    sets = [shingles(text, width) for text in texts]
    component_ids = components(len(texts), brute_force_similar_pairs(sets, threshold))
    expected = zip(range(len(texts)), map(len, sets), component_ids)
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[0])]
    docs = with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    groups_df = jaccard.find_near_duplicate_groups(
        docs, Similarity(width, threshold), flock_size
    )
    assert_same_rows(groups_df, expected)


def test_self_join_returns_each_edge_once(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    edges = brute_force_similar_pairs(sets, 0.75)
    class_ids = components(
        len(texts), [pair for pair, score in edges.items() if score == 1]
    )
    assert 0.75 in edges.values()
    join = jaccard.self_join(
        create_docs_df(spark, texts), Similarity(3, 0.75), flock_size=10
    )
    expected_edges = [
        (*pair, score) for pair, score in edges.items() if set(pair) <= set(class_ids)
    ]
    assert_same_rows(join.links, expected_edges)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(texts))
    assert_same_rows(join.link_counts(), zip(range(len(texts)), class_ids, degrees))


def test_near_duplicates_are_compared_only_within_their_cluster(spark, monkeypatch):
    row_counts = []
    original_compare = jaccard._compare

    def compare_spy(df, *args):
        row_counts.append(df.count())
        return original_compare(df, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    base = " ".join(generate_words(random.Random(2), 200))
    docs = create_docs_df(spark, [f"{base} page{i}" for i in range(2000)])
    groups_df = jaccard.find_near_duplicate_groups(docs, flock_size=50)
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 2000)])
    assert sum(row_counts) < 3000


def test_query_matches_sql(spark, corpus):
    expected = corpus.sql(queries_sql.NEAR_DUPLICATE_GROUPS).to_pylist()
    result = queries.near_duplicate_groups(spark, corpus.folder)
    assert_same_rows(result, [tuple(row.values()) for row in expected])


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(100, 1000)),
        (7, 7),
        (50, 50),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 1000), 2000)
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x00", max_size=40), min_size=1, max_size=8))
def test_word_hashes_match_only_for_equal_words(input_texts):
    hashes, counts = hash_words(pa.array(input_texts, pa.string()))
    words = [word for text in input_texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in input_texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(st.integers(1, 400), st.integers(0, 60), st.integers(0, 60))
def test_sketches_never_overestimate_symmetric_difference(n_shared, n_left, n_right):
    word_ranges = range(-n_left, n_shared), range(n_shared + n_right)
    sets = ShingleSets.of(
        pa.array([" ".join(map(str, words)) for words in word_ranges]), 1
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*sets.parity_bits())).sum() <= n_left + n_right
    )
    if 5 * n_shared >= 4 * (n_shared + n_left + n_right):
        bands = Bands.of(sets.sizes, Similarity(1, 0.8))
        keys = np.split(sets.blocks(bands)[0], np.cumsum(bands.n_blocks)[:-1])
        assert any(
            (keys[i] != keys[j]).sum() <= min(bands.slack[[i, j]])
            for i, j in combinations(range(len(keys)), 2)
            if bands.band[i] == bands.band[j]
        )
