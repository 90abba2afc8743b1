"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from emberfit.llm import queries
from emberfit.llm.neighbours import Quantizer, build_index, search
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import all_finite


def compute_recall(result_df, vectors, is_query):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    result_rows = sorted(collect_rows(result_df))
    hits = []
    for query_id in filter(is_query, vectors):
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - vectors[query_id], axis=1))
        )
        del distances[query_id]
        ranks, vec_ids, scores = zip(
            *(row[1:] for row in result_rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11))
        assert sorted(zip(scores, vec_ids)) == list(zip(scores, vec_ids))
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in vec_ids], rel=1e-12
        )
        nearest = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
        hits += [vec_id in vec_ids for vec_id in nearest]
    assert len(hits) == len(result_rows)
    return np.mean(hits)


def test_nearest_embeddings_query_has_high_recall(spark, corpus):
    embeddings = {
        row["vec_id"]: row["embedding"] or [] for row in corpus.rows("embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in embeddings.items()
        if all_finite(vector) and any(vector)
    }
    result_df = queries.nearest_embeddings(spark, corpus.folder)
    assert compute_recall(result_df, vectors, lambda vec_id: vec_id % 100 == 0) >= 0.97


def test_error_bounds_improve_recall(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3000, 64)) + 50 * rng.integers(0, 3, (3000, 1))).astype(
        np.float32
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(matrix)})
    )
    index = build_index(vectors_df, min_bits=64)
    vectors = dict(enumerate(matrix.astype(float)))
    recall_without_bounds, recall_with_bounds = (
        compute_recall(
            search(
                index,
                vectors_df.filter("vec_id % 20 = 0"),
                confidence=confidence,
                block_rows=1000,
            ),
            vectors,
            lambda vec_id: vec_id % 20 == 0,
        )
        for confidence in (0, 1.9)
    )
    assert recall_without_bounds < 0.95 and recall_with_bounds >= 0.98


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [(5, [1.0, 0.0]), (3, [1.0, 1.0]), (None, [1.0, 0.0])] + [
        (2, [1.0, -1.0])
    ] * 2
    rows += [
        (6, None),
        (7, [0.0, -0.0]),
        (8, [None, 1.0]),
        (9, [float("nan"), 1.0]),
        (1, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id >= 5"))
    assert_same_rows(result_df, [(5, 1, 2, 1.0), (5, 2, 3, 1.0)])


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(3, 1, (2000, 100))
    query_vectors = rng.normal(3, 1, (50, 100))
    quantizer = Quantizer.fit(vectors, n_centres=8, bits=128, seed=0)
    codes = pa.table(quantizer.encode(pa.array(range(2000)), vectors))
    assert {len(bits) for bits in codes["bits"].to_pylist()} == {16}
    estimates, errors = quantizer.estimator(codes)(query_vectors)
    z_scores = (
        estimates - ((query_vectors[:, None] - vectors) ** 2).sum(axis=2)
    ) / errors
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05
