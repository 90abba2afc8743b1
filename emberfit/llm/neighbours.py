"""Approximate nearest neighbour search with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is encoded as the sign bits of its randomly rotated residual from the nearest centre,
plus three scalars that yield an unbiased distance estimate and an error bound. Queries are
compared block by block against the codes only. The best candidates are reranked by exact distance,
which gives each query a search radius; every vector whose lower bound falls within that radius is
then reranked too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import (
    Batches,
    flatten_binaries,
    map_batches,
    to_binaries,
    to_matrix,
)
from emberfit.llm.corpus import sample_by_hash
from emberfit.runtime import truncate_lineage

CODE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "centre": pa.int64(),
        "bits": pa.binary(),
        "length": pa.float64(),
        "alignment": pa.float64(),
        "centre_product": pa.float64(),
    }
)

_ESTIMATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "estimate": pa.float64()}
)
_LLOYD_STEPS = 8
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Quantizer:
    """K-means centres and a random orthogonal transform with one output dimension per code bit."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centres: int, bits: int, seed: int) -> Quantizer:
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((bits, sample.shape[1])))[0].T
        centres = rng.permutation(np.unique(sample, axis=0))[:n_centres]
        for _ in range(_LLOYD_STEPS if len(sample) else 0):
            labels = _squared_distances(sample, centres).argmin(axis=1)
            centres = np.array(
                [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return cls(centres, rotation)

    def encode(self, ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        """Quantize the vectors into a record batch with schema ``CODE_SCHEMA``."""
        centre = _squared_distances(vectors, self.centres).argmin(axis=1)
        rotated = (vectors - self.centres[centre]) @ self.rotation
        packed = np.packbits(rotated > 0, axis=1)
        quantized = self._corners(packed)
        norm = np.linalg.norm(rotated, axis=1)
        projection = (quantized * rotated).sum(axis=1)
        alignment = np.divide(projection, norm, out=np.ones_like(norm), where=norm > 0)
        centre_product = (quantized * (self.centres @ self.rotation)[centre]).sum(
            axis=1
        )
        bits = to_binaries(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
        return pa.record_batch(
            [ids, centre, bits, norm, alignment, centre_product], schema=CODE_SCHEMA
        )

    def estimator(
        self, codes: pa.Table
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that estimates squared query distances to ``codes``, with standard errors."""
        packed, offsets = flatten_binaries(codes["bits"].combine_chunks())
        quantized = self._corners(
            packed[offsets[0] : offsets[-1]].reshape(codes.num_rows, -1)
        )
        centre, norm, alignment, centre_product = (
            codes[name].to_numpy()
            for name in ("centre", "length", "alignment", "centre_product")
        )
        scale = 2 * norm / alignment
        error_factor = scale * np.sqrt(
            np.maximum(1 - alignment**2, 0) / (quantized.shape[1] - 1)
        )

        def estimate(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distances = [
                np.linalg.norm(queries - point, axis=1) for point in self.centres
            ]
            centre_distances = np.column_stack(distances)[:, centre]
            inner_products = queries @ self.rotation @ quantized.T - centre_product
            return (
                norm**2 + centre_distances**2 - scale * inner_products,
                error_factor * centre_distances,
            )

        return estimate

    def _corners(self, packed: np.ndarray) -> np.ndarray:
        return (2.0 * np.unpackbits(packed, axis=1) - 1) / np.sqrt(
            self.rotation.shape[1]
        )


@dataclass(frozen=True)
class Index:
    """Quantized ``codes`` for candidate search and the original ``vectors`` for exact reranking."""

    quantizer: Quantizer
    codes: DataFrame
    vectors: DataFrame
    max_neighbours: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    vector = F.col("embedding")
    infinity = float("inf")
    is_finite = F.forall(vector, lambda value: F.abs(value) < infinity)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector
    )


def build_index(
    df: DataFrame,
    *,
    max_neighbours: int = 10,
    min_bits: int = 256,
    n_centres: int = 32,
    sample_rows: int = 8192,
    seed: int = 0,
) -> Index:
    """Index the rows that pass :func:`filter_valid_vectors` for searches of up to ``max_neighbours``.

    Codes have one bit per dimension, with a minimum of ``min_bits``. The centres are fitted on at
    most ``sample_rows`` vectors. Only vectors of the most common dimension are indexed, and rows
    are deduplicated by ``vec_id``. For identical vectors, only the smallest ``max_neighbours + 1``
    ids are kept, since no others can appear in a result. This bounds the cost of heavy duplication.
    """
    vectors = filter_valid_vectors(df)
    dimension = (
        vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = _filter_by_dimension(vectors, dimension).withColumn(
        "copy_no", duplicate_rank
    )
    vectors = truncate_lineage(
        ranked.where(F.col("copy_no") <= max_neighbours + 1).drop("copy_no")
    )

    sample = sample_by_hash(vectors, sample_rows, seed, key="vec_id").toArrow()
    bits = -(-max(dimension, min_bits) // 64) * 64
    quantizer = Quantizer.fit(
        _to_embedding_matrix(sample, dimension), n_centres, bits, seed
    )

    def encode(batches: Batches) -> Batches:
        return (
            quantizer.encode(batch["vec_id"], _to_embedding_matrix(batch))
            for batch in batches
        )

    codes = truncate_lineage(map_batches(vectors, encode, CODE_SCHEMA))
    return Index(quantizer, codes, vectors, max_neighbours)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    *,
    confidence: float = 1.9,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the indexed rows and never match their own id. The score is the
    exact Euclidean distance; ranks start at 1, and ties go to the smaller id. A vector is pruned
    only if its estimate lies ``confidence`` standard errors beyond the initial top ``k``. Each task
    compares about ``block_rows`` queries with as many codes.
    """
    if not 0 < k <= index.max_neighbours:
        raise ValueError(
            f"this index answers for 1 to {index.max_neighbours} neighbours"
        )
    valid_queries = _filter_by_dimension(
        filter_valid_vectors(queries), len(index.quantizer.rotation)
    )
    valid_queries = truncate_lineage(
        valid_queries.withColumnRenamed("vec_id", "query_id")
    )
    block_counts = [
        max(1, -(-df.count() // block_rows)) for df in (valid_queries, index.codes)
    ]

    def is_top_candidate(
        _: pa.Table, estimates: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        kth = min(2 * k, estimates.shape[1] - 1)
        return estimates <= np.partition(estimates, kth, axis=1)[:, [kth]]

    def is_within_radius(
        batch: pa.Table, estimates: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        radius = batch["radius"].to_numpy()[:, None]
        return estimates - confidence * errors <= radius**2 * (1 + 1e-9)

    def compute_exact_distances(pairs: DataFrame) -> DataFrame:
        query_vectors = valid_queries.withColumnRenamed("embedding", "point")
        joined = pairs.join(index.vectors, "vec_id").join(query_vectors, "query_id")
        return joined.select(
            "query_id", "vec_id", _distance("point", "embedding").alias("score")
        )

    candidates = _top_k_per_query(
        _scan(index, valid_queries, block_counts, is_top_candidate), "estimate", 2 * k
    )
    initial_top_k = truncate_lineage(
        _top_k_per_query(compute_exact_distances(candidates), "score", k).drop("rank")
    )
    radii = initial_top_k.groupBy("query_id").agg(F.max("score").alias("radius"))
    radius_pairs = _scan(
        index, valid_queries.join(radii, "query_id"), block_counts, is_within_radius
    )
    top_k = _top_k_per_query(
        initial_top_k.unionByName(compute_exact_distances(radius_pairs)).distinct(),
        "score",
        k,
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _scan(
    index: Index, queries: DataFrame, block_counts: list[int], predicate: Callable
) -> DataFrame:
    """Compare every query block with every code block and return the pairs that satisfy ``predicate``."""
    quantizer = index.quantizer
    counts = dict(zip(("query_block", "code_block"), block_counts))

    def group_by_block_pair(
        df: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.withColumn(block_col, F.pmod(F.hash(key), counts[block_col]))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(counts[other_block_col] - 1))),
            )
            .groupBy(*counts)
        )

    def compare_blocks(query_block: pa.Table, codes: pa.Table) -> pa.Table:
        if not codes.num_rows:
            return _ESTIMATE_SCHEMA.empty_table()
        estimate = quantizer.estimator(codes)
        vec_ids = codes["vec_id"].to_numpy()
        output_batches = []
        for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
            batch = query_block.slice(start, _QUERY_BATCH_SIZE)
            query_ids, (estimates, errors) = batch["query_id"].to_numpy(), estimate(
                _to_embedding_matrix(batch)
            )
            is_not_self = query_ids[:, None] != vec_ids
            rows, columns = np.nonzero(
                predicate(batch, estimates, errors) & is_not_self
            )
            pairs = [query_ids[rows], vec_ids[columns], estimates[rows, columns]]
            output_batches.append(pa.record_batch(pairs, schema=_ESTIMATE_SCHEMA))
        return pa.Table.from_batches(output_batches, _ESTIMATE_SCHEMA)

    left = group_by_block_pair(queries, "query_id", "query_block", "code_block")
    right = group_by_block_pair(index.codes, "vec_id", "code_block", "query_block")
    return left.cogroup(right).applyInArrow(
        compare_blocks, from_arrow_schema(_ESTIMATE_SCHEMA)
    )


def _top_k_per_query(pairs: DataFrame, distance_col: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(distance_col, "vec_id")
    )
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def _distance(left: str, right: str) -> Column:
    differences = F.zip_with(
        left, right, lambda x, y: x.cast("double") - y.cast("double")
    )
    return F.sqrt(F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x))


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    matching_vectors = vectors.where(F.size("embedding") == dimension)
    return matching_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(
    batch: pa.Table | pa.RecordBatch, dimension: int | None = None
) -> np.ndarray:
    return to_matrix(batch["embedding"], dimension).astype(np.float64)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
