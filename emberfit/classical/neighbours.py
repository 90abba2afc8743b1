"""k-nearest neighbours by Euclidean distance, without an all-pairs comparison.

1. Deduplicate: query each distinct vector once, and keep the ``k`` lowest ids per training vector.
2. Use a bounded sample to partition the space into cells with similar training vector counts.
3. Search each query's home cell to get an upper bound on the distance to its ``k``-th neighbour.
4. Search only those other cells that come within that distance.

The sample affects only how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberfit.batches import Batches, map_batches, to_lists, to_matrix
from emberfit.classical.cells import KDTree, Pairs
from emberfit.classical.decision import Classifier
from emberfit.operators.joins import apply_cogrouped, look_up
from emberfit.runtime import truncate_lineage, parallelism, ship_library
from emberfit.specs import DenseSpec

_CELL_VALUES = 1 << 21
_MIN_CELL_POINTS = 1024
_SAMPLES_PER_CELL = 64
_MAX_SAMPLED_VALUES = 1 << 25
_LEAF_POINTS = 256
_QUERIES_PER_TASK = 100_000
_QUERY_BATCH_SIZE = 4096
_VISIT_BATCH_SIZE = 1 << 17
_PAIR_VALUES = 1 << 18
_MAX_BROADCAST_VALUES = 1 << 21

_VECTOR = pa.list_(pa.float32())
_NEIGHBOUR = pa.struct(
    {"distance": pa.float64(), "id": pa.int64(), "label": pa.int64()}
)
_PROBE_SCHEMA = pa.schema(
    {"cell": pa.int64(), "features": _VECTOR, "radius": pa.float64()}
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"features": _VECTOR, "neighbours": pa.list_(_NEIGHBOUR)}
)


def fit_nearest_neighbours(
    train: DataFrame, spec: DenseSpec, id_column: str, k: int = 2, slack: float = 1.0
) -> Classifier:
    """Fit a k-NN classifier that adds ``neighbours`` and their majority-vote ``prediction``.

    Neighbours are (``distance``, ``id``, ``label``) structs, nearest first. Distance ties are broken
    by lowest id and vote ties by lowest class. A ``slack`` above 1 searches fewer cells, and the
    ``k``-th distance found is at most ``slack`` times the true one. Both columns are null if the
    training set is empty.
    """
    # The hash is redundant, but Spark sorts by it far faster than by an array.
    dedup_window = Window.partitionBy(F.xxhash64("features"), "features").orderBy("id")
    ranked = train.select(
        "features", F.col(id_column).cast("bigint").alias("id"), "label"
    )
    ranked = ranked.withColumn("_copy", F.row_number().over(dedup_window))
    points = truncate_lineage(ranked.filter(F.col("_copy") <= k).drop("_copy"))
    cells = _build_kd_tree(points, spec.width, k)
    ship_library(train.sparkSession)

    @F.arrow_udf("bigint")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(cells.home(_to_feature_matrix(features)))

    def search(probes: DataFrame) -> DataFrame:
        return apply_cogrouped(
            truncate_lineage(probes),
            points.withColumn("cell", assign_cell("features")),
            "cell",
            lambda cell_probes, cell_points: _search_cell(
                cell_probes, cell_points, k, slack
            ),
            _NEIGHBOURS_SCHEMA,
            spread_by=["features"],
            rows_per_call=_QUERIES_PER_TASK,
        )

    def classify(examples: DataFrame) -> DataFrame:
        queries = examples.select("features").distinct()
        home_probes = queries.withColumns(
            {"cell": assign_cell("features"), "radius": F.lit(np.inf)}
        )
        home_matches = truncate_lineage(search(home_probes))
        radius = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(np.inf))
        query_radii = home_matches.select("features", radius.alias("radius"))
        other_matches = search(
            map_batches(
                query_radii, partial(_probe_other_cells, cells, slack), _PROBE_SCHEMA
            )
        )
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
        merged = (
            home_matches.union(other_matches)
            .groupBy("features")
            .agg(top_k.alias("neighbours"))
        )
        predictions = truncate_lineage(
            merged.withColumn("prediction", _majority_vote(F.col("neighbours.label")))
        )
        max_broadcast_rows = _MAX_BROADCAST_VALUES // (spec.width + 3 * k)
        return look_up(examples, predictions, "features", max_broadcast_rows)

    return classify


def _build_kd_tree(points: DataFrame, width: int, k: int) -> KDTree:
    num_points = points.count()
    cells_for_parallelism = min(
        4 * parallelism(points.sparkSession), num_points // _MIN_CELL_POINTS
    )
    target_cells = max(num_points * width // _CELL_VALUES, cells_for_parallelism, 1)
    sample_size = min(target_cells * _SAMPLES_PER_CELL, _MAX_SAMPLED_VALUES // width)
    sample_table = (
        points.select("features")
        .sample(min(1.0, sample_size / max(num_points, 1)), seed=0)
        .toArrow()
    )
    sample = _to_feature_matrix(sample_table["features"])
    return KDTree.around(sample, most=int(1.5 * len(sample) / target_cells), fewest=k)


def _majority_vote(labels: Column) -> Column:
    def sort_key(label: Column) -> Column:
        votes = F.size(F.filter(labels, lambda other: other == label))
        return F.struct((-votes).alias("against"), label.alias("label"))

    return F.array_min(F.transform(labels, sort_key))["label"]


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(features).astype(np.float64)


def _probe_other_cells(cells: KDTree, slack: float, batches: Batches) -> Batches:
    for batch in batches:
        queries = _to_feature_matrix(batch["features"])
        radii = batch["radius"].to_numpy()
        for query_idx, cell_ids in cells.others_within(queries, radii / slack):
            yield pa.record_batch(
                [cell_ids, *batch.take(query_idx).columns], schema=_PROBE_SCHEMA
            )


def _search_cell(
    probes: pa.Table, cell_points: pa.Table, k: int, slack: float
) -> pa.Table:
    """Find the cell's ``k`` nearest points within each probe's search radius."""
    if not probes.num_rows or not cell_points.num_rows:
        return _NEIGHBOURS_SCHEMA.empty_table()
    queries = _to_feature_matrix(probes["features"])
    points = _to_feature_matrix(cell_points["features"])
    ids = cell_points["id"].to_numpy()
    labels = cell_points["label"].to_numpy()
    pairs = _find_candidate_pairs(
        queries, probes["radius"].to_numpy(), points, k, slack
    )

    # Ties can produce an unbounded number of candidates, so keep only a running top k per query.
    nearest = np.full((len(queries), k), -1)
    distances = np.zeros((len(queries), k))
    for query_idx, point_idx in _rebatch_pairs(
        pairs, max(_PAIR_VALUES // points.shape[1], 1)
    ):
        unique_query_idx = np.unique(query_idx)
        rows, ranks = np.nonzero(nearest[unique_query_idx] >= 0)
        query_idx = np.append(query_idx, unique_query_idx[rows])
        point_idx = np.append(point_idx, nearest[unique_query_idx[rows], ranks])
        pair_distances = np.sqrt(
            ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)
        )
        order = np.lexsort((ids[point_idx], pair_distances, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k, ranks = order[ranks < k], ranks[ranks < k]
        nearest[query_idx[top_k], ranks], distances[query_idx[top_k], ranks] = (
            point_idx[top_k],
            pair_distances[top_k],
        )

    is_found = nearest >= 0
    fields = [distances[is_found], ids[nearest[is_found]], labels[nearest[is_found]]]
    matched_idx = np.flatnonzero(is_found[:, 0])
    counts = is_found[matched_idx].sum(axis=1)
    neighbours = to_lists(pa.StructArray.from_arrays(fields, _NEIGHBOUR.names), counts)
    return pa.table(
        [probes["features"].take(matched_idx), neighbours], schema=_NEIGHBOURS_SCHEMA
    )


def _rebatch_pairs(pairs: Iterator[Pairs], batch_size: int) -> Iterator[np.ndarray]:
    """Rebatch pairs into two-row arrays of at most ``batch_size`` columns, merging small batches."""
    buffer, count = [], 0
    for query_idx, candidate_idx in pairs:
        buffer.append(np.stack([query_idx, candidate_idx]))
        count += len(query_idx)
        if count >= batch_size:
            yield from np.array_split(
                np.hstack(buffer), -(-count // batch_size), axis=1
            )
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _find_candidate_pairs(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int, slack: float
) -> Iterator[Pairs]:
    """Yield (query, point) index pairs covering the nearest neighbours, using a local k-d tree."""
    tree = KDTree.around(points, most=_LEAF_POINTS, fewest=k)
    point_idx_by_leaf = dict(_group_by_key(tree.home(points), np.arange(len(points))))
    home_leaves, radii = tree.home(queries), radii.copy()

    def search_leaves(query_idx: np.ndarray, leaf_ids: np.ndarray):
        for leaf, leaf_query_idx in _group_by_key(leaf_ids, query_idx):
            rows, columns, radii[leaf_query_idx] = _close_pairs(
                queries[leaf_query_idx],
                radii[leaf_query_idx],
                points[point_idx_by_leaf[leaf]],
                k,
            )
            yield leaf_query_idx[rows], point_idx_by_leaf[leaf][columns]

    # Nearby queries search the same leaves, so batching them together reduces leaf visits.
    query_order = np.argsort(home_leaves, kind="stable")
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = query_order[start : start + _QUERY_BATCH_SIZE]
        yield from search_leaves(chunk, home_leaves[chunk])
        other_leaf_pairs = tree.others_within(queries[chunk], radii[chunk] / slack)
        for positions, leaf_ids in _rebatch_pairs(other_leaf_pairs, _VISIT_BATCH_SIZE):
            yield from search_leaves(chunk[positions], leaf_ids)


def _close_pairs(queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int):
    """Return candidate pairs for each query's ``k`` nearest points, and the tightened radii.

    Distances come from one matrix product, so every comparison allows for its rounding error.
    """
    queries = queries - points[0]
    points = points - points[0]
    query_norms = (queries**2).sum(axis=1)
    point_norms = (points**2).sum(axis=1)
    sq_distances = queries @ (-2 * points.T)
    sq_distances += point_norms
    tolerance = 1e-10 * (query_norms + point_norms.max())
    sq_radii = radii**2
    # Most queries from outside a leaf have no candidates in it, so prune them early.
    active = np.flatnonzero(
        sq_distances.min(axis=1) + query_norms <= sq_radii + tolerance
    )
    sq_distances = sq_distances[active] + query_norms[active, None]
    if len(points) >= k:
        kth_sq_distance = np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
        sq_radii[active] = np.minimum(
            sq_radii[active], kth_sq_distance + tolerance[active]
        )
    rows, columns = np.nonzero(sq_distances <= (sq_radii + tolerance)[active, None])
    return active[rows], columns, np.sqrt(sq_radii)


def _group_by_key(keys: np.ndarray, values: np.ndarray):
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(values[order], starts[1:]))
