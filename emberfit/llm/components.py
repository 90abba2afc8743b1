"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.llm.grouping import with_group_aggregates
from emberfit.runtime import truncate_lineage


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``id_pairs`` has two id columns, in either order; duplicate edges and self-loops are ignored. No
    step increases the edge count or collects a node's neighbours, and long chains shrink
    geometrically.
    """
    edges = _canonicalize_edges(id_pairs.toDF("node", "other"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("doc_id", "component_id")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return truncate_lineage(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_id = F.min(F.least("node", "other")).alias("smallest")
    neighbours = with_group_aggregates(_symmetrize_edges(edges), ["node"], min_id)
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return truncate_lineage(
        larger_neighbours.select("other", "smallest").toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["node"], F.min("other").alias("smallest")
    )
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        smaller_neighbours.select(source_node, "smallest").toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_inner = (F.count("*") > 1) & (F.min("other") < F.col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )
