"""Exact Jaccard self-join on word shingles, using parity sketches (after Arasu et al., 2006).

A link is a pair of documents whose Jaccard similarity meets the threshold.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. By the pigeonhole principle, linked sets match in at least one sketch block. Most documents
   share none of their densest blocks with another document and are pruned.
3. The remaining candidates are joined on their rarest blocks, which keeps boilerplate out of the
   join keys.
4. Buckets are never expanded into pairs. Documents that share keys are packed into clusters of
   bounded size (the ``flock`` column). A task filters one cluster, or the members of two clusters
   that share a bucket, by Hamming distance, then verifies the remaining pairs on the shingle sets.

No step introduces false negatives, barring a collision of 64-bit shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import Batches, map_batches, lengths_to_offsets
from emberfit.llm.checkpoints import checkpoint_and_free_shuffles
from emberfit.llm.components import connected_components
from emberfit.llm.corpus import drop_documents, select_texts
from emberfit.llm.grouping import (
    drop_singleton_groups,
    prefilter_by_ids,
    with_group_aggregates,
)
from emberfit.llm.sketches import Bands, ShingleSets, Similarity
from emberfit.llm.words import segment_ids, concat_ranges, split_batches

MAX_CLUSTER_DOCUMENTS = 4096
MAX_CLUSTER_SHINGLES = 1 << 20

_LONG = pa.int64()
_SET_SUMMARY_SCHEMA = pa.schema(
    {"doc_id": _LONG, "n_shingles": _LONG, "n_keys": _LONG, "set": pa.binary()}
)
_KEY_SCHEMA = pa.schema({"key": _LONG, "doc_id": _LONG})
_BLOCK_SCHEMA = pa.schema(
    {"key": _LONG, "doc_id": _LONG, "band": _LONG, "spare": _LONG}
)
_LINK_SCHEMA = pa.schema({"left_id": _LONG, "right_id": _LONG, "jaccard": pa.float64()})


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The full self-join result, without expanding identical shingle sets into pairs.

    ``classes`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set.
    ``links`` has every linked pair of classes: ``left_id`` < ``right_id``, and ``jaccard``.
    """

    classes: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links``, the number of other linked documents."""
        class_sizes = self.classes.groupBy(F.col("class_id").alias("other")).count()
        edges = self.links.select("left_id", "right_id")
        symmetric_edges = edges.union(edges.select("right_id", "left_id")).toDF(
            "class_id", "other"
        )
        neighbor_sizes = symmetric_edges.join(class_sizes, "other").select(
            "class_id", "count"
        )
        members = self.classes.select("doc_id", "class_id", F.lit(1).alias("count"))
        combined = members.unionByName(neighbor_sizes, allowMissingColumns=True)
        with_counts = with_group_aggregates(
            combined, ["class_id"], (F.sum("count") - 1).alias("n_links")
        )
        return with_counts.dropna(subset="doc_id").select(
            "doc_id", "class_id", "n_links"
        )


def self_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    flock_size: int = MAX_CLUSTER_DOCUMENTS,
) -> SimilarityJoinResult:
    """Find all similar pairs. A text without words forms a singleton class with no links."""
    return _similarity_join(docs, similarity, flock_size, every_link=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    flock_size: int = MAX_CLUSTER_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. Words are split on
    whitespace, with A to Z lowercased. A text shorter than the shingle width yields one shingle; a
    text without words yields none and remains a singleton. Pairs already known to be connected are
    skipped, so a very large group of near-duplicates takes linear time.
    ``flock_size`` limits the number of documents per task and does not affect the result.
    """
    result = _similarity_join(docs, similarity, flock_size, every_link=False)
    class_edges = result.classes.select("doc_id", "class_id")
    components = connected_components(
        result.links.select("left_id", "right_id").union(class_edges)
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return result.classes.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the smallest-id row per :func:`find_near_duplicate_groups` group, with all columns."""
    groups = find_near_duplicate_groups(docs, similarity)
    return drop_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def _similarity_join(
    docs: DataFrame, similarity: Similarity, flock_size: int, every_link: bool
) -> SimilarityJoinResult:
    texts = select_texts(docs)
    classes = _group_identical_sets(texts, similarity)
    candidates = checkpoint_and_free_shuffles(
        _find_candidate_documents(texts, classes, similarity)
    )
    candidate_texts = prefilter_by_ids(texts, candidates).join(candidates, "doc_id")
    candidates = checkpoint_and_free_shuffles(
        candidate_texts.dropDuplicates(["doc_id"])
    )

    keys = checkpoint_and_free_shuffles(_rarest_blocks(candidates, similarity))
    clusters = checkpoint_and_free_shuffles(
        _build_clusters(keys, candidates, flock_size)
    )
    # Add each leader to all of its clusters, so its near-duplicates need no pairwise comparison.
    leaders = clusters.select("flock", F.col("leader").alias("doc_id"))
    members = clusters.select("flock", "doc_id").union(leaders).distinct()
    members = members.withColumns({"other": F.col("flock"), "label": F.col("doc_id")})
    intra_cluster_links = checkpoint_and_free_shuffles(
        _compare(members, candidates, similarity, every_link)
    )

    links_by_doc = intra_cluster_links.where(F.lit(not every_link)).groupBy(
        F.col("right_id").alias("doc_id")
    )
    labelled = clusters.join(
        links_by_doc.agg(F.min("left_id").alias("label")), "doc_id", "left"
    )
    labelled = labelled.select(
        "doc_id", "flock", F.coalesce("label", "doc_id").alias("label")
    )
    candidate_clusters = _find_candidate_clusters(
        checkpoint_and_free_shuffles(
            keys.select("key", "doc_id").join(labelled, "doc_id")
        )
    )
    inter_cluster_links = _compare(
        candidate_clusters, candidates, similarity, every_link
    )
    links = intra_cluster_links.unionByName(inter_cluster_links)
    return SimilarityJoinResult(
        classes.drop("n_keys"),
        checkpoint_and_free_shuffles(links.distinct()) if every_link else links,
    )


def _group_identical_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def summarize_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.width)
            bands = Bands.of(sets.sizes, similarity)
            n_keys = np.bincount(bands.owner, bands.slack + 1, len(batch)).astype(
                np.int64
            )
            digests = [
                xxhash.xxh3_128_digest(sets.members(row)) for row in range(len(batch))
            ]
            yield pa.record_batch(
                [batch["doc_id"], sets.sizes, n_keys, digests],
                schema=_SET_SUMMARY_SCHEMA,
            )

    summaries = checkpoint_and_free_shuffles(
        map_batches(texts, summarize_sets, _SET_SUMMARY_SCHEMA).dropDuplicates(
            ["doc_id"]
        )
    )
    non_empty = summaries.where(F.col("n_shingles") > 0).select("doc_id", "set")
    duplicates = drop_singleton_groups(
        non_empty, ["set"], F.min("doc_id").alias("class_id")
    )
    joined = summaries.join(duplicates.select("doc_id", "class_id"), "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return checkpoint_and_free_shuffles(
        joined.select("doc_id", "n_shingles", "n_keys", class_id)
    )


def _find_candidate_documents(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return representatives sharing one of their ``slack + 1`` densest blocks with another id."""

    def extract_densest_blocks(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.width)
            bands = Bands.of(sets.sizes, similarity)
            keys, shingle_counts = sets.blocks(bands)
            order = np.argsort(
                (segment_ids(bands.n_blocks) << 32) - shingle_counts, kind="stable"
            )
            selected = order[
                concat_ranges(lengths_to_offsets(bands.n_blocks)[:-1], bands.slack + 1)
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy()[bands.owner], bands.slack + 1
            )
            yield pa.record_batch([keys[selected], doc_ids], schema=_KEY_SCHEMA)

    id_bounds = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    bounds_by_key = (
        map_batches(texts, extract_densest_blocks, _KEY_SCHEMA)
        .groupBy("key")
        .agg(*id_bounds)
    )
    unshared_counts = (
        bounds_by_key.where(F.col("doc_id") == F.col("last")).groupBy("doc_id").count()
    )
    representatives = classes.where(F.col("doc_id") == F.col("class_id")).join(
        unshared_counts, "doc_id", "left"
    )
    return representatives.where(F.zeroifnull("count") != F.col("n_keys")).select(
        "doc_id", "n_shingles"
    )


def _rarest_blocks(suspects: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``key`` and ``doc_id`` for shared blocks among each sketch's ``slack + 1`` rarest.

    All sketches use the same block ordering, so two linked sketches both keep their first matching
    block. A block's ``leader`` is the smallest id that contains it, and each document is assigned
    the most frequent leader among its shared blocks.
    """

    def extract_blocks(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.width)
            bands = Bands.of(sets.sizes, similarity)
            doc_ids = batch["doc_id"].to_numpy()[bands.owner]
            band_columns = doc_ids, bands.band, bands.n_blocks - bands.slack - 1
            block_columns = [
                np.repeat(column, bands.n_blocks) for column in band_columns
            ]
            yield pa.record_batch(
                [sets.blocks(bands)[0], *block_columns], schema=_BLOCK_SCHEMA
            )

    blocks = map_batches(suspects, extract_blocks, _BLOCK_SCHEMA)
    shared_blocks = drop_singleton_groups(
        blocks, ["key"], F.min("doc_id").alias("leader")
    )
    most_frequent_leader = F.mode("leader", deterministic=True).over(
        Window.partitionBy("doc_id")
    )
    shared_blocks = shared_blocks.repartition("doc_id").withColumn(
        "leader", most_frequent_leader
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("group_size"), "key"
    )
    ranked = shared_blocks.withColumn("rank", F.row_number().over(frequency_window))
    return ranked.where(F.col("rank") > F.col("spare")).select(
        "key", "doc_id", "leader"
    )


def _build_clusters(keys: DataFrame, suspects: DataFrame, flock_size: int) -> DataFrame:
    """Group documents by leader and split each group into clusters of bounded size."""
    doc_leaders = keys.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    with_sizes = checkpoint_and_free_shuffles(
        doc_leaders.join(suspects.select("doc_id", "n_shingles"), "doc_id")
    )
    totals = with_group_aggregates(
        with_sizes, ["leader"], F.sum("n_shingles").alias("load")
    )
    n_clusters = F.ceil(
        F.greatest(
            F.col("group_size") / flock_size, F.col("load") / MAX_CLUSTER_SHINGLES
        )
    )
    cluster_id = F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), n_clusters))
    return totals.select("doc_id", "leader", cluster_id.alias("flock"))


def _find_candidate_clusters(members: DataFrame) -> DataFrame:
    """Pair each document with the ``other`` clusters where a shared bucket may yield a new match.

    Documents with the same ``label`` are known to be connected. Those with their bucket's smallest
    label are flagged ``settled`` and only need to be compared with documents that are not.
    """
    needs_comparison = (F.min("flock") != F.max("flock")) & (
        F.min("label") != F.max("label")
    )
    aggregates = F.min("label").alias("smallest"), needs_comparison.alias("is_open")
    members = with_group_aggregates(
        members, ["key"], *aggregates, having=F.col("is_open")
    )
    has_min_label = (F.col("label") == F.col("smallest")).alias("settled")
    members = checkpoint_and_free_shuffles(
        members.select("key", "doc_id", "flock", "label", has_min_label)
    )

    by_key_and_cluster = members.groupBy("key", F.col("flock").alias("other"))
    join_flags = F.when(F.bool_and("settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    target_clusters = by_key_and_cluster.agg(join_flags.alias("sought_by")).withColumn(
        "settled", F.explode("sought_by")
    )
    candidates = members.join(target_clusters, ["key", "settled"]).where(
        F.col("flock") != F.col("other")
    )
    return candidates.select("doc_id", "label", "flock", "other").distinct()


def _compare(
    visits: DataFrame, suspects: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Find links for each cluster pair in ``visits``; a self-pair yields intra-cluster links."""

    def compare_group(group: pa.Table) -> pa.Table:
        return _find_links_in_group(group.sort_by("doc_id"), similarity, every_link)

    group_keys = {
        "low": F.least("flock", "other"),
        "high": F.greatest("flock", "other"),
    }
    with_texts = visits.join(suspects.select("doc_id", "text"), "doc_id").withColumns(
        group_keys
    )
    return with_texts.groupBy(*group_keys).applyInArrow(
        compare_group, from_arrow_schema(_LINK_SCHEMA)
    )


def _find_links_in_group(
    group: pa.Table, similarity: Similarity, every_link: bool
) -> pa.Table:
    """Return all links if ``every_link``, else edges from labels to their component's minimum."""
    ids, cluster_ids, other_cluster_ids = (
        group[name].to_numpy() for name in ("doc_id", "flock", "other")
    )
    labels, (numerator, denominator) = (
        group["label"].to_numpy().copy(),
        similarity.ratio,
    )
    sets = ShingleSets.of(group["text"].combine_chunks(), similarity.width)
    sizes = sets.sizes
    sketches = sets.parity_bits()
    links = []
    for row in range(1, len(ids)):
        candidates = np.flatnonzero(
            (cluster_ids[:row] == other_cluster_ids[row])
            & (labels[:row] != labels[row])
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        is_close = distances * (denominator + numerator) <= (
            sizes[candidates] + sizes[row]
        ) * (denominator - numerator)
        candidates = candidates[is_close]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = sets.overlap(candidate, row)
            union = sizes[candidate] + sizes[row] - overlap
            if overlap * denominator < union * numerator:
                continue
            if every_link:
                links.append(
                    dict(
                        zip(
                            _LINK_SCHEMA.names,
                            (ids[candidate], ids[row], overlap / union),
                        )
                    )
                )
            else:
                min_label, max_label = sorted((labels[candidate], labels[row]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    if every_link:
        return pa.Table.from_pylist(links, _LINK_SCHEMA)
    changed = labels != group["label"].to_numpy()
    edge_columns = (
        labels[changed],
        group["label"].to_numpy()[changed],
        pa.nulls(changed.sum(), pa.float64()),
    )
    return pa.table(list(edge_columns), schema=_LINK_SCHEMA)
