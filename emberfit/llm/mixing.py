"""Weighted mixing of data sources using Sainte-Lague (Webster) apportionment.

Each source's documents are concatenated in a seeded order, repeated up to the allowed number of
epochs, and split into blocks with a fixed word count. The mix is a sequence of one-block slots,
called seats as in apportionment. Each seat is allocated to the source with the highest quotient
``target / (2 * seats already allocated + 1)``. Consecutive seats form shards, so each shard has
integer quotas close to the target proportions. The seed determines which of a source's blocks
fill its seats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.llm.corpus import (
    select_with_id,
    join_decisions,
    quoted,
    sanitized_text,
    word_count,
)
from emberfit.operators.joins import look_up
from emberfit.operators.ordering import random_bits, running_totals
from emberfit.runtime import truncate_lineage, task_count

MAX_BROADCAST_SOURCES = 100_000
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Mix:
    """The sampling plan produced by :func:`mix_sources`.

    ``sources`` has ``source``, ``source_size`` and ``target``. ``pieces`` lists the document slices
    to read for each ``shard`` and ``seat``: ``n_words`` words of ``doc_id`` starting at
    ``first_word``, placed at ``offset`` in the seat's block. All indices are zero-based.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        block_starts = self.pieces.filter(F.col("offset") == 0)
        block_counts = block_starts.groupBy("shard", "source_key").agg(
            F.count("*").alias("blocks")
        )
        return block_counts.join(self.sources, "source_key").select(
            "shard", "source", "blocks"
        )

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per document.

        ``taken`` is the number of words sampled, including repeats.
        """
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_words, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` as many times as it was sampled, rounded to the nearest integer."""
        copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
        copy_counts = (
            self.by_document().select("doc_id", copies).filter(F.col("copies") > 0)
        )
        rows = select_with_id(docs, F.struct(*map(quoted, docs.columns)).alias("row"))
        sampled_rows = join_decisions(rows, copy_counts, "inner")
        return sampled_rows.select(F.inline(F.array_repeat("row", F.col("copies"))))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with ``source`` and ``size`` in words. No other step reads text."""
    word_counts = select_with_id(
        docs, "source", word_count(sanitized_text()).alias("size")
    )
    source = F.max("source").alias("source")
    size = F.max("size").alias("size")
    return truncate_lineage(word_counts.groupBy("doc_id").agg(source, size))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 64,
    min_seats: int = 1000,
    shard_blocks: int = 1 << 16,
    seed: int = 0,
) -> Mix:
    """Build a weighted mix from the output of :func:`compute_document_sizes`.

    ``weights`` has ``source`` and ``weight``. The total budget is ``budget_share`` of all words.
    Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed by weight. Each source meets its target to within about one block, and all its
    documents are sampled once before any is repeated. The block size is ``block_words``, reduced
    as needed to produce ``min_seats`` blocks. A source at its cap is rounded up to whole blocks,
    with a partial last block, so small sources are not rounded down to zero.

    A null source is treated as a regular source. Sources without a positive weight and documents
    without words are never sampled. Ties between quotients are broken by a hash of the source.
    """
    source_key = F.xxhash64(F.col("source").cast("string")).alias("source_key")
    source_sizes = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", source_key)
    )
    positive_weights = weights.filter(F.col("weight") > 0)
    source_weights = positive_weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = truncate_lineage(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    sources = sources.withColumn(
        "target", _capped_target(sources, budget_share, max_repeats)
    )
    n_sources, total_target = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("target"))
    ).first()

    block_words = max(min(block_words, int(total_target // min_seats)), 1)
    target_blocks = F.col("target") / block_words
    is_capped = F.col("target") >= F.col("source_size") * max_repeats
    block_quota = (
        F.when(is_capped, F.ceil(target_blocks)).otherwise(target_blocks).alias("claim")
    )
    source_stats = sources.select("source_key", "source_size", "target", block_quota)
    n_seats = round(source_stats.agg(F.zeroifnull(F.sum("claim"))).first()[0])
    cumulative_sizes = _with_cumulative_size(
        sizes.select("doc_id", source_key, "size"), seed
    )
    documents = truncate_lineage(
        look_up(cumulative_sizes, source_stats, "source_key", MAX_BROADCAST_SOURCES)
    )

    # Every other source loses less than one seat to rounding, so this bounds any source's allocation.
    max_seats = F.ceil("claim") + n_sources
    candidates = _split_into_candidate_blocks(
        documents, max_seats, block_words, max_repeats, seed
    )
    pieces = _allocate_blocks(candidates, n_seats).select(
        _integer_divide(F.col("seat"), shard_blocks).alias("shard"),
        *("seat", "offset", "source_key", "doc_id", "first_word", "n_words"),
    )
    return Mix(sources, documents, pieces)


def _capped_target(sources: DataFrame, budget_share: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: uncapped sources split the remaining budget by weight."""
    cap = (F.col("source_size") * max_repeats).cast("double")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * words_per_weight)
        words_per_weight = (total_words * budget_share - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_cumulative_size(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``end``, the inclusive running word count within each source, in seeded order."""
    sort_key = random_bits(["doc_id"], seed)
    bucket = F.shiftright(sort_key, 64 - _range_count(sizes).bit_length())
    amounts = {"end": F.col("size")}
    order = [sort_key, "doc_id"]
    cumulative_sizes = running_totals(
        sizes, amounts, order=order, bucket=bucket, by=["source_key"]
    )
    return cumulative_sizes.drop("end_total")


def _split_into_candidate_blocks(
    documents: DataFrame,
    max_seats: Column,
    block_words: int,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Return one row per document-block overlap; ``turn`` is the block's sampling order in its source."""
    source_size = F.col("source_size")
    block = F.col("block")

    def get_first_block(epoch: Column | int) -> Column:
        return _integer_divide(epoch * source_size + block_words - 1, block_words)

    # Each epoch starts at a seeded offset into the source's blocks and wraps around.
    epoch = _integer_divide(block * block_words, source_size)
    blocks_in_epoch = get_first_block(epoch + 1) - get_first_block(epoch)
    random_offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source_key", epoch), 2
    )
    sampling_order = get_first_block(epoch) + (block + random_offset) % blocks_in_epoch

    # The last block of an epoch can extend into the next epoch.
    last_epoch = F.least(
        F.ceil(max_seats * block_words / source_size), F.lit(max_repeats - 1)
    )
    end = F.col("epoch") * source_size + F.col("end")
    start = end - F.col("size")
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    overlap_start = F.greatest(start, block * block_words)
    return (
        documents.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block", F.explode(blocks))
        .withColumn("turn", sampling_order)
        .filter(F.col("turn") < max_seats)
        .select(
            *("source_key", "claim", "turn", "doc_id"),
            (overlap_start - block * block_words).alias("offset"),
            (overlap_start - start).alias("first_word"),
            (F.least(end, (block + 1) * block_words) - overlap_start).alias("n_words"),
        )
    )


def _allocate_blocks(pieces: DataFrame, n_seats: int) -> DataFrame:
    """Rank blocks by descending quotient and keep the top ``n_seats``."""
    # The inverse of the quotient, scaled to equal 1 when a source reaches its target.
    progress = (F.col("turn") + 0.5) / F.col("claim")
    ranked = running_totals(
        pieces,
        {"seat": (F.col("offset") == 0).cast("bigint")},
        order=[progress, "source_key", "offset"],
        bucket=F.floor(F.log1p(progress) * _range_count(pieces)),
    )
    return ranked.filter(F.col("seat") <= n_seats).withColumn("seat", F.col("seat") - 1)


def _range_count(df: DataFrame) -> int:
    return _RANGES_PER_TASK * task_count(df.sparkSession)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
