"""Exact token counts and the unigram baseline used to evaluate a language model.

Tokens are identified by 64-bit hashes. Frequent tokens are bounded in number, so their counts are
broadcast. Rare tokens are looked up with a join, where their low frequency prevents skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.batches import Batches, map_batches, to_lists
from emberfit.llm.corpus import select_texts
from emberfit.llm.ngrams import hash_tokens
from emberfit.llm.words import segment_ids, rebatch_arrays, split_batches
from emberfit.runtime import truncate_lineage

MAX_BROADCAST_TOKENS = 1 << 22

_MAX_BUFFERED_TOKENS = 1 << 22

_LONG = pa.int64()
_COUNT_SCHEMA = pa.schema({"token": _LONG, "seen": _LONG})
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_tokens": _LONG,
        "n_known": _LONG,
        "logs": pa.float64(),
        "rare": pa.list_(_LONG),
    }
)


@dataclass(frozen=True)
class TokenCounts:
    """Frequencies of each ``token`` in the training texts (``count``) and all texts (``seen``).

    ``n_tokens`` and ``n_types`` are the total and distinct numbers of training tokens.
    """

    table: DataFrame
    n_tokens: int
    n_types: int
    n_seen: int


def count_tokens(docs: DataFrame, learn_from: Column | None = None) -> TokenCounts:
    """Count word and end-of-text tokens. ``learn_from`` selects training rows (default: all)."""

    def count_partition(batches: Batches) -> Batches:
        token_arrays = (
            hash_tokens(batch["text"])[0] for batch in split_batches(batches)
        )
        for chunk in rebatch_arrays(token_arrays, _MAX_BUFFERED_TOKENS):
            tokens, counts = np.unique(chunk.view(np.int64), return_counts=True)
            yield pa.record_batch([tokens, counts], schema=_COUNT_SCHEMA)

    is_training = F.lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    training_df = map_batches(
        select_texts(docs.where(is_training)), count_partition, _COUNT_SCHEMA
    )
    holdout_df = map_batches(
        select_texts(docs.where(~is_training)), count_partition, _COUNT_SCHEMA
    )
    partial_counts_df = training_df.withColumn("count", F.col("seen")).union(
        holdout_df.withColumn("count", F.lit(0))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "seen"))
    counts_df = truncate_lineage(partial_counts_df.groupBy("token").agg(*sum_exprs))
    totals = counts_df.agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.sum("seen")
    ).first()
    return TokenCounts(counts_df, *(total or 0 for total in totals))


def unigram_scores(
    docs: DataFrame,
    counts: TokenCounts,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_tokens``, ``n_known`` and ``base_score``.

    The score sums ``log10((count + 0.5) / (n_tokens + 0.5 * (n_types + 1)))`` over the text's words
    and end-of-text token, using the totals in ``counts``. An empty text has only the end token.
    """
    frequent_df = counts.table.where(
        F.col("seen") > counts.n_seen // max_broadcast_tokens
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_df.select("token", "count").toArrow()
    )

    def score_frequent_tokens(batches: Batches) -> Batches:
        token_index = pd.Index(broadcast_counts.value["token"].to_numpy())
        train_counts = broadcast_counts.value["count"].to_numpy()
        token_weights = np.append(train_counts > 0, 0), np.append(
            np.log10(train_counts + 0.5), 0
        )
        for batch in split_batches(batches):
            tokens, lengths = hash_tokens(batch["text"])
            tokens, doc_indices = tokens.view(np.int64), segment_ids(lengths)
            positions = token_index.get_indexer(tokens)
            n_known, log_sums = (
                np.bincount(doc_indices, weights[positions])
                for weights in token_weights
            )
            rare_tokens = to_lists(
                tokens[positions < 0],
                np.bincount(doc_indices[positions < 0], minlength=len(batch)),
            )
            columns = [
                batch["doc_id"],
                lengths,
                n_known.astype(np.int64),
                log_sums,
                rare_tokens,
            ]
            yield pa.record_batch(columns, schema=_PARTIAL_SCORE_SCHEMA)

    partial_scores_df = truncate_lineage(
        map_batches(select_texts(docs), score_frequent_tokens, _PARTIAL_SCORE_SCHEMA)
    )
    count = F.zeroifnull("count")
    rare_scores_df = (
        partial_scores_df.select("doc_id", F.explode("rare").alias("token"))
        .join(counts.table, "token", "left")
        .groupBy("doc_id")
        .agg(F.count_if(count > 0), F.sum(F.log10(count + 0.5)))
        .toDF("doc_id", "rare_known", "rare_logs")
    )
    max_exprs = (F.max(name).alias(name) for name in ("n_tokens", "n_known", "logs"))
    doc_scores_df = partial_scores_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), *max_exprs
    )

    # Rare tokens were summed once per duplicate row, so divide by the row count.
    n_known = F.col("n_known") + F.zeroifnull("rare_known") / F.col("rows")
    log_sum = F.col("logs") + F.zeroifnull("rare_logs") / F.col("rows")
    log_normalizer = log10(counts.n_tokens + 0.5 * (counts.n_types + 1))
    return doc_scores_df.join(rare_scores_df, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        n_known.cast("bigint").alias("n_known"),
        (log_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
    )
