"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, without pruning. The filter is sharded by key, with
the shard count scaled to the corpus size, and each shard is built by one task. The filter takes
about two bytes per distinct n-gram and is broadcast if it fits within a size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import Batches, map_batches
from emberfit.llm.checkpoints import checkpoint_and_free_shuffles
from emberfit.llm.corpus import select_texts
from emberfit.llm.count_filter import (
    StoredFilter,
    build_shard,
    key_to_fingerprint,
    pack_groups,
    key_to_shard,
    unpack_column,
)
from emberfit.llm.ngrams import NGrams
from emberfit.llm.probing import CountLookup, map_with_counts
from emberfit.llm.words import rebatch_arrays, split_batches

MAX_BROADCAST_BYTES = 128 << 20

_MAX_BUFFERED_KEYS = 1 << 22

_LONG = pa.int64()
_COUNT_SCHEMA = pa.schema({"shard": _LONG, "marks": pa.binary(), "counts": pa.binary()})
_SHARD_SCHEMA = pa.schema({"shard": _LONG, "bits": pa.binary()})
_SCORE_SCHEMA = pa.schema({"doc_id": _LONG, "n_tokens": _LONG, "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram ``counts`` filter, with the total and distinct token counts of the training data."""

    counts: StoredFilter
    order: int
    n_tokens: int
    n_types: int


def fit_language_model(
    docs: DataFrame,
    n_tokens: int,
    n_types: int,
    *,
    order: int = 2,
    ngrams_per_shard: int = 1 << 21,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in ``docs``, including duplicate rows.

    ``n_tokens`` and ``n_types`` come from :func:`emberfit.llm.unigrams.count_tokens`. Counts are
    pre-aggregated map-side, so a frequent n-gram is shuffled at most once per buffer of keys.
    """
    if order < 1:
        raise ValueError("the order is 1 at least")
    n_shards = n_tokens * order // ngrams_per_shard + 1

    def count_ngrams(batches: Batches) -> Batches:
        key_arrays = (
            _extract_ngram_keys(order, batch["text"])
            for batch in split_batches(batches)
        )
        for buffer in rebatch_arrays(key_arrays, _MAX_BUFFERED_KEYS):
            keys, counts = np.unique(buffer, return_counts=True)
            columns = pack_groups(
                key_to_shard(keys, n_shards), key_to_fingerprint(keys), counts
            )
            yield pa.record_batch(columns, schema=_COUNT_SCHEMA)

    counts_by_shard = map_batches(
        select_texts(docs), count_ngrams, _COUNT_SCHEMA
    ).groupBy("shard")
    shards = checkpoint_and_free_shuffles(
        counts_by_shard.applyInArrow(
            _build_shard_batch, from_arrow_schema(_SHARD_SCHEMA)
        )
    )
    n_bytes = shards.agg(F.zeroifnull(F.sum(F.length("bits")))).first()[0]
    return LanguageModel(
        StoredFilter(shards, n_shards, n_bytes), order, n_tokens, n_types
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    prior: float = 500.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_tokens`` and ``score``, the text's log10 probability.

    Tokens are the words plus an end-of-text token, so an empty text has one. Unigrams use add-0.5
    smoothing. Each higher order uses the order below as a Dirichlet prior worth ``prior``
    observations of its context (MacKay and Peto, 1995). An empty model scores every text 0.

    A filter larger than ``max_broadcast_bytes`` is probed in slices, with identical scores. Each
    task then holds about ``part_bytes`` of filter data or text; see :mod:`emberfit.llm.probing`.
    """
    texts, order = select_texts(docs), model.order
    smoothed_total = model.n_tokens + 0.5 * (model.n_types + 1)

    def score_batches(batches: Batches, lookup_counts: CountLookup) -> Batches:
        for batch in split_batches(batches):
            ngrams = NGrams.of(batch["text"], order)
            scores = ngrams.log_probabilities(lookup_counts, smoothed_total, prior)
            yield pa.record_batch(
                [batch["doc_id"], ngrams.lengths, scores], schema=_SCORE_SCHEMA
            )

    if model.counts.n_bytes <= max_broadcast_bytes:
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            model.counts.fetch()
        )
        scores = map_batches(
            texts,
            lambda batches: score_batches(batches, broadcast_filter.value.counts),
            _SCORE_SCHEMA,
        )
    else:
        extract_keys = partial(_extract_ngram_keys, order)
        scores = map_with_counts(
            texts, model.counts, extract_keys, score_batches, _SCORE_SCHEMA, part_bytes
        )
    return scores.dropDuplicates(["doc_id"])


def _extract_ngram_keys(order: int, texts: pa.StringArray) -> np.ndarray:
    return NGrams.of(texts, order).occurrences()


def _build_shard_batch(
    key: tuple[pa.Scalar, ...], tallies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprints = np.zeros(0, np.uint32)
    counts = np.zeros(0)
    pairs = (
        (unpack_column(batch["marks"]), unpack_column(batch["counts"]))
        for batch in tallies
    )
    for buffer in rebatch_arrays(map(np.column_stack, pairs), _MAX_BUFFERED_KEYS):
        fingerprints, inverse = np.unique(
            np.append(fingerprints, buffer[:, 0]), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, buffer[:, 1]))
    yield pa.record_batch(
        [[key[0].as_py()], [build_shard(fingerprints, counts)]], schema=_SHARD_SCHEMA
    )
