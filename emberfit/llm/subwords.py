"""SentencePiece byte-pair encoding with BPE dropout (Provilkov et al., 2020).

Each word's candidate merges are applied best score first, with ties going to the leftmost. A hash
of the seed, document, position and merged piece decides whether a merge is skipped, so tokenization
varies with the seed but is deterministic across runs and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberfit.batches import Batches, map_batches
from emberfit.llm.corpus import quoted, select_texts
from emberfit.llm.merges import segment
from emberfit.llm.vocabulary import Vocabulary
from emberfit.llm.words import split_batches
from emberfit.operators.ordering import random_bits

# Keep batches small: merging uses over 100 bytes of memory per input character.
_BATCH_BYTES = 1 << 18


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    vary_by: Sequence[str] = (),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the ``vary_by`` columns and ``token_ids``.

    Each merge is skipped with probability ``dropout``; at 0 the ids match SentencePiece. Rows with
    the same ``doc_id`` and ``vary_by`` values (e.g. an epoch) are tokenized identically. An empty
    text has no ids. Out-of-vocabulary characters use byte fallback, as does U+2581, which would
    otherwise decode to a space, so :func:`decode` restores every text exactly. With ``verify``,
    the same task also decodes the ids and reports in ``lossless`` whether the text round-trips.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    texts_df = select_texts(docs, *vary_by)
    schema = to_arrow_schema(texts_df.drop("text").schema)
    schema = schema.append(pa.field("token_ids", pa.list_(pa.int32())))
    if verify:
        schema = schema.append(pa.field("lossless", pa.bool_()))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BATCH_BYTES):
            texts, keys = batch["text"].to_pylist(), batch["_key"].to_numpy().view(
                np.uint64
            )
            token_ids = segment(broadcast_vocab.value, texts, keys, dropout)
            columns = [*batch.drop_columns(["text", "_key"]).columns, token_ids]
            if verify:
                decoded_texts = (
                    broadcast_vocab.value.spell(ids.values) for ids in token_ids
                )
                columns.append(
                    [decoded == text for decoded, text in zip(decoded_texts, texts)]
                )
            yield pa.record_batch(columns, schema=schema)

    keyed_df = texts_df.withColumn("_key", random_bits(["doc_id", *vary_by], seed))
    return map_batches(keyed_df, encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``; all other columns pass through.

    Control tokens produce no output and invalid UTF-8 bytes become U+FFFD. The text is null if the
    list is null or contains a null or out-of-vocabulary id.
    """
    tokens_df = encoded.withColumn("token_ids", F.col("token_ids").cast("array<int>"))
    tokens_df = tokens_df.select(*map(quoted, tokens_df.drop("text").columns))
    schema = to_arrow_schema(tokens_df.schema).append(pa.field("text", pa.string()))
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = [
                broadcast_vocab.value.spell(token_ids.values)
                for token_ids in batch["token_ids"]
            ]
            yield pa.record_batch([*batch.columns, texts], schema=schema)

    return map_batches(tokens_df, decode_batches, schema)
