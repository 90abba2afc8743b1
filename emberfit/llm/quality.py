"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on high-quality texts and the other on low-quality texts. The bytes saved
by the high-quality dictionary, per input byte, are calibrated to a probability on held-out labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import Batches, from_matrix, map_batches, to_matrix
from emberfit.llm.corpus import (
    clean_labels,
    sample_with_texts,
    select_texts,
    sanitized_text,
)
from emberfit.llm.logistic import fit_logistic, sigmoid
from emberfit.llm.words import split_batches
from emberfit.operators.ordering import random_bits
from emberfit.runtime import truncate_lineage, ship_library

# Compress in chunks; otherwise back-references into the text itself soon outweigh the dictionary.
CHUNK_BYTES = 2048
CHUNKS_PER_EXAMPLE = 4

_COMPRESSION_LEVEL = 3
# Dictionaries are built from 200-byte segments, scored by their 8-byte substrings (d-mers).
_DICTIONARY_TRAINING_PARAMS = {"k": 200, "d": 8, "level": _COMPRESSION_LEVEL}
# Smoothing term added to each length so that very short texts cannot get extreme scores.
_DAMPING_BYTES = 128
_PENALTIES = np.array([1e-3, 1.0, 1e-2, 1e-2])

_FEATURE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int32(), "x": pa.list_(pa.float64())}
)
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "saving": pa.float64()}
)


@dataclass(frozen=True)
class QualityModel:
    """The (low-quality, high-quality) compression dictionaries and their calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 12_000,
    dictionary_bytes: int = 112_640,
    seed: int = 0,
) -> QualityModel:
    """Fit on up to ``max_examples`` labelled documents (``label`` 1 is high quality, 0 is low).

    Examples are split in half by text hash. One half trains the dictionaries, with up to
    ``CHUNKS_PER_EXAMPLE`` evenly spaced chunks per example; the other is used for calibration. With
    only one class, all scores are biased towards that class. With no examples, all scores are 0.5.
    """
    examples = truncate_lineage(
        sample_with_texts(docs, clean_labels(labels), max_examples, seed)
    )
    is_calibration = random_bits(["text"], seed) < 0
    dictionaries = _build_dictionaries(
        _get_chunks_by_label(examples.filter(~is_calibration)), dictionary_bytes
    )

    def extract_features(batches: Batches) -> Batches:
        for batch, features in _with_features(batches, dictionaries):
            columns = [batch["doc_id"], batch["label"], from_matrix(features)]
            yield pa.record_batch(columns, schema=_FEATURE_SCHEMA)

    calibration_set = map_batches(
        examples.filter(is_calibration), extract_features, _FEATURE_SCHEMA
    ).toArrow()
    calibration_set = calibration_set.sort_by("doc_id")
    features = to_matrix(calibration_set["x"], len(_PENALTIES))
    nonzero_idx = np.nonzero(features)
    weights = fit_logistic(
        *nonzero_idx,
        features[nonzero_idx],
        calibration_set["label"].to_numpy(),
        _PENALTIES,
    )
    return QualityModel(dictionaries, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and underlying compression ``saving``.

    Texts are scored in full. An empty text has zero saving and scores like the shortest examples.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch, features in _with_features(batches, model.dictionaries):
            columns = [
                batch["doc_id"],
                sigmoid(features @ model.weights),
                features[:, 0],
            ]
            yield pa.record_batch(columns, schema=_SCORE_SCHEMA)

    return map_batches(select_texts(docs), score_batches, _SCORE_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, with all columns. Requires no shuffle."""

    @F.arrow_udf("double")
    def score_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_batches)
        for _, features in _with_features(batches, model.dictionaries):
            yield pa.array(sigmoid(features @ model.weights))

    ship_library(docs.sparkSession)
    return docs.filter(F.col("doc_id").isNotNull()).filter(
        score_udf(sanitized_text()) >= min_score
    )


def _get_chunks_by_label(examples: DataFrame) -> list[list[bytes]]:
    """Collect the distinct sampled chunks for labels 0 and 1, ordered by chunk hash."""
    content = F.col("content")
    stride = CHUNK_BYTES * F.ceil(
        F.length(content) / CHUNK_BYTES / CHUNKS_PER_EXAMPLE
    ).cast("int")
    chunks = (
        examples.filter(F.col("text") != "")
        .select("label", F.col("text").cast("binary").alias("content"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(content), stride)))
        .select(
            "label", F.substring(content, F.col("start"), CHUNK_BYTES).alias("piece")
        )
    )
    table = chunks.withColumn("order", F.xxhash64("piece")).toArrow().sort_by("order")
    distinct_chunks = dict.fromkeys(
        zip(table["label"].to_pylist(), table["piece"].to_pylist())
    )
    return [
        [chunk for label, chunk in distinct_chunks if label == target_label]
        for target_label in (0, 1)
    ]


def _build_dictionaries(
    chunks_by_label: list[list[bytes]], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, equally sized so that class imbalance favours neither."""
    size = min(max_bytes, *(sum(map(len, chunks)) // 4 for chunks in chunks_by_label))
    try:
        trained = [
            zstandard.train_dictionary(size, chunks, **_DICTIONARY_TRAINING_PARAMS)
            for chunks in chunks_by_label
        ]
        return tuple(dictionary.as_bytes() for dictionary in trained)
    except zstandard.ZstdError:
        # Not enough training data; fall back to raw-content dictionaries.
        return tuple(
            b"".join(chunks)[: min(4 * size, max_bytes)] for chunks in chunks_by_label
        )


def _with_features(
    batches: Batches, dictionaries: tuple[bytes, bytes]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with its features: saving, inverse length, compression ratio and intercept.

    The extra features put the saving in context: a highly repetitive text compresses well without
    a dictionary, so its saving is as small as that of a neutral text.
    """
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]

    def compute_sizes(text: bytes) -> list[int]:
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        return [
            len(text),
            *(
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ),
        ]

    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        raw_size, bad_dict_size, good_dict_size = np.array(
            [compute_sizes(text) for text in texts], np.float64
        ).T
        damped_size = raw_size + _DAMPING_BYTES
        numerators = (
            bad_dict_size - good_dict_size,
            damped_size - raw_size,
            np.minimum(bad_dict_size, good_dict_size),
            damped_size,
        )
        yield batch, np.column_stack(numerators) / damped_size[:, None]
