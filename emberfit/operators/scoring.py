"""Batch and streaming model inference.

Models are broadcast to executors and applied to Arrow batches, so only the feature columns leave
the JVM. Scoring adds ``logits``, ``probabilities`` and ``prediction`` (the argmax of the logits,
with ties resolved to the lowest class). For regression, the single logit is the predicted value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from emberfit.batches import Batches, map_batches, to_lists
from emberfit.functions.arrays import expand_struct_once
from emberfit.models.inputs import to_inputs
from emberfit.models.model import Model, row_column
from emberfit.models.network import INPUT_MATRICES, input_width, log_softmax, predict
from emberfit.operators.embedding import embed_sum
from emberfit.operators.joins import apply_cogrouped
from emberfit.runtime import ship_library, union_all
from emberfit.specs import feature_columns

# Maximum number of weights to broadcast to each executor: 256 MB in double precision.
MAX_BROADCAST_WEIGHTS = 1 << 25

_ROWS_PER_MODEL_REPLICA = 250_000
_SCORES_SCHEMA = pa.schema(
    {
        "logits": pa.list_(pa.float64()),
        "probabilities": pa.list_(pa.float64()),
        "prediction": pa.int64(),
    }
)


def score(examples: DataFrame, model: Model) -> DataFrame:
    """Score dense or sparse examples; dense rows with null features get null scores.

    If the model has a feature weight table, it is joined rather than broadcast. This drops the two
    feature columns, and the remaining columns must uniquely identify each example.
    """
    if model.feature_weights is not None:
        return _score_with_weight_table(examples, model)
    if sum(tensor.size for tensor in model.tensors.values()) > MAX_BROADCAST_WEIGHTS:
        raise ValueError(
            f"{model.name!r} is too large to broadcast; give it a table of weights"
        )
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    return _with_scores(
        examples, lambda *columns: _score_batch(broadcast_model.value, list(columns))
    )


def score_by_model(
    examples: DataFrame,
    saved_models: DataFrame,
    key: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Score each example with the saved model matching its ``model_path``, or null if unmatched.

    The models are broadcast if their total weight count is at most ``max_broadcast``. Otherwise
    each model is replicated as needed and its examples are distributed across replicas by ``key``.
    """
    if (saved_models.agg(F.sum(_weight_count())).first()[0] or 0) > max_broadcast:
        return _score_cogrouped(examples, saved_models, key)
    broadcast_models = examples.sparkSession.sparkContext.broadcast(
        _models_by_path(saved_models)
    )
    return _with_scores(
        examples,
        lambda paths, *columns: _score_batch_by_model(
            broadcast_models.value, paths, columns
        ),
        "model_path",
    )


def score_with_all_models(
    examples: DataFrame,
    saved_models: DataFrame,
    max_broadcast: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Score every example with every saved model.

    Returns the non-feature columns, ``model_path`` and the scores. Models are broadcast in groups
    of up to ``max_broadcast`` weights, and features are sent to Python once per group.
    """
    feature_cols = feature_columns(examples)
    passthrough_schema = to_arrow_schema(examples.drop(*feature_cols).schema)
    schema = pa.schema(
        [*passthrough_schema, ("model_path", pa.string()), *_SCORES_SCHEMA]
    )

    def score_model_group(paths: list[str]) -> DataFrame:
        models = _models_by_path(saved_models.where(F.col("model_path").isin(paths)))
        broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                passthrough = batch.select(passthrough_schema.names).columns
                inputs = batch.select(feature_cols).columns
                for path, model in broadcast_models.value.items():
                    scores = [
                        pa.repeat(path, len(batch)),
                        *_score_batch(model, inputs).flatten(),
                    ]
                    yield pa.record_batch(passthrough + scores, schema=schema)

        return map_batches(examples, score_batches, schema)

    return union_all(
        map(score_model_group, _broadcast_groups(saved_models, max_broadcast))
    )


def probability_columns(classes: Sequence[int]) -> list[Column]:
    """Return one probability column (``p0``, ``p1``, ...) for each of the given classes."""
    return [
        F.get("probabilities", class_no).alias(f"p{class_no}") for class_no in classes
    ]


def select_binary_predictions(
    scored: DataFrame, *leading_cols: Column | str
) -> DataFrame:
    """Select ``leading_cols`` followed by a binary classifier's ``p1`` and ``prediction``."""
    return scored.select(*leading_cols, *probability_columns([1]), "prediction")


def _weight_count() -> Column:
    return F.aggregate(
        "tensors", F.lit(0), lambda acc, tensor: acc + F.size(tensor["weights"])
    )


def _models_by_path(saved_models: DataFrame) -> dict[str, Model]:
    table = saved_models.toArrow()
    paths = table["model_path"].to_pylist()
    return {path: Model.from_save(table, row_idx) for row_idx, path in enumerate(paths)}


def _broadcast_groups(saved_models: DataFrame, max_weights: int) -> Iterator[list[str]]:
    paths, total_weights = [], 0
    for path, count in saved_models.select(
        "model_path", _weight_count()
    ).toLocalIterator():
        if paths and total_weights + count > max_weights:
            yield paths
            paths, total_weights = [], 0
        paths.append(path)
        total_weights += count
    yield paths


def _with_scores(examples: DataFrame, score_fn, *leading_cols: str) -> DataFrame:
    ship_library(examples.sparkSession)
    score_udf = F.arrow_udf(score_fn, from_arrow_schema(_SCORES_SCHEMA))
    return examples.select(
        "*", expand_struct_once(score_udf(*leading_cols, *feature_columns(examples)))
    )


def _score_batch(model: Model, columns: list[pa.Array]) -> pa.StructArray:
    null_mask = np.zeros(len(columns[0]), bool)
    if len(columns) == 1:
        null_mask = columns[0].is_null().to_numpy(zero_copy_only=False)
        columns = [columns[0].drop_null()]
    logits = predict(
        model.kind, model.tensors, to_inputs(columns, input_width(model.tensors))
    )
    lengths = ~null_mask * logits.shape[1]
    prediction = np.zeros(len(null_mask), np.int64)
    prediction[~null_mask] = logits.argmax(axis=1)
    scores = [
        to_lists(logits.ravel(), lengths, null_mask),
        to_lists(np.exp(log_softmax(logits)).ravel(), lengths, null_mask),
        pa.array(prediction, mask=null_mask),
    ]
    return pa.StructArray.from_arrays(scores, _SCORES_SCHEMA.names)


def _score_batch_by_model(
    models: dict[str, Model], paths: pa.Array, columns
) -> pa.StructArray:
    chunks = [pa.nulls(1, pa.struct(_SCORES_SCHEMA))]
    score_indices = np.zeros(len(paths), np.int64)
    for path in models.keys() & set(paths.unique().to_pylist()):
        row_indices = pc.indices_nonzero(pc.equal(paths, path)).to_numpy()
        score_indices[row_indices] = sum(map(len, chunks)) + np.arange(len(row_indices))
        chunks.append(
            _score_batch(models[path], [column.take(row_indices) for column in columns])
        )
    return pa.concat_arrays(chunks).take(score_indices)


def _score_cogrouped(
    examples: DataFrame, saved_models: DataFrame, key: Sequence[str]
) -> DataFrame:
    input_cols = examples.columns
    feature_cols = feature_columns(examples)
    schema = pa.schema([*to_arrow_schema(examples.schema), *_SCORES_SCHEMA])

    def score_group(rows: pa.Table, saved_model: pa.Table) -> pa.Table:
        scores = pa.nulls(rows.num_rows, pa.struct(_SCORES_SCHEMA))
        if saved_model.num_rows and rows.num_rows:
            columns = [rows[name].combine_chunks() for name in feature_cols]
            scores = _score_batch(Model.from_save(saved_model), columns)
        return pa.table(
            [*rows.select(input_cols).columns, *scores.flatten()], schema=schema
        )

    return apply_cogrouped(
        examples.withColumn("_model", F.coalesce("model_path", F.lit(""))),
        saved_models.withColumnRenamed("model_path", "_model"),
        "_model",
        score_group,
        schema,
        spread_by=key,
        rows_per_call=_ROWS_PER_MODEL_REPLICA,
    )


def _score_with_weight_table(examples: DataFrame, model: Model) -> DataFrame:
    """Join and sum the weights for each example's feature ids, then run the rest of the network."""
    weights_df = model.feature_weights
    matrix_names = [
        name for name in INPUT_MATRICES if row_column(name) in weights_df.columns
    ]
    widths = [len(model.tensors[name.replace("/w", "/b")]) for name in matrix_names]
    embeddings = weights_df.select(
        "feature_no", F.concat(*map(row_column, matrix_names)).alias("row")
    )
    key_cols = [
        name for name in examples.columns if name not in feature_columns(examples)
    ]
    summed = embed_sum(examples, key_cols, embeddings, np.zeros(sum(widths)))
    # The input weights are already applied, so each input layer only selects its slice of the sums.
    selection_matrices = np.hsplit(np.eye(sum(widths)), np.cumsum(widths)[:-1])
    tensors = model.tensors | dict(zip(matrix_names, selection_matrices))
    head = replace(model, tensors=tensors, feature_weights=None)
    return score(summed.withColumnRenamed("embedding", "features"), head).drop(
        "features"
    )
