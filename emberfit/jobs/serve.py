"""Serve prediction requests in batch, routing each to the exported model it specifies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.models.catalog import (
    filter_complete_saves,
    has_weight_table,
    get_latest_saves,
    load_model,
)
from emberfit.models.layers import POOL
from emberfit.models.model import EXPORT
from emberfit.models.network import (
    FULLY_CONNECTED,
    INPUT_MATRICES,
    KINDS,
    POOLED_LAYERS,
)
from emberfit.models.store import ModelStore
from emberfit.operators.joins import look_up
from emberfit.operators.scoring import score, score_by_model
from emberfit.runtime import truncate_lineage, union_all
from emberfit.sources import requests as bodies
from emberfit.sources.quarantine import (
    ValidatedTable,
    apply_checks,
    is_ok,
    write_with_quarantine,
)
from emberfit.specs import DenseSpec, SparseSpec, feature_columns

# Outputs available for each dense model signature. Requests without a signature use the default.
DEFAULT_SIGNATURE = "serving_default"
DETAIL_SIGNATURE = "serving_detail"
SIGNATURES = {
    DEFAULT_SIGNATURE: ["keys", "prediction"],
    DETAIL_SIGNATURE: ["keys", "prediction", "softmax"],
}

# Maps each output name to its response column.
_OUTPUT_COLUMNS = {
    "keys": "example_key",
    "prediction": "prediction",
    "softmax": "probabilities",
}
_RESPONSE_COLUMNS = ("served_version", *_OUTPUT_COLUMNS.values(), "status")
_EXAMPLE_KEY = ("request_id", "pos")
_MAX_BROADCAST_VERSIONS = 100_000


def serve_dense_requests(
    requests: DataFrame,
    saved_models: DataFrame,
    folder: str,
    kinds: Sequence[str] = KINDS,
) -> ValidatedTable:
    """Score JSON requests, writing one response row per example and one row per rejected request.

    An output is null unless it is in the request's signature and passes its output filter.
    Exports whose kind is not in ``kinds`` are treated as unknown models.
    """
    routed = _route_requests(
        bodies.deduplicate_requests(requests, bodies.JSON_ROUTE), saved_models, kinds
    )
    examples = bodies.explode_examples(
        _check_dense(bodies.parse_dense(routed), F.col("width"))
    )
    responses = _with_requested_outputs(_score(examples, saved_models, _EXAMPLE_KEY))
    return write_with_quarantine(
        responses.select(*_EXAMPLE_KEY, *_RESPONSE_COLUMNS, "body"), folder
    )


def serve_sparse_requests(
    requests: DataFrame, saved_models: DataFrame, width: int, folder: str
) -> ValidatedTable:
    """Score sparse (COO) tensor requests over ``width`` feature ids and write all outputs."""
    routed = _route_requests(
        bodies.deduplicate_requests(requests, bodies.SPARSE_ROUTE),
        saved_models,
        FULLY_CONNECTED,
    )
    validated = _check_sparse(
        bodies.parse_sparse(routed, width), F.col("input_width") == width
    )
    responses = _score(bodies.explode_examples(validated), saved_models, _EXAMPLE_KEY)
    return write_with_quarantine(
        responses.select(*_EXAMPLE_KEY, *_RESPONSE_COLUMNS, "body"), folder
    )


def serve_example_requests(
    requests: DataFrame, store: ModelStore, key: Sequence[str], folder: str
) -> ValidatedTable:
    """Write responses for a mix of dense and sparse requests, each holding one parsed example.

    In addition to the ``key`` columns, a request has ``model_name``, ``model_version``,
    ``signature``, ``output_filter``, ``example_key`` and a validation ``status``. It is dense if
    ``features`` is non-null, and sparse otherwise. The store determines how each export is run.
    """
    saved_models = truncate_lineage(store.saves())
    is_dense = F.col("features").isNotNull()
    routed = _route_requests(requests, saved_models, KINDS)
    dense = _check_dense(routed.filter(is_dense), F.size("features"))
    ids_in_range = F.zeroifnull(F.array_max("feature_ids")) < F.col("input_width")
    sparse = _check_sparse(routed.filter(~is_dense), ids_in_range)
    responses = union_all(
        scored.select(*key, "model_name", *_RESPONSE_COLUMNS)
        for scored in (
            _with_requested_outputs(
                _score(dense.drop(*SparseSpec.feature_columns), saved_models, key)
            ),
            _score(sparse.drop(*DenseSpec.feature_columns), saved_models, key),
        )
    )
    return write_with_quarantine(responses, folder)


def _route_requests(
    requests: DataFrame, saved_models: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add the ``model_path``, ``served_version`` and input constraints of each request's export."""

    def build_routes(exports: DataFrame, requested_version: Column) -> DataFrame:
        return exports.filter(F.col("kind").isin(*kinds)).select(
            F.struct("model_name", requested_version.alias("model_version")).alias(
                "_asked"
            ),
            "model_path",
            F.col("model_version").alias("served_version"),
            has_weight_table(saved_models).alias("takes_any_id"),
            *_accepted_input_widths(),
        )

    versioned_routes = build_routes(
        filter_complete_saves(saved_models, EXPORT), F.col("model_version")
    )
    # Null struct fields compare equal in a join, so these routes match requests with no version.
    latest_routes = build_routes(
        get_latest_saves(saved_models, EXPORT), F.lit(None).cast("bigint")
    )
    keyed_requests = requests.withColumn(
        "_asked", F.struct("model_name", "model_version")
    )
    routes = truncate_lineage(versioned_routes.union(latest_routes))
    return look_up(keyed_requests, routes, "_asked", _MAX_BROADCAST_VERSIONS).drop(
        "_asked"
    )


def _accepted_input_widths() -> list[Column]:
    """Derive a model's feature count, pixel count or inputs per time step from tensor shapes."""

    def dim_size(axis: int, *names: str) -> Column:
        tensor = F.get(
            F.filter("tensors", lambda tensor: tensor["tensor_name"].isin(*names)), 0
        )
        return F.get(tensor["shape"], axis)

    pooling_factor = F.when(
        F.col("kind") == "pooled_cnn", POOL ** (2 * POOLED_LAYERS)
    ).otherwise(1)
    hidden_units = F.coalesce(dim_size(1, "fw/w") / 4, dim_size(1, "cand/w"))
    return [
        dim_size(0, *INPUT_MATRICES).alias("input_width"),
        (dim_size(0, "out/w") / dim_size(3, "conv0/w") * pooling_factor).alias(
            "image_width"
        ),
        (dim_size(0, "fw/w", "cand/w") - hidden_units).alias("step_width"),
    ]


def _check_dense(routed: DataFrame, width: Column) -> DataFrame:
    available, requested = _available_and_requested_outputs()
    is_sequence = (width > 0) & (width % F.col("step_width") == 0)
    has_valid_width = (width == F.coalesce("input_width", "image_width")) | is_sequence
    return apply_checks(
        routed,
        unknown_model=F.col("model_path").isNotNull(),
        unknown_signature=available.isNotNull(),
        unknown_output=F.size(F.array_except(requested, available)) == 0,
        wrong_width=width.isNull() | has_valid_width,
    )


def _check_sparse(routed: DataFrame, has_valid_width: Column) -> DataFrame:
    is_known_model = F.col("model_path").isNotNull()
    return apply_checks(
        routed,
        unknown_model=is_known_model,
        wrong_width=F.col("takes_any_id") | has_valid_width,
    )


def _available_and_requested_outputs() -> tuple[Column, Column]:
    """Return the outputs available in a request's signature and the outputs it requests."""
    signature = F.coalesce(F.nullif("signature", F.lit("")), F.lit(DEFAULT_SIGNATURE))
    signature_cases = [
        F.when(signature == name, F.lit(outputs))
        for name, outputs in SIGNATURES.items()
    ]
    available = F.coalesce(*signature_cases)
    has_filter = F.array_size("output_filter") > 0
    return available, F.when(has_filter, F.col("output_filter")).otherwise(available)


def _with_requested_outputs(scored: DataFrame) -> DataFrame:
    _, requested = _available_and_requested_outputs()
    masked_columns = {
        column: F.when(F.array_contains(requested, output), F.col(column))
        for output, column in _OUTPUT_COLUMNS.items()
    }
    return scored.withColumns(masked_columns)


def _score(
    examples: DataFrame, saved_models: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Score with one join per requested weight table and a single pass for all other exports."""
    path = F.col("model_path")
    feature_names = feature_columns(examples)
    examples = examples.withColumn("model_path", F.when(is_ok(), path))
    exports, has_table, table_models = (
        filter_complete_saves(saved_models, EXPORT),
        has_weight_table(saved_models),
        [],
    )
    if (
        feature_names == SparseSpec.feature_columns
        and not exports.filter(has_table).isEmpty()
    ):
        examples = truncate_lineage(examples)
        table_examples = examples.filter(is_ok() & F.col("takes_any_id"))
        table_models = (
            table_examples.select(path, "model_name", "served_version")
            .distinct()
            .collect()
        )
    table_scores = [
        score(
            examples.filter(path == model_path),
            load_model(saved_models, name, version=version),
        )
        for model_path, name, version in table_models
    ]
    if table_scores:
        examples = examples.filter(~is_ok() | ~F.col("takes_any_id"))
    other_scores = score_by_model(examples, exports.filter(~has_table), key)
    return union_all([other_scores.drop(*feature_names), *table_scores])
