"""Parse prediction service request bodies into one row per example.

A request is accepted or rejected as a whole. The parsers add ``status`` and an ``examples`` array,
which :func:`explode_examples` expands into rows after validation. Parsing never shuffles, and all
functions also support streaming DataFrames.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberfit.batches import Batches, map_batches
from emberfit.functions.arrays import (
    all_between,
    all_finite,
    all_present,
    bind,
    is_valid_class,
)
from emberfit.functions.text import parse_integer, parse_numbers
from emberfit.sources.quarantine import (
    first_failed_check,
    is_ok,
    mask_columns_by_status,
)
from emberfit.specs import DenseSpec

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp, route string, model_name string, model_version bigint, "
    "signature string, output_filter array<string>, body string"
)

JSON_ROUTE = "predict_json"
TEXT_ROUTE = "predict_text"
SPARSE_ROUTE = "predict_sparse"
TRAINING_ROUTE = "online_train"

# JSON body fields, spelled exactly as the service's clients send them.
_DENSE_BODY_SCHEMA = "key: array<double>, features: array<array<float>>"
_SPARSE_BODY_SCHEMA = (
    "keys: array<bigint>, indexs: array<array<bigint>>, ids: array<bigint>, "
    "values: array<float>, shape: array<bigint>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Filter requests to the given routes and deduplicate them by ``request_id``.

    Streaming state is unbounded: a retry may arrive at any time, so ids can never expire.
    """
    requests = requests.where(F.col("route").isin(*routes))
    if requests.isStreaming:
        # Spark only deduplicates before the shuffle in batch queries. Without this step, an entire
        # retry storm would be shuffled to the single task that holds the request's state.
        requests = map_batches(
            requests, _deduplicate_within_batches, to_arrow_schema(requests.schema)
        )
    return requests.dropDuplicates(["request_id"])


def parse_dense(requests: DataFrame) -> DataFrame:
    """Parse JSON or text bodies, by route, into examples with ``example_key`` and ``features``.

    JSON bodies have parallel ``key`` and ``features`` arrays. Text bodies have semicolon-delimited
    rows of comma-separated values, and no keys. All rows in a request must have the same ``width``,
    which is added as a column.
    """
    is_text = F.col("route") == TEXT_ROUTE
    json = F.col("_json")
    keys, rows = json["key"], F.col("_rows")
    parsed = (
        requests.withColumn(
            "_json", F.when(~is_text, _parse_json_body(_DENSE_BODY_SCHEMA))
        )
        .withColumn(
            "_rows",
            F.when(is_text, _parse_text_rows(parse_numbers)).otherwise(
                json["features"]
            ),
        )
        .withColumn("width", F.array_size(F.get(rows, 0)))
    )
    status = first_failed_check(
        unreadable_body=rows.isNotNull() & (is_text | keys.isNotNull()),
        bad_key=is_text | all_finite(keys),
        unequal_lengths=is_text | (F.size(keys) == F.size(rows)),
        bad_feature=F.forall(rows, all_finite),
        uneven_rows=F.forall(
            rows, lambda row: F.size(row) == F.greatest("width", F.lit(1))
        ),
    )
    examples = F.transform(
        rows,
        lambda row, i: F.struct(
            F.get(keys, i).alias("example_key"), row.alias("features")
        ),
    )
    return parsed.withColumns({"status": status, "examples": examples}).drop(
        "_json", "_rows"
    )


def parse_labelled(requests: DataFrame, spec: DenseSpec) -> DataFrame:
    """Parse text bodies into examples with ``features`` and ``label`` (each row's last field)."""

    def parse_example(fields: Column) -> Column:
        features = parse_numbers(F.slice(fields, 1, F.size(fields) - 1))
        label = parse_integer(F.element_at(fields, -1))
        return F.struct(features.alias("features"), label.alias("label"))

    status = first_failed_check(
        unreadable_body=F.col("examples").isNotNull(),
        bad_feature=F.forall("examples", lambda row: all_finite(row["features"])),
        wrong_width=F.forall(
            "examples", lambda row: F.size(row["features"]) == spec.width
        ),
        bad_label=F.forall(
            "examples", lambda row: is_valid_class(row["label"], spec.classes)
        ),
    )
    return requests.withColumn("examples", _parse_text_rows(parse_example)).withColumn(
        "status", status
    )


def parse_sparse(requests: DataFrame, width: int) -> DataFrame:
    """Parse COO tensors into examples with ``example_key``, ``feature_ids`` and ``feature_values``.

    ``shape`` is ``[examples, width]``. ``indexs`` contains one unique coordinate
    ``[example index, position in example]`` per element of ``ids`` and ``values``, in any order.
    """
    json = F.col("_json")
    keys = json["keys"]
    coords = json["indexs"]
    ids = json["ids"]
    values = json["values"]

    def is_valid_coordinate(coord: Column) -> Column:
        in_range = F.get(coord, 0).between(0, F.size(keys) - 1) & (F.get(coord, 1) >= 0)
        return (F.size(coord) == 2) & in_range

    status = first_failed_check(
        unreadable_body=json.isNotNull(),
        bad_key=all_present(keys),
        wrong_shape=json["shape"]
        == F.array(F.size(keys), F.lit(width)).cast("array<bigint>"),
        unequal_lengths=(F.size(coords) == F.size(ids))
        & (F.size(coords) == F.size(values)),
        bad_coordinate=F.forall(coords, is_valid_coordinate),
        repeated_coordinate=_all_distinct(coords),
        bad_id=all_between(ids, 0, width - 1),
        bad_value=all_finite(values),
    )
    checked = requests.withColumn(
        "_json", _parse_json_body(_SPARSE_BODY_SCHEMA)
    ).withColumn("status", status)
    examples = F.when(is_ok(), _group_entries_by_example(keys, coords, ids, values))
    return checked.withColumn("examples", examples).drop("_json")


def explode_examples(parsed: DataFrame) -> DataFrame:
    """Explode valid requests into one row per example, with a 0-based ``pos``.

    Each invalid request produces a single row that keeps its ``body`` for quarantine.
    """
    masked = mask_columns_by_status(parsed, ["examples"], raw="body")
    rows = masked.select("*", F.posexplode_outer("examples").alias("pos", "_example"))
    rows = rows.where(F.col("pos").isNotNull() | ~is_ok())
    return rows.select("*", "_example.*").drop("examples", "_example")


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


def _parse_json_body(fields_ddl: str) -> Column:
    """Parse the body into a struct, returning null unless it is exactly one JSON object."""
    # ``from_json`` ignores trailing content after the first value. To detect it, wrap the body in
    # an array with a sentinel it cannot forge, and require that sentinel to be the next element.
    sentinel = F.md5("body")
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    objects = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_body(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == sentinel),
            F.get(parsed, 0),
        )

    return bind(objects, unwrap_body)


def _parse_text_rows(parse_fields) -> Column:
    rows = F.transform(F.split("body", ";"), lambda row: F.split(row, ","))
    return F.transform(rows, parse_fields)


def _all_distinct(coords: Column) -> Column:
    # Cast to strings so Spark hashes the coordinates; arrays would be compared pairwise.
    return F.size(F.array_distinct(coords.cast("array<string>"))) == F.size(coords)


def _group_entries_by_example(
    keys: Column, coords: Column, ids: Column, values: Column
) -> Column:
    """Group entries by sorting them with a marker before each example and splitting on markers."""

    def build_entry(
        example_index: Column, position: Column, source_index: Column
    ) -> Column:
        return F.struct(
            example_index.alias("example"),
            position.alias("place"),
            source_index.alias("source"),
        )

    def split_at_markers(indices: Column, starts: Column) -> Column:
        def build_example(key: Column, i: Column) -> Column:
            entry_indices = F.slice(
                indices, starts[i] + 2, starts[i + 1] - starts[i] - 1
            )
            return F.struct(
                key.alias("example_key"),
                F.transform(entry_indices, lambda index: ids[index]).alias(
                    "feature_ids"
                ),
                F.transform(entry_indices, lambda index: values[index]).alias(
                    "feature_values"
                ),
            )

        return F.transform(keys, build_example)

    def find_markers(indices: Column) -> Column:
        return F.array_compact(
            F.transform(indices, lambda index, i: F.when(index < 0, i))
        )

    entries = F.transform(coords, lambda coord, i: build_entry(coord[0], coord[1], i))
    markers = F.transform(
        F.sequence(F.lit(0), F.size(keys)),
        lambda i: build_entry(i, F.lit(-1), F.lit(-1)),
    )
    return bind(
        F.sort_array(F.concat(entries, markers))["source"],
        lambda indices: bind(
            find_markers(indices), lambda starts: split_at_markers(indices, starts)
        ),
    )
