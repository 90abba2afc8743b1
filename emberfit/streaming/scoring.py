"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberfit import storage
from emberfit.models.model import Model
from emberfit.operators.scoring import score
from emberfit.sources import requests as bodies
from emberfit.sources.quarantine import ValidatedTable, apply_checks, with_outcome
from emberfit.streaming.queries import start_query

_RESPONSE_COLUMN_TYPES = {
    "request_id": "bigint",
    "pos": "int",
    "example_key": "double",
    "probabilities": "array<double>",
    "prediction": "bigint",
    "status": "string",
    "body": "string",
    "outcome": "string",
}


class RequestScorer:
    """Scores each dense request once, with one model. Responses and rejections commit together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)

    def start(
        self,
        requests_df: DataFrame,
        model: Model,
        num_features: int,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring the JSON and text requests whose rows have ``num_features`` features."""
        deduplicated_df = bodies.deduplicate_requests(
            requests_df, bodies.JSON_ROUTE, bodies.TEXT_ROUTE
        )
        has_valid_width = F.col("width").isNull() | (F.col("width") == num_features)
        validated_df = apply_checks(
            bodies.parse_dense(deduplicated_df), wrong_width=has_valid_width
        )
        responses_df = with_outcome(
            score(bodies.explode_examples(validated_df), model)
        ).select(*_RESPONSE_COLUMN_TYPES)
        writer = responses_df.writeStream.format("parquet").partitionBy("outcome")
        writer = writer.option("path", f"{self._folder}/responses")
        return start_query(self._spark, writer, self._folder, interval)

    def responses(self) -> ValidatedTable:
        """Return one accepted row per scored example and one rejected row per invalid request."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESPONSE_COLUMN_TYPES.items()
        )
        return ValidatedTable(
            self._spark.read.schema(schema).parquet(f"{self._folder}/responses")
        )
