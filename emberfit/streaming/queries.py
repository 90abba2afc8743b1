"""Shared setup for starting streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    ``interval`` sets a processing-time trigger such as ``10 seconds``; without one, the query
    processes all available input and stops. These jobs never drop late data, so their state never
    expires. It is therefore kept off-heap in RocksDB, unless the session configures a state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    )
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
