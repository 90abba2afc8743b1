"""Distributed lookups against a count filter that is too large to broadcast.

The filter is partitioned into *slices* of consecutive shards and the texts are hash-partitioned
into *bundles*, both of bounded size. Each bundle sends one probe row per slice, containing its
distinct keys for that slice, and receives one result row with a byte per key. A hot key is thus
looked up only once per bundle, and because keys are hashes, load is balanced across slices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.batches import Batches, lengths_to_offsets, to_binaries
from emberfit.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    StoredFilter,
    key_to_fingerprint,
    pack_groups,
    key_to_shard,
    unpack_column,
)
from emberfit.llm.words import split_batches
from emberfit.runtime import ship_library

# Maps an array of keys to their approximate counts.
CountLookup = Callable[[np.ndarray], np.ndarray]

# Slices are replicated so that each replica handles about this many bundles' worth of probes.
_BUNDLES_PER_REPLICA = 4

_LONG, _BYTES = pa.int64(), pa.binary()
_PROBE_SCHEMA = pa.schema(
    {"bundle": _LONG, "slice": _LONG, "shards": _BYTES, "marks": _BYTES}
)
_PROBE_RESULT_SCHEMA = pa.schema({"bundle": _LONG, "slice": _LONG, "levels": _BYTES})


def map_with_counts(
    texts: DataFrame,
    stored_filter: StoredFilter,
    extract_keys: Callable[[pa.StringArray], np.ndarray],
    transform: Callable[[Batches, CountLookup], Batches],
    schema: pa.Schema,
    partition_bytes: int,
) -> DataFrame:
    """Apply ``transform`` to all texts, with a count lookup for the keys from ``extract_keys``.

    ``partition_bytes`` is the target size of each bundle and slice. A slice has at least one shard.
    """
    ship_library(texts.sparkSession)
    n_bundles = (
        texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        // partition_bytes
        + 1
    )
    n_shards = stored_filter.n_shards
    shards_per_slice = min(
        max(n_shards * partition_bytes // max(stored_filter.n_bytes, 1), 1), n_shards
    )

    def get_distinct_keys(bundle: pa.Table) -> np.ndarray:
        batch_keys = [
            extract_keys(batch["text"]) for batch in split_batches(bundle.to_batches())
        ]
        keys = np.sort(np.concatenate(batch_keys))
        return keys[np.append(True, keys[1:] != keys[:-1])]

    def build_probes(bundle: pa.Table) -> pa.Table:
        keys = get_distinct_keys(bundle)
        columns = pack_groups(
            *np.divmod(key_to_shard(keys, n_shards), shards_per_slice),
            key_to_fingerprint(keys),
        )
        return pa.table(
            [pa.repeat(bundle["bundle"][0], len(columns[0])), *columns],
            schema=_PROBE_SCHEMA,
        )

    def transform_bundle(bundle: pa.Table, probe_results: pa.Table) -> pa.Table:
        # The slice index is monotonic in the key, so sorting by slice matches the sorted key order.
        levels = np.frombuffer(
            b"".join(probe_results.sort_by("slice")["levels"].to_pylist()), np.uint8
        )
        key_index = pd.Index(get_distinct_keys(bundle))

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            return LEVEL_COUNTS[levels[key_index.get_indexer(keys)]]

        return pa.Table.from_batches(
            transform(bundle.to_batches(), lookup_counts), schema
        )

    bundles = texts.withColumn(
        "bundle", F.pmod(F.xxhash64("doc_id"), n_bundles)
    ).groupBy("bundle")
    probes = bundles.applyInArrow(build_probes, from_arrow_schema(_PROBE_SCHEMA))
    n_replicas = -(-n_bundles * shards_per_slice // (n_shards * _BUNDLES_PER_REPLICA))
    probe_results = _probe_filter(
        probes, stored_filter, shards_per_slice, n_replicas
    ).groupBy("bundle")
    return bundles.cogroup(probe_results).applyInArrow(
        transform_bundle, from_arrow_schema(schema)
    )


def _probe_filter(
    probes: DataFrame,
    stored_filter: StoredFilter,
    shards_per_slice: int,
    n_replicas: int,
) -> DataFrame:
    def probe_slice(slice_probes: pa.Table, slice_shards: pa.Table) -> pa.Table:
        bits_by_shard = dict(
            zip(slice_shards["shard"].to_pylist(), slice_shards["bits"].to_pylist())
        )
        slice_filter = CountFilter.of(
            [bits_by_shard.get(shard) for shard in range(shards_per_slice)]
        )

        def probe_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            levels = slice_filter.levels(
                unpack_column(batch["shards"]), unpack_column(batch["marks"])
            )
            offsets = lengths_to_offsets(
                pc.binary_length(batch["marks"]).to_numpy() // 4
            )
            columns = [batch["bundle"], batch["slice"], to_binaries(levels, offsets)]
            return pa.record_batch(columns, schema=_PROBE_RESULT_SCHEMA)

        return pa.Table.from_batches(
            map(probe_batch, slice_probes.to_batches()), _PROBE_RESULT_SCHEMA
        )

    slices = stored_filter.shards.select(
        F.call_function("div", F.col("shard"), F.lit(shards_per_slice)).alias("slice"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_replicas - 1))).alias(
            "copy"
        ),
        (F.col("shard") % shards_per_slice).alias("shard"),
        "bits",
    )
    salted_probes = probes.withColumn("copy", F.col("bundle") % n_replicas).groupBy(
        "slice", "copy"
    )
    cogrouped = salted_probes.cogroup(slices.groupBy("slice", "copy"))
    return cogrouped.applyInArrow(probe_slice, from_arrow_schema(_PROBE_RESULT_SCHEMA))
