"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count ``c`` is quantised to ``1 + floor(log2 c)`` levels, and its key is inserted once per level.
A lookup estimates the count by probing successive levels until the first miss. The level is never
underestimated, and the probability of overestimating it decays geometrically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.batches import flatten_binaries, lengths_to_offsets, to_binaries
from emberfit.hashing import GOLDEN_GAMMA, mix64

# These settings give a false positive rate of about 1 in 80 probes.
BITS_PER_ENTRY = 10
HASHES = 4
# Midpoint of the range of counts at each level.
LEVEL_COUNTS = np.append(0, (3 * 2.0 ** np.arange(62) - 1) / 2)

_MIN_BYTES = 1024
# Placeholder for an empty shard.
_ZERO_BYTE = bytes(1)
_SHARDS_PER_FETCH = 16
# Number of keys probed per chunk, sized to keep their arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15


def key_to_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each key to a shard using its upper 32 bits, so shard ids are monotonic in the key."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def key_to_fingerprint(keys: np.ndarray) -> np.ndarray:
    """Return each key's lower 32 bits, which identify it within its shard."""
    return keys.astype(np.uint32)


def pack_groups(group_ids: np.ndarray, *columns: np.ndarray) -> list:
    """Pack each run of equal ``group_ids`` into one row, encoding columns as uint32 buffers."""
    boundaries = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    packed_columns = (
        to_binaries(column.astype(np.uint32).view(np.uint8), 4 * boundaries)
        for column in columns
    )
    return [group_ids[boundaries[:-1]], *packed_columns]


def unpack_column(column: pa.BinaryArray) -> np.ndarray:
    """Decode a column from :func:`pack_groups` into a flat uint32 array."""
    content, offsets = flatten_binaries(column)
    return content[offsets[0] : offsets[-1]].view(np.uint32)


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
    """Build one shard's bit array from distinct fingerprints, sized for their total entries."""
    levels = np.frexp(counts)[1]
    n_bits = 8 * max(int(levels.sum()) * BITS_PER_ENTRY // 8, _MIN_BYTES)
    bits = np.zeros(n_bits, bool)
    for level in range(levels.max(initial=0)):
        fingerprints = fingerprints[levels > level]
        levels = levels[levels > level]
        hashes = _hash_entry(fingerprints, level)
        for _ in range(HASHES):
            bits[_bit_index(hashes, np.uint64(n_bits))] = True
            hashes *= GOLDEN_GAMMA
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """An in-memory filter: concatenated shard ``data``, delimited by byte ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[bytes | None]) -> CountFilter:
        """Build a filter from per-shard bit arrays, where ``None`` denotes an empty shard."""
        shards = [bits or _ZERO_BYTE for bits in shards]
        return cls(
            np.frombuffer(b"".join(shards), np.uint8),
            lengths_to_offsets(list(map(len, shards))),
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count, which is 0 for nearly all unseen keys. Requires all shards."""
        key_indices, unique_keys = pd.factorize(keys)
        levels = self.levels(
            key_to_shard(unique_keys, len(self.offsets) - 1),
            key_to_fingerprint(unique_keys),
        )
        return LEVEL_COUNTS[levels][key_indices]

    def levels(self, shard_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Count the consecutive levels at which each fingerprint is found in its shard."""
        chunks = (
            np.array_split(column, len(fingerprints) // _CHUNK_SIZE + 1)
            for column in (shard_ids, fingerprints)
        )
        return np.concatenate(list(map(self._levels, *chunks)))

    def _levels(self, shard_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        starts = self.offsets[shard_ids]
        n_bits = 8 * (self.offsets[shard_ids + 1] - starts).view(np.uint64)
        levels, active_indices = np.zeros(len(fingerprints), np.uint8), np.arange(
            len(fingerprints)
        )
        for level in range(len(LEVEL_COUNTS) - 1):
            hashes = _hash_entry(fingerprints, level)
            is_set = np.ones(len(fingerprints), np.uint8)
            for _ in range(HASHES):
                bit_index = _bit_index(hashes, n_bits)
                is_set &= self.data.take(starts + (bit_index >> 3)) >> (
                    bit_index.astype(np.uint8) & 7
                )
                hashes *= GOLDEN_GAMMA
            if not len(hits := np.flatnonzero(is_set.view(bool))):
                break
            active_indices, fingerprints, starts, n_bits = (
                array[hits] for array in (active_indices, fingerprints, starts, n_bits)
            )
            levels[active_indices] = level + 1
        return levels


@dataclass(frozen=True)
class StoredFilter:
    """A filter stored as a DataFrame of ``shard`` and ``bits``. Empty shards are omitted."""

    shards: DataFrame
    n_shards: int
    n_bytes: int

    def fetch(self) -> CountFilter:
        """Collect the shards in batches, so the driver never holds more than one full copy."""
        sizes = np.full(self.n_shards, len(_ZERO_BYTE))
        for shard, size in self.shards.select("shard", F.length("bits")).collect():
            sizes[shard] = size
        offsets = lengths_to_offsets(sizes)
        data = np.zeros(offsets[-1], np.uint8)
        for batch_start in range(0, self.n_shards, _SHARDS_PER_FETCH):
            in_batch = F.col("shard").between(
                batch_start, batch_start + _SHARDS_PER_FETCH - 1
            )
            for shard, bits in self.shards.where(in_batch).collect():
                data[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                    bits, np.uint8
                )
        return CountFilter(data, offsets)


def _hash_entry(fingerprints: np.ndarray, level: int) -> np.ndarray:
    return mix64(fingerprints.astype(np.uint64) | np.uint64(level + 1 << 32))


def _bit_index(hashes: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * n_bits >> 32).view(np.int64)
