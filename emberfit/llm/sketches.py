"""Shingle sets and their parity sketches.

A sketch XORs each shingle's hash into one of its cells. Shared shingles cancel out, so the Hamming
distance between two sketches is a lower bound on the size of their sets' symmetric difference.
Sketches with 64-bit cells, called blocks, provide the join keys. Sketches with one-bit cells
prefilter the candidate pairs that share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from emberfit.batches import lengths_to_offsets
from emberfit.hashing import GOLDEN_GAMMA, mix64
from emberfit.llm.words import hash_words, segment_ids, concat_ranges

# Maximum set size (inclusive) of each size band.
BAND_UPPER_BOUNDS = np.unique(np.ceil(1.6 ** np.arange(48)).astype(np.int64))


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: shingle ``width`` in words and Jaccard similarity ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


@dataclass(frozen=True)
class Bands:
    """One entry per set and candidate size band. Pairs are compared in the smaller set's band.

    ``slack`` is the maximum size of the symmetric difference with a matching set in that band, so
    at least one of any ``slack + 1`` of their ``n_blocks`` sketch blocks must be equal.
    """

    owner: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, similarity: Similarity) -> Bands:
        numerator, denominator = similarity.ratio
        min_band = np.searchsorted(
            BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
        )
        band_counts = np.where(
            sizes > 0, np.searchsorted(BAND_UPPER_BOUNDS, sizes) - min_band + 1, 0
        )
        set_idx = segment_ids(band_counts)
        band = concat_ranges(min_band, band_counts)
        upper_bound = BAND_UPPER_BOUNDS[band]
        slack = (
            np.minimum(sizes[set_idx], upper_bound)
            * (denominator - numerator)
            // numerator
        )
        # Use twice the required number of blocks so that the most selective ones can be chosen.
        return cls(
            set_idx,
            band,
            slack,
            2 * (upper_bound * (denominator - numerator) // numerator + 1),
        )


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingle hashes for a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> ShingleSets:
        """Shingle each text. Fewer than ``width`` words yield one shingle; no words yield none."""
        word_hashes, counts = hash_words(texts)
        starts = lengths_to_offsets(counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = word_hashes
        rolling_hashes = padded[: starts[-1]].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def members(self, set_idx: int) -> np.ndarray:
        """Return the shingle hashes of the set at ``set_idx``."""
        return self.hashes[self.offsets[set_idx] : self.offsets[set_idx + 1]]

    def overlap(self, left: int, right: int) -> int:
        """Return the size of the intersection of two sets."""
        return len(
            np.intersect1d(self.members(left), self.members(right), assume_unique=True)
        )

    def blocks(self, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's join key (a hash of band, position and content) and shingle count."""
        sizes = self.sizes[bands.owner]
        block_offsets = lengths_to_offsets(bands.n_blocks)
        hashes = self.hashes[concat_ranges(self.offsets[bands.owner], sizes)]
        # The block index is monotonic in the hash, so each block's shingles are already contiguous.
        block_idx = (hashes >> 33).view(np.int64) * np.repeat(
            bands.n_blocks, sizes
        ) >> 31
        block_sizes = np.bincount(
            block_idx + np.repeat(block_offsets[:-1], sizes),
            minlength=block_offsets[-1],
        )
        prefix_xor = np.bitwise_xor.accumulate(np.append(np.uint64(0), hashes))[
            lengths_to_offsets(block_sizes)
        ]
        positions = concat_ranges(bands.band << 40, bands.n_blocks).view(np.uint64)
        return (
            mix64((prefix_xor[1:] ^ prefix_xor[:-1]) + positions * GOLDEN_GAMMA).view(
                np.int64
            ),
            block_sizes,
        )

    def parity_bits(self) -> np.ndarray:
        """Return a uint64 sketch row per set, with at least 4 bits per shingle of the largest set."""
        n_words = int(self.sizes.max(initial=0)) // 16 + 1
        sketches = np.zeros((len(self.sizes), n_words), np.uint64)
        word_idx = segment_ids(self.sizes) * n_words + (
            (self.hashes >> 6) % n_words
        ).view(np.int64)
        np.bitwise_xor.at(
            sketches.ravel(), word_idx, np.uint64(1) << (self.hashes & 63)
        )
        return sketches
