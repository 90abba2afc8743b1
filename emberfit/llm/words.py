"""Batched conversion of texts to arrays of 64-bit word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.batches import Batches, lengths_to_offsets
from emberfit.hashing import GOLDEN_GAMMA, mix64

BATCH_BYTES = 1 << 20

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r",
    string.ascii_lowercase.encode() + b"     ",
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(batches: Batches, target_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text``, keeping each text whole."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
        for start, stop in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, stop - start)


def rebatch_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into chunks of about ``target_size`` values."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= target_size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order, and the word count of each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    buffer = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b" " * 8]).translate(
        _NORMALIZATION_TABLE
    )
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )

    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_starts))
