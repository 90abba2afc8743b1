"""Vectorized CRC-32C over byte ranges. Spark's ``crc32`` and zlib use a different polynomial.

A CRC is linear: it is the XOR of one term per byte, and a term depends only on the byte and on how
many bytes follow it. That turns the usual byte-by-byte loop into table lookups on whole arrays.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from emberfit.batches import lengths_to_offsets

# The reflected Castagnoli polynomial and TFRecord's checksum masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_WORD_BYTES = 8
_ALL_ONES = np.uint32(0xFFFFFFFF)


def masked_crc32c(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute TFRecord masked checksums: the CRC rotated right by 15 bits, plus a constant."""
    crc = crc32c(data, starts, lengths)
    return ((crc >> 15) | (crc << 17)) + np.uint32(_MASK_DELTA)


def crc32c(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the CRC-32C of ``data[start:start + length]`` for each range."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    # Split each range into 8-byte words aligned to its end, zero-padding the first word.
    word_counts = lengths // _WORD_BYTES + 1
    head_bytes = lengths % _WORD_BYTES
    word_offsets = lengths_to_offsets(word_counts)
    words_after = np.repeat(word_offsets[1:] - 1, word_counts) - np.arange(
        word_offsets[-1]
    )
    word_ends = np.repeat(starts + lengths, word_counts) - _WORD_BYTES * words_after
    padded = np.concatenate((np.zeros(_WORD_BYTES, np.uint8), data))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)[word_ends]
    words[word_offsets[:-1]] &= ~(
        np.uint64(2**64 - 1) >> (8 * head_bytes).astype(np.uint64)
    )

    terms = _xor_lookup(_word_table(), words)
    terms[word_offsets[:-1]] ^= _initial_value_terms()[head_bytes]
    terms = _append_zeros(terms, words_after)
    return np.bitwise_xor.reduceat(terms, word_offsets[:-1]) ^ _ALL_ONES


def _xor_lookup(table: np.ndarray, values: np.ndarray, base=0) -> np.ndarray:
    """XOR ``table[position, base + byte]`` over the bytes of each value."""
    value_bytes = values.view(np.uint8).reshape(len(values), -1)
    result = table[0].take(base + value_bytes[:, 0])
    for position in range(1, value_bytes.shape[1]):
        result ^= table[position].take(base + value_bytes[:, position])
    return result


def _append_zeros(terms: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Advance each term by ``word_counts`` zero words, one base-256 digit of the count at a time."""
    for digit_no in range((int(word_counts.max()).bit_length() + 7) // 8):
        digits = (word_counts >> (8 * digit_no)) & 255
        terms = _xor_lookup(_zeros_table(digit_no), terms, 256 * digits)
    return terms


def _append_zero_bytes(registers: np.ndarray, count: int) -> np.ndarray:
    for _ in range(8 * count):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(_POLYNOMIAL))
    return registers


@cache
def _initial_value_terms() -> np.ndarray:
    """Return the contribution of the initial register value after 0 to 7 bytes."""
    return np.array(
        [_append_zero_bytes(_ALL_ONES, count) for count in range(_WORD_BYTES)]
    )


@cache
def _word_table() -> np.ndarray:
    """Build the lookup table of terms for each byte value at each position in the final word."""
    values = np.arange(256, dtype=np.uint32)
    return np.stack(
        [
            _append_zero_bytes(values, _WORD_BYTES - position)
            for position in range(_WORD_BYTES)
        ]
    )


@cache
def _zeros_table(digit_no: int) -> np.ndarray:
    """Build the lookup table that advances a register over zero words.

    Entry ``[position, 256 * n + byte]`` is that register byte after ``n * 256 ** digit_no`` words.
    """
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    if digit_no == 0:
        stride_table = _append_zero_bytes(registers, _WORD_BYTES)
    else:
        stride_table = _zeros_table(digit_no - 1)[:, 256 * 256 :]
    tables = [registers]
    for _ in range(256):
        tables.append(_xor_lookup(stride_table, tables[-1].ravel()).reshape(4, 256))
    return np.hstack(tables)
