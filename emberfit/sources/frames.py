"""Executor-side reading and writing of the record framing used by TFRecord files and event logs.

A frame consists of the payload length (8 bytes), the length checksum (4), the payload, and the
payload checksum (4), all little-endian. Data after a corrupt frame cannot be trusted.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.batches import (
    byte_ranges,
    flatten_binaries,
    lengths_to_offsets,
    to_binaries,
)
from emberfit.sources.checksum import masked_crc32c
from emberfit.sources.quarantine import (
    BAD_LENGTH_CHECKSUM,
    BAD_PAYLOAD_CHECKSUM,
    OK,
    TRUNCATED,
)

_HEADER = struct.Struct("<QI")
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _HEADER.size
_FRAMING_BYTES = _HEADER_BYTES + _CHECKSUM_BYTES
_SEARCH_BYTES = 1 << 16


@dataclass(frozen=True)
class FrameChunk:
    """Consecutive frames from a file, their sizes, and the ``status`` of the data after them."""

    data: bytes
    sizes: list[int]
    status: str

    @property
    def count(self) -> int:
        return len(self.sizes)

    def head(self, count: int, status: str = OK) -> FrameChunk:
        """Return a chunk containing the first ``count`` frames."""
        return FrameChunk(
            self.data[: sum(self.sizes[:count])], self.sizes[:count], status
        )


def frame(payloads: pa.BinaryArray) -> pa.BinaryArray:
    """Encode each payload as a frame with its length and checksums."""
    data, offsets = flatten_binaries(payloads)
    lengths = np.diff(offsets)
    indices = np.arange(len(offsets))
    return pc.binary_join_element_wise(
        to_binaries(lengths.astype("<u8"), _LENGTH_BYTES * indices),
        to_binaries(_length_checksums(lengths), _CHECKSUM_BYTES * indices),
        payloads,
        to_binaries(
            masked_crc32c(data, offsets[:-1], lengths), _CHECKSUM_BYTES * indices
        ),
        b"",
    )


def read_chunk(
    stream: pa.NativeFile, start: int = 0, stop: int | None = None
) -> FrameChunk:
    """Read the frames that begin in ``[start, stop)``. ``start`` must be a frame boundary.

    Only length checksums are verified here. Use :func:`verify_payload_checksums` for the payloads.
    """
    available = stream.size() - start
    span = available if stop is None else min(stop - start, available)
    data = stream.read_at(min(span + _HEADER_BYTES, available), start)
    sizes, status = _scan_frame_sizes(data, span, available)
    size = sum(sizes)
    if size > len(data):
        data += stream.read_at(size - len(data), start + len(data))
    return FrameChunk(data[:size], sizes, status)


def verify_payload_checksums(chunks: Sequence[FrameChunk]) -> list[FrameChunk]:
    """Truncate each chunk before its first corrupt payload.

    All chunks are verified in one pass, so many small files add no per-file overhead.
    """
    data, starts, stops = _payload_ranges(chunks)
    corrupt = np.flatnonzero(~_checksums_match(data, starts, stops))
    offsets = lengths_to_offsets([chunk.count for chunk in chunks])
    chunk_ids, first_corrupt = np.unique(
        np.searchsorted(offsets, corrupt, "right") - 1, return_index=True
    )
    verified = list(chunks)
    for chunk_id, frame_no in zip(
        chunk_ids, corrupt[first_corrupt] - offsets[chunk_ids]
    ):
        verified[chunk_id] = chunks[chunk_id].head(frame_no, BAD_PAYLOAD_CHECKSUM)
    return verified


def extract_payloads(chunks: Sequence[FrameChunk]) -> pa.BinaryArray:
    """Return the payloads of all frames, in order."""
    return byte_ranges(*_payload_ranges(chunks))


def find_header(stream: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset of the first candidate frame header in ``[start, stop)``, if any."""
    stop = min(stop, stream.size() - _HEADER_BYTES + 1)
    for window_start in range(start, stop, _SEARCH_BYTES):
        offsets = np.arange(min(_SEARCH_BYTES, stop - window_start))
        data = np.frombuffer(
            stream.read_at(len(offsets) + _HEADER_BYTES - 1, window_start), np.uint8
        )
        candidates = np.flatnonzero(
            _checksums_match(data, offsets, offsets + _LENGTH_BYTES)
        )
        if len(candidates):
            return window_start + int(candidates[0])
    return None


def _scan_frame_sizes(data: bytes, span: int, available: int) -> tuple[list[int], str]:
    sizes, offset = [], 0
    while offset < span:
        if offset + _HEADER_BYTES > available:
            return sizes, TRUNCATED
        length, checksum = _HEADER.unpack_from(data, offset)
        if checksum != _length_checksum(length):
            return sizes, BAD_LENGTH_CHECKSUM
        offset += length + _FRAMING_BYTES
        if offset > available:
            return sizes, TRUNCATED
        sizes.append(length + _FRAMING_BYTES)
    return sizes, OK


@lru_cache(maxsize=1 << 16)
def _length_checksum(length: int) -> int:
    return int(_length_checksums(np.array([length], np.uint64))[0])


def _length_checksums(lengths: np.ndarray) -> np.ndarray:
    encoded = lengths.astype("<u8").view(np.uint8)
    count = len(lengths)
    return masked_crc32c(
        encoded, _LENGTH_BYTES * np.arange(count), np.full(count, _LENGTH_BYTES)
    )


def _payload_ranges(
    chunks: Sequence[FrameChunk],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated chunk bytes and the start and stop offsets of each payload."""
    data = np.frombuffer(b"".join(chunk.data for chunk in chunks), np.uint8)
    offsets = lengths_to_offsets([size for chunk in chunks for size in chunk.sizes])
    return data, offsets[:-1] + _HEADER_BYTES, offsets[1:] - _CHECKSUM_BYTES


def _checksums_match(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return whether each byte range matches the checksum stored directly after it."""
    stored = data[stops[:, None] + np.arange(_CHECKSUM_BYTES)].view("<u4").ravel()
    return masked_crc32c(data, starts, stops - starts) == stored
