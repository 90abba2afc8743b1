"""Vectorised byte-pair encoding (BPE) merges over all words in a batch of texts."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa

from emberfit.batches import lengths_to_offsets, to_lists
from emberfit.hashing import GOLDEN_GAMMA, mix64
from emberfit.llm.vocabulary import NO_MERGE, Vocabulary
from emberfit.llm.words import concat_ranges

# Words are bucketed by length. Words longer than the largest bucket are merged with a heap each.
_WIDTHS = (1, 4, 8, 12, 20, 64)
_NO_MERGE = np.iinfo(np.int32).max
_NONE = -1


def segment(
    vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Return the token ids of each text, with BPE dropout seeded by the text's 64-bit key."""
    texts = [text and f" {text}" for text in texts]
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols = _Symbols(vocabulary, code_points, lengths, keys, dropout)

    # Words are split at boundaries that no token can span, so each can be merged independently.
    starts = np.flatnonzero(symbols.before[:-1] == _NONE)
    sizes = np.diff(starts, append=len(code_points))
    for prev_width, width in pairwise(_WIDTHS):
        in_bucket = (sizes > prev_width) & (sizes <= width)
        symbols.merge_side_by_side(starts[in_bucket], sizes[in_bucket], width)
    for start, size in zip(starts[sizes > _WIDTHS[-1]], sizes[sizes > _WIDTHS[-1]]):
        symbols.merge_by_heap(int(start), int(size))

    unknown_indices = np.flatnonzero(symbols.piece == vocabulary.unknown)
    counts = (symbols.piece != _NONE).astype(np.int64)
    counts[unknown_indices] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[unknown_indices], "right"
    )
    ids = np.repeat(symbols.piece, counts).astype(np.int32)
    fallback_bytes = code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return to_lists(
        ids, np.diff(lengths_to_offsets(counts)[lengths_to_offsets(lengths)])
    )


class _Symbols:
    """Each word's tokens as a doubly linked list, stored in arrays indexed by token start position."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        code_points: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.skipped_below = round(dropout * 2**32)
        self.keys = (
            np.repeat(keys, lengths)
            + concat_ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA
        )
        self.piece = vocabulary.character_ids(code_points)
        self.merged = vocabulary.join(self.piece, np.roll(self.piece, -1))
        self.merged[np.cumsum(lengths)[lengths > 0] - 1] = NO_MERGE
        positions = np.arange(len(code_points))
        is_word_end = self.merged == NO_MERGE
        self.after = np.where(is_word_end, _NONE, positions + 1)
        # The trailing sentinel slot absorbs writes to the missing successor of a word's last token.
        self.before = np.append(_NONE, np.where(is_word_end, _NONE, positions))

    def merge_side_by_side(
        self, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> None:
        """Apply merges in rank order to all words at once, with one column of candidates per word."""
        offsets = np.arange(width, dtype=np.int32)[:, None]
        ranks = self.vocabulary.ranks
        candidates = self.merged[starts + np.minimum(offsets, sizes - 1)]
        priorities = np.where(
            candidates >= 0, ranks[candidates] * width + offsets, _NO_MERGE
        )
        while len(
            active_words := np.flatnonzero(
                (best := priorities.min(axis=0)) != _NO_MERGE
            )
        ):
            offset = best[active_words] % width
            if 2 * len(active_words) < len(starts):
                priorities = priorities.take(active_words, axis=1)
                starts = starts[active_words]
                active_words = np.arange(len(active_words))
            priorities[offset, active_words] = _NO_MERGE
            left = starts[active_words] + offset
            should_merge = self._is_taken(left)
            active_words = active_words[should_merge]
            left = left[should_merge]
            active_starts = starts[active_words]
            priorities[self.after[left] - active_starts, active_words] = _NO_MERGE
            self._merge(left)
            for pair_left, pair_right in (
                (self.before[left], left),
                (left, self.after[left]),
            ):
                valid_pairs = np.flatnonzero(
                    (pair_left != _NONE) & (pair_right != _NONE)
                )
                pair_left = pair_left[valid_pairs]
                merged = self.vocabulary.join(
                    self.piece[pair_left], self.piece[pair_right[valid_pairs]]
                )
                self.merged[pair_left], offset = (
                    merged,
                    pair_left - active_starts[valid_pairs],
                )
                new_priorities = np.where(
                    merged >= 0, ranks[merged] * width + offset, _NO_MERGE
                )
                priorities[offset, active_words[valid_pairs]] = new_priorities

    def merge_by_heap(self, start: int, size: int) -> None:
        """Apply merges in rank order to a single word of any length, using a min-heap."""
        heap = []
        merges = self.vocabulary.merges
        ranks = self.vocabulary.ranks

        def push_candidate(left: int) -> None:
            right = self.after.item(left)
            pair = self.piece.item(left), self.piece.item(right)
            self.merged[left] = merged = (
                NO_MERGE if right == _NONE else merges.get(pair, NO_MERGE)
            )
            if merged >= 0:
                heapq.heappush(heap, (ranks.item(merged), left, merged))

        for left in range(start, start + size):
            push_candidate(left)
        while heap:
            _, left, merged = heapq.heappop(heap)
            is_current = (
                self.piece.item(left) != _NONE and self.merged.item(left) == merged
            )
            if is_current and self._is_taken(slice(left, left + 1))[0]:
                self._merge(left)
                push_candidate(left)
                if left != start:
                    push_candidate(self.before.item(left))

    def _is_taken(self, left: np.ndarray | slice) -> np.ndarray:
        hashes = mix64(self.keys[left] + self.merged[left].view(np.uint64))
        return hashes >> 32 >= self.skipped_below

    def _merge(self, left: np.ndarray | int) -> None:
        right = self.after[left]
        self.piece[left], self.piece[right] = self.merged[left], _NONE
        self.after[left] = successor = self.after[right]
        self.before[successor] = left
