"""Token and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from emberfit.hashing import GOLDEN_GAMMA, mix64
from emberfit.llm.words import hash_words, segment_ids, concat_ranges

# End-of-text token, also the context of a text's first word. It has no string form, so input
# text cannot spell it.
END_TOKEN_HASH = GOLDEN_GAMMA


def hash_tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and per-text token counts, including end-of-text tokens."""
    word_hashes, counts = hash_words(texts)
    return np.insert(word_hashes, np.cumsum(counts), END_TOKEN_HASH), counts + 1


@dataclass(frozen=True)
class NGrams:
    """Hash ``keys`` of the n-grams ending at each token, with one array per order starting at 1.

    ``exists`` marks the valid n-grams: those that start no earlier than the preceding text's
    end-of-text token.
    """

    keys: list[np.ndarray]
    exists: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, order: int) -> NGrams:
        tokens, lengths = hash_tokens(texts)
        keys = [tokens]
        positions = concat_ranges(0, lengths)
        for _ in range(1, order):
            keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + tokens))
        return cls(
            keys,
            [positions >= context_length - 1 for context_length in range(order)],
            lengths,
        )

    def occurrences(self) -> np.ndarray:
        """Return the keys of all valid n-grams across all orders."""
        return np.concatenate(
            [keys[is_valid] for keys, is_valid in zip(self.keys, self.exists)]
        )

    def owners(self) -> np.ndarray:
        """Return the text index of each n-gram in :meth:`occurrences`."""
        return np.concatenate(
            [segment_ids(self.lengths)[is_valid] for is_valid in self.exists]
        )

    def log_probabilities(
        self,
        get_counts: Callable[[np.ndarray], np.ndarray],
        unigram_total: float,
        prior: float,
    ) -> np.ndarray:
        """Return each text's log10 probability, smoothing each order towards the next lower order."""
        counts = get_counts(self.keys[0])
        probabilities = np.minimum((counts + 0.5) / unigram_total, 1)
        for keys, is_valid in zip(self.keys[1:], self.exists[1:]):
            context_counts = np.roll(counts, 1) * is_valid
            # An n-gram's count cannot exceed that of its prefix or suffix, which rules out many
            # false positives without a lookup.
            counts = np.minimum(counts, context_counts)
            candidates = np.flatnonzero(counts)
            counts[candidates] = np.minimum(
                counts[candidates], get_counts(keys[candidates])
            )
            probabilities = (counts + prior * probabilities) / (context_counts + prior)
        return np.bincount(
            segment_ids(self.lengths), np.log10(probabilities), len(self.lengths)
        )
