"""Deterministic pseudorandom values derived from keys, so any task can reproduce them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hashed_normals(
    keys: np.ndarray, count: int, seed: Sequence[int], limit: float
) -> np.ndarray:
    """Draw ``count`` standard normal values per integer key, truncated to ``[-limit, limit]``."""
    salts = np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)
    states = mix64(keys.astype(np.int64).view(np.uint64))[:, None] + salts
    samples = np.empty(states.shape)
    needs_sample = np.ones(states.shape, bool)
    while needs_sample.any():
        states[needs_sample] = bits = mix64(states[needs_sample] + GOLDEN_GAMMA)
        radius = np.sqrt(-2 * np.log(((bits >> 32) + 1) / 2**32))
        samples[needs_sample] = radius * np.cos(
            bits.astype(np.uint32) * (2 * np.pi / 2**32)
        )
        needs_sample = np.abs(samples) > limit
    return samples
