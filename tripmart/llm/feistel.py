"""Keyed pseudorandom permutation of any size, computed without a lookup table or a sort."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripmart.llm.ragged import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``0 .. size - 1``, determined by ``key``.

    A balanced Feistel network permutes a domain of ``size`` rounded up to a power of four.
    Out-of-range results are fed through it again until they are in range, which takes at most four
    passes on average (cycle-walking; Black and Rogaway, 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each original index to its permuted position."""
        return self._walk(indices, list)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, reversed)

    def _walk(self, values: np.ndarray, order_keys: Callable) -> np.ndarray:
        values = np.array(values, np.int64)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"values must lie from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        round_keys = np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<i8"
        )

        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in order_keys(round_keys):
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values
