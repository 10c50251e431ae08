"""Hashes of many parts of a sequence at once, as numpy arrays.

With prefix sums of value * BASE**position, the hash of any part is one
subtraction and one multiplication. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)

#: A 64-bit value for each byte, and which bytes are white space between words.
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _tables(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, for `size` positions at least."""
    global _powers
    while _powers.shape[1] < size:
        n = _powers.shape[1]
        step = np.array([[pow(b, n, 1 << 64)] for b in (_BASE, _INVERSE)], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Parts:
    """Hashes of parts of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.powers = _tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[0, : len(values)], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """One hash for each part from start to before stop."""
        return mix((self.sums[stop] - self.sums[start]) * self.powers[1, start] + (stop - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every part of `size` values, by its start."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.powers[1, :count] + np.uint64(size))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of some bytes; white space parts them."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~SPACE[raw]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """The hash of each word of some bytes."""
    return Parts(BYTE_VALUES[raw]).hash(*word_bounds(raw))
