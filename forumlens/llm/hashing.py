"""Polynomial prefix hashes of byte strings, vectorised with NumPy.

With prefix sums of the bytes' random values times powers of an odd base (modulo 2**64),
the hash of any substring takes two look-ups. Every function of this module gives the same
hashes in every process.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(0, 1 << 64, (2, 256), dtype=np.uint64)
BASES = _rng.integers(0, 1 << 62, 2, dtype=np.uint64) * np.uint64(4) + np.uint64(3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can order or pick at random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of a base and of its inverse, as far as they have been asked for."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            self.up = np.cumprod(np.append(np.uint64(1), np.full(size - 1, self.base)))
            self.down = np.cumprod(np.append(np.uint64(1), np.full(size - 1, self.inverse)))
        return self.up[:size], self.down[:size]


class PrefixHashes:
    """Hashes of the substrings of one byte array; ``kind`` 0 and 1 are independent."""

    def __init__(self, data: np.ndarray, powers: Powers, kind: int = 0):
        up, self.down = powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[kind][data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the substrings from ``starts`` up to ``ends``; equal strings, equal hashes."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]
