"""Vectorised hashes of byte strings inside a text."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for every byte value.
BYTES = mixed(np.arange(256, dtype=np.uint64) + np.uint64(MULTIPLIER))


class Powers:
    """Powers of the hash multiplier and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            step, back = np.uint64(MULTIPLIER), np.uint64(pow(MULTIPLIER, -1, 1 << 64))
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * n, m, np.uint64)]) for m in (step, back))
        return cls.up, cls.down


class Substrings:
    """Hashes of any substrings of some bytes, equal for equal substrings wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = Powers.reach(len(data) + 1)
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTES[data] * up[: len(data)])]

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size, in order."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])
