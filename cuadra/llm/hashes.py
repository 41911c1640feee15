"""Hashes of all substrings of a sequence, from one pass over it."""

from __future__ import annotations

import functools

import numpy as np

# Longer sequences are hashed in parts of this length.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    ups = np.full(BLOCK + 1, _BASE, dtype=np.uint64)
    downs = np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any parts of a sequence of at most BLOCK random numbers, one for each kind of element."""

    def __init__(self, numbers: np.ndarray):
        ups, self.downs = _powers()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers * ups[:len(numbers)])])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.downs[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.downs[:n])


def least_places(grams: np.ndarray, span: int) -> np.ndarray:
    """For each ``span`` neighbouring grams, the place of the least; of equal ones, that of the first."""
    low = np.uint64(BLOCK - 1)
    least, width = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    n = len(grams) - span + 1
    return (np.minimum(least[:n], least[span - width:span - width + n]) & low).astype(np.int64)
