"""Prefix polynomial hashes over arrays of symbols, as NumPy arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Random values for the 256 bytes, so that similar bytes don't give similar sums.
BYTE_VALUES = np.random.default_rng(2029).integers(1, 1 << 63, 256, dtype=np.uint64)

KEPT_POWERS = 1 << 21  # longer tables are made anew, so that a worker doesn't hold them for good

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_table(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if n > KEPT_POWERS:
        return power_table(BASE, n), power_table(INVERSE, n)
    if len(_powers[0]) < n:
        _powers[:] = power_table(BASE, n), power_table(INVERSE, n)
    return _powers[0][:n], _powers[1][:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all of them."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class PrefixHash:
    """Hash of any range of a symbol array in constant time."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[:-1], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of [start, end); equal ranges have equal hashes wherever they lie."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def grams(self, length: int) -> np.ndarray:
        """Mixed hash of the ``length`` symbols from each position on."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    if len(values) < width:
        return values[:0]
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:-rest], low[rest:]) if rest else low
