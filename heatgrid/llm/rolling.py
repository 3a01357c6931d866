"""Hashes of any byte ranges of a text from one pass over it."""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2^64."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _powers[size] = tables
    return _powers[size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread a hash's differences over all its bits, in place."""
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


class RollingHash:
    """Polynomial hashes of ranges of ``data``; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges between starts and ends."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
