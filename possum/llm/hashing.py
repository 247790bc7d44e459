"""64-bit hashes of every substring of a text from one running sum.

With ``sums = running_sums(data)`` the hash of ``data[a:b]`` is
``(sums[b] - sums[a]) * inverse(a)``: equal substrings have equal hashes wherever they stand.
All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.default_rng(20).integers(1, 2**64, size=256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _upto(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(size, 2 * len(_powers[k])), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the bytes before each position, one longer than ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _upto(len(data))[0][:len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``, not yet mixed."""
    return (sums[ends] - sums[starts]) * _upto(len(sums))[1][starts]


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every substring of ``width`` bytes, by its start, not yet mixed."""
    count = len(sums) - width
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    return (sums[width:] - sums[:count]) * _upto(len(sums))[1][:count]
