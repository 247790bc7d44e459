"""Word shingles of a text as 64-bit hashes.

A text is read as UTF-8 bytes: A-Z become lower case and words are the runs between ASCII
white space. A shingle is five words in a row; a shorter text is one shingle, and a text
without words has none.
"""

from __future__ import annotations

import numpy as np

from possum.llm.hashing import mix, running_sums, substring_hashes

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PLACE = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    data = np.frombuffer((text or b"").lower(), dtype=np.uint8)
    gaps = np.flatnonzero(_SPACE[data])
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
    real = ends > starts
    starts, ends = starts[real], ends[real]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = mix(substring_hashes(running_sums(data), starts, ends))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for j in range(width):
        total += words[j:j + count] * _PLACE[j]
    return distinct(mix(total))
