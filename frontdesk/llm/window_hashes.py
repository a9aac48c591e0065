"""Hashes of word windows of any length, computed for a whole text at once."""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import xxhash

_SEED = 42
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _all_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number modulo 2**64; sizes are rounded up so that few are ever computed."""
    return _all_powers(base, 1 << max(count, 1024).bit_length())[:count]


class WindowHashes:
    """Hashes of any run of words in a text: polynomials over 64-bit word hashes, read off one running sum."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), np.uint64, self.size)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, self.size), out=self.sums[1:])
        self.scale = _powers(_INVERSE, self.size)

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """One unsigned hash for each window of ``length`` words."""
        return (self.sums[starts + length] - self.sums[starts]) * self.scale[starts]

    def all(self, length: int) -> np.ndarray:
        """The hashes of all windows in order; a shorter text is one window, an empty one has none."""
        length = min(length, self.size)
        if not length:
            return self.sums[:0]
        return (self.sums[length:] - self.sums[:self.size + 1 - length]) * self.scale[:self.size + 1 - length]
