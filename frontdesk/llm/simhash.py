"""SimHash fingerprints: one 64-bit number per text whose bits follow the majority of its shingle hashes."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

HASH_SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)
_LANE_ROWS = 255


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by spaces; a shorter text is one run, an empty one none."""
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    count = max(1, len(words) - width + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64, count)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first.

    Eight one-byte counters share a 64-bit number, so a block of 255 hashes is summed without overflow.
    """
    counts = np.zeros((8, 8), np.int64)
    if len(hashes):
        starts = np.arange(0, len(hashes), _LANE_ROWS)
        for shift in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LOW_BITS, starts)
            counts[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(hashes: np.ndarray) -> int:
    """The SimHash as a signed 64-bit number: a bit is 1 if it is set in over half the hashes."""
    bits = 2 * bit_counts(hashes) > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])
