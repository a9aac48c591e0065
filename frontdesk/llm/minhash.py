"""Short fingerprints of texts whose likeness estimates how many word shingles two texts share.

All shingles are hashed once and dealt into bins, and each bin keeps its least hash.  A bin that got none borrows from
another, which it picks by trying bins in a random order of its own that is the same for all texts.  Of each least hash
only four bits are stored.  Different hashes agree in them once in sixteen times, and ``likeness`` corrects for that.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from frontdesk.llm.window_hashes import WindowHashes

#: Words in a shingle; a shorter text is one shingle.
WIDTH = 5
BINS, BITS = 256, 4
#: After so many tries, a bin takes the first that is filled.
TRIES = 8192


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can serve as a hash."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


@cache
def _bin_numbers() -> np.ndarray:
    return np.arange(BINS, dtype=np.uint64)


@cache
def _tried_bins() -> np.ndarray:
    """The bins that each empty bin tries, in order."""
    return (mixed(np.arange(1, BINS * TRIES + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, TRIES)


def lenders(filled: np.ndarray) -> np.ndarray:
    """For each bin, itself if it is filled, else the filled bin that it borrows from."""
    sources = np.where(filled, np.arange(BINS), -1)
    empty, start, end = (~filled).nonzero()[0], 0, 16
    while len(empty) and start < TRIES:
        tried = _tried_bins()[empty, start:end]
        hits = filled[tried]
        first = hits.argmax(axis=1)
        rows = np.arange(len(empty))
        lucky = hits[rows, first]
        sources[empty[lucky]] = tried[rows, first][lucky]
        empty, start, end = empty[~lucky], end, end * 4
    sources[empty] = filled.argmax()
    return sources


def text_fingerprint(text: bytes | None, width: int = WIDTH) -> str:
    """One hex digit per bin, or an empty string for a text without words.  A-Z count as a-z."""
    hashes = np.sort(mixed(WindowHashes((text or b"").lower().split()).all(width)))
    if not len(hashes):
        return ""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    places = np.minimum(np.searchsorted(hashes, _bin_numbers() << shift), len(hashes) - 1)
    least = hashes[places]
    sources = lenders((least >> shift) == _bin_numbers())
    # Borrowed hashes are mixed with the borrower's number: otherwise one chance agreement would count in many bins.
    digits = mixed(least[sources] + _bin_numbers()) & np.uint64((1 << BITS) - 1)
    return np.packbits(np.unpackbits(digits.astype(np.uint8)[:, None], axis=1)[:, -BITS:]).tobytes().hex()


def fingerprints(text: str | Column, width: int = WIDTH) -> Column:
    """Fingerprints of a text column.  Equal texts have equal ones; null, empty and blank texts an empty string."""
    column = F.col(text) if isinstance(text, str) else text

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: text_fingerprint(value, width), na_action=None)

    return of(column.cast("binary"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The estimated share of shingles that two texts have in common, from 0 to 1, given their fingerprints.

    Two texts without words are alike (1), a text without words and one with words are not (0), and null gives null.
    The standard error is 0.03 at most.
    """
    one, other = (F.col(side) if isinstance(side, str) else side for side in (one, other))
    chance = 2.0**-BITS
    # The digits of both sides are compared by position.
    equal = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda same: same))
    corrected = F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(one.isNotNull() & other.isNotNull(), F.when(one == other, 1.0).when(
        (one == "") | (other == ""), 0.0).otherwise(corrected))
