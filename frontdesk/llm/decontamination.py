"""Finding benchmark items inside documents, also when they were slightly changed.

A document is read through windows as long as the item that is looked for.  Window and item are compared by SimHash
fingerprints first.  A multi-index finds every item whose fingerprint is within the radius: of four blocks, one differs
in at most a quarter of the bits, so items are filed under all values that close to each of their blocks.  Candidates
are then verified by the weighted Jaccard similarity of their shingles, where a shingle weighs as often as it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.simhash import fingerprint
from frontdesk.llm.tables import map_rows
from frontdesk.llm.window_hashes import WindowHashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingle sets of similarity 0.8 differ in about 10 of 64 bits; beyond 19 fewer than one in a thousand is expected.
RADIUS = 19
#: Items indexed at once.  A larger benchmark is searched in blocks of this size, so an index never outgrows a task.
ITEMS_AT_ONCE = 1000
#: Windows of a text are laid from so many words at once, and compared in groups of so many.
STARTS_AT_ONCE = 4096
WINDOWS_AT_ONCE = 16_384
_BLOCKS = 4
_BLOCK_BITS = 16


def _words(text: str | bytes | None) -> list[bytes]:
    data = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return data.lower().split()


def similarity(first: Counter, second: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    shared = (first & second).total()
    return shared / max(first.total() + second.total() - shared, 1)


@dataclass
class BenchmarkIndex:
    """Items by length, by fingerprint block, and as bags of shingles."""

    ids: list[int]
    bags: list[Counter]
    lengths: np.ndarray
    fingerprints: np.ndarray
    shingles: np.ndarray
    keys: list[np.ndarray]
    holders: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, str]], radius: int = RADIUS) -> BenchmarkIndex:
        hashes = [WindowHashes(_words(text)).all(SHINGLE_WORDS) for _, text in items]
        prints = np.array([fingerprint(h) for h in hashes], np.int64).view(np.uint64)
        near = np.array([sum(1 << bit for bit in flipped) for n in range(radius // _BLOCKS + 1)
                         for flipped in combinations(range(_BLOCK_BITS), n)], np.uint16)
        keys, holders = [], []
        for block in range(_BLOCKS):
            values = (_block(prints, block)[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            keys.append(values[order])
            holders.append((order // len(near)).astype(np.int32))
        return cls([item_id for item_id, _ in items], [Counter(h.tolist()) for h in hashes],
                   np.array([len(_words(text)) for _, text in items]), prints,
                   np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)])), keys, holders)

    def candidates(self, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
        """Pairs (window, item) of fingerprints that differ in at most ``radius`` bits."""
        found = []
        for block in range(_BLOCKS):
            values = _block(prints, block)
            low, high = (np.searchsorted(self.keys[block], values, side) for side in ("left", "right"))
            sizes = high - low
            windows = np.repeat(np.arange(len(prints)), sizes)
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            items = self.holders[block][np.repeat(low, sizes) + offsets]
            close = np.bitwise_count(prints[windows] ^ self.fingerprints[items]) <= radius
            found.append(windows[close] * len(self.ids) + items[close])
        return np.stack(np.divmod(np.unique(np.concatenate(found)), len(self.ids)), axis=1)


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(_BLOCK_BITS * block)).astype(np.uint16)


def _window_prints(hashes: np.ndarray, starts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """SimHash of so many consecutive hashes from each start, from running sums of every bit."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    majority = 2 * (sums[starts + shingles] - sums[starts]) > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def find_items(index: BenchmarkIndex, text: bytes | None, threshold: float = SIMILARITY) -> list[tuple]:
    """(item_id, start word, words, similarity) of the best window of every item found in a text.

    Windows are laid where enough of the text's shingles belong to some item.  Anywhere else no item can reach the
    threshold: two sets of equal size and similarity s share 2s / (1 + s) of their shingles.
    """
    words = _words(text)
    hashes = WindowHashes(words).all(SHINGLE_WORDS)
    if not len(hashes) or not len(index.shingles):
        return []
    places = np.minimum(np.searchsorted(index.shingles, hashes), len(index.shingles) - 1)
    known = np.flatnonzero(index.shingles[places] == hashes)
    if not len(known):
        return []
    best: dict[int, tuple] = {}
    needed = 2 * threshold / (1 + threshold) - 1e-9
    # Each stretch of nearby known shingles is searched by itself, so a long text costs no more than its matches.
    lengths = np.unique(index.lengths[index.lengths > 0])
    reach = int(lengths[-1])
    for stretch in np.split(known, np.flatnonzero(np.diff(known) > reach) + 1):
        first, last = max(int(stretch[0]) - reach, 0), min(int(stretch[-1]) + reach + 1, len(hashes))
        near, marks = hashes[first:last], np.zeros(last - first + 1, np.int64)
        marks[stretch - first + 1] = 1
        for laid in _windows(np.cumsum(marks), lengths, needed):
            begin, end = int(laid[:, 0].min()), int((laid[:, 0] + laid[:, 1]).max())
            pairs = index.candidates(_window_prints(near[begin:end], laid[:, 0] - begin, laid[:, 1]))
            for window, item in pairs[laid[pairs[:, 0], 2] == index.lengths[pairs[:, 1]]].tolist():
                start, shingles, length = laid[window].tolist()
                score = similarity(Counter(near[start:start + shingles].tolist()), index.bags[item])
                if score >= threshold and score > best.get(item, (0, 0, 0, 0.0))[3]:
                    best[item] = (index.ids[item], first + start, min(length, len(words)), score)
    return sorted(best.values(), key=lambda found: (found[1], found[2], found[0]))


def _windows(known: np.ndarray, lengths: np.ndarray, needed: float) -> Iterator[np.ndarray]:
    """Windows (start, shingles, words) in which the share ``needed`` of the shingles is known, in groups of bounded size.

    ``known`` counts the known shingles before each place.
    """
    size = len(known) - 1
    for begin in range(0, size, STARTS_AT_ONCE):
        laid = []
        for length in lengths:
            shingles = min(max(int(length) - SHINGLE_WORDS + 1, 1), size)
            starts = np.arange(begin, min(begin + STARTS_AT_ONCE, size - shingles + 1))
            starts = starts[known[starts + shingles] - known[starts] >= needed * shingles]
            laid.append(np.stack([starts, np.full(len(starts), shingles), np.full(len(starts), length)], axis=1))
        laid = np.concatenate(laid)
        for group in range(0, len(laid), WINDOWS_AT_ONCE):
            yield laid[group:group + WINDOWS_AT_ONCE]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, each fetched by itself."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    count = items.count()
    blocks = -(-count // (ITEMS_AT_ONCE // 2)) if count > ITEMS_AT_ONCE else 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.orderBy("item_id", "text").collect()]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per item found in a document: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and ``similarity``.

    Letters A-Z are compared in lower case and words are split at white space.  Null and empty texts hold nothing, and
    null and empty items are never found.  An item under five words is found only where it is a whole text.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary"))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
            index = BenchmarkIndex.build(items)
            for doc_id, text in texts:
                for match in find_items(index, text, threshold):
                    yield doc_id, *match

        return map_rows(texts, rows, "doc_id bigint, item_id bigint, start_word int, n_words int, similarity double")

    return reduce(DataFrame.unionAll, map(search, _item_blocks(benchmark)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item."""
    for items in _item_blocks(benchmark):
        documents = documents.where(_is_clean(items, threshold)(F.col("text").cast("binary")))
    return documents


def _is_clean(items: list[tuple[int, str]], threshold: float):
    """A function of a text column: true where a text holds none of the items."""
    index: list[BenchmarkIndex] = []  # filled once per Python worker

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(BenchmarkIndex.build(items))
        return pd.Series([not find_items(index[0], text, threshold) for text in texts], dtype=bool)

    return clean
