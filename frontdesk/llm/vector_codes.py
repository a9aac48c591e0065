"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in a codebook.

Codebooks are learned by k-means on each part.  A pass does not measure every distance again.  For each part of each
vector it remembers the nearest entries in order, with a lower bound on the distance to each, and one more bound for
all other entries.  When entries move, the bounds shrink by as much.  Only where a bound no longer proves that the
nearest entry is still the nearest are distances measured, in whole numbers, so ties are seen as ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.vectors import packed, unpacked, usable_vectors, whole_numbers
from frontdesk.spark import scratch_dir

#: The part of a codebook that is remembered beside the nearest entry at first; later passes remember fewer if that will do.
FIRST_SHARE = 8
#: The share of vectors for which the remembered entries should do.
SERVED = 0.9
#: Room for rounding: bounds are stored in half precision, rounded towards zero.
_LESS, _MORE = 1 - 2.0**-9, 1 + 2.0**-20
_HALF_MAX = 65000.0

_STATE = "vec_id bigint, label int, point binary, near binary, lower binary, depth int, error bigint"


def _lower(squares: np.ndarray) -> np.ndarray:
    """Lower bounds on distances, given their squares."""
    return np.minimum(np.sqrt(squares) * _LESS, _HALF_MAX)


def _ranked(squares: np.ndarray, names: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``length`` nearest entries of each row and their squared distances; ties go to the lower number."""
    keys = squares.astype(np.int64) * size + names
    if length < keys.shape[1]:
        keys = np.partition(keys, length - 1, axis=1)[:, :length]
    keys = np.sort(keys, axis=1)
    return keys % size, keys // size


def search_all(points: np.ndarray, entries: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measure the distance to every entry.

    Returns the nearest entry followed by the ``length`` next ones, lower bounds for these and for all others, and the
    squared distance to the nearest.
    """
    squares = (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)
    size = len(entries)
    near, found = _ranked(squares, np.arange(size), size, min(length + 2, size))
    lower = np.full((len(points), length + 1), _HALF_MAX)
    lower[:, :found.shape[1] - 1] = _lower(found[:, 1:])
    return near[:, :length + 1], lower, found[:, 0]


def search_bounded(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, lower: np.ndarray,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest entries after each has ``moved`` by some distance, measuring only where bounds leave doubt.

    Takes and returns what ``search_all`` returns, and how many of the remembered entries were in doubt
    (one more than there are if the others were, too).
    """
    length = near.shape[1] - 1
    near, error = near.astype(np.int64), ((points - entries[near[:, 0]])**2).sum(1)
    lower = np.maximum(lower - np.column_stack([moved[near[:, 1:]], np.full(len(near), moved.max())]), 0)
    doubtful = lower <= np.sqrt(error)[:, None] * _MORE
    everywhere = doubtful[:, -1]
    nearby = doubtful.any(1) & ~everywhere
    depth = np.where(everywhere, length + 1, doubtful.sum(1))
    if nearby.any():
        names = near[nearby]
        squares = ((points[nearby, None] - entries[names])**2).sum(2)
        near[nearby], found = _ranked(squares, names, len(entries), length + 1)
        lower[nearby, :length], error[nearby] = _lower(found[:, 1:]), found[:, 0]
    if everywhere.any():
        near[everywhere], lower[everywhere], error[everywhere] = search_all(points[everywhere], entries, length)
    return near, lower, error, depth


def _resized(near: np.ndarray, lower: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Remember fewer entries: the farthest join all others, whose bound becomes the least of theirs."""
    if length >= near.shape[1] - 1:
        return near, lower
    order = np.argsort(lower[:, :-1], axis=1, kind="stable")
    bounds = np.take_along_axis(lower[:, :-1], order, 1)
    rest = np.minimum(bounds[:, length], lower[:, -1])
    others = np.take_along_axis(near[:, 1:], order, 1)[:, :length]
    return np.column_stack([near[:, :1], others]), np.column_stack([bounds[:, :length], rest])


def _first_pass(vectors: DataFrame, vector: str, books: np.ndarray, length: int) -> DataFrame:
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column(2))
            found = [search_all(part, book, length) for part, book in
                     zip(np.split(points, parts, axis=1), books)]
            yield _state(batch, points, found, np.full(len(points), length))

    return vectors.select("vec_id", "label", vector).mapInArrow(run, _STATE)


def _next_pass(state: DataFrame, books: np.ndarray, moved: np.ndarray, length: int, next_length: int) -> DataFrame:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpacked(batch.column(2), "<i4", parts * width).astype(np.float64)
            near = unpacked(batch.column(3), "u1", parts, length + 1)
            lower = unpacked(batch.column(4), "<f2", parts, length + 1).astype(np.float64)
            found, depth = [], np.zeros(len(points), np.int64)
            for i, part in enumerate(np.split(points, parts, axis=1)):
                names, bounds, error, deep = search_bounded(part, books[i], moved[i], near[:, i], lower[:, i])
                found.append((*_resized(names, bounds, next_length), error))
                depth = np.maximum(depth, deep)
            yield _state(batch, points, found, depth)

    return state.select("vec_id", "label", "point", "near", "lower").mapInArrow(run, _STATE)


def _state(batch: pa.RecordBatch, points: np.ndarray, found: list[tuple], depth: np.ndarray) -> pa.RecordBatch:
    near, lower, errors = (np.stack(values, axis=1) for values in zip(*found))
    columns = [batch.column(0), batch.column(1), packed(points.astype("<i4")), packed(near.astype("u1")),
               packed((lower * _LESS).astype("<f2")), pa.array(depth, pa.int32()),
               pa.array(errors.sum(1).astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "point", "near", "lower", "depth", "error"])


def _part_sums(state: DataFrame, parts: int, size: int, width: int) -> DataFrame:
    """``slot`` (part, entry and position as one number), ``total`` and ``members``: one row per slot and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            points = unpacked(batch.column(0), "<i4", parts * width).reshape(-1, width)
            near = unpacked(batch.column(1), "u1", parts, -1)[:, :, 0] + size * np.arange(parts)
            members += np.bincount(near.ravel(), minlength=parts * size)
            for place in range(width):
                # Sums of whole numbers below 2**53 are exact in double precision.
                totals[:, place] += np.bincount(near.ravel(), points[:, place], parts * size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(totals.size)), pa.array(totals.ravel()),
                                          pa.array(np.repeat(members, width))], names=["slot", "total", "members"])

    return state.select("point", "near").mapInArrow(run, "slot bigint, total bigint, members bigint")


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry becomes the rounded-down mean of its parts; an entry without parts stays."""
    parts, size, width = books.shape
    sums = _part_sums(state, parts, size, width).groupBy("slot").agg(F.sum("total"), F.sum("members"))
    moved = books.copy().ravel()
    for slot, total, members in sums.where("sum(members) > 0").collect():
        moved[slot] = total // members
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 16, size: int = 64,
                     rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors, and return the codes with the codebooks.

    The codes have one row per usable vector: ``vec_id``, ``label``, ``code`` (binary, one byte per part) and ``error``
    (squared distance to what the code stands for).  The codebooks are an array of whole numbers by part, entry and
    position.  Components are rounded down to steps of 1/256 first.  Codebooks start as the parts of the ``size``
    vectors with the smallest ``vec_id``; with fewer vectors they are shorter.

    Rows whose vector is null or has a null or non-finite component are left out.  Repeated rows count as often as they
    occur, rows without an id come last in the order of ids, and the label is only carried along.  An empty table gives
    no codes and empty codebooks.  Vectors must all have the same length, a multiple of ``parts``.

    Each pass writes what it remembers as a table under the checkpoint folder, and the next one reads it.  Only sums per
    entry reach the driver.
    """
    if not 0 < size <= 256 or rounds < 1:
        raise ValueError("a codebook has 1 to 256 entries and needs a round of learning")
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, vector)
    first = usable.select(vector, "vec_id").orderBy(F.asc_nulls_last("vec_id"), vector).limit(size).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], "vec_id bigint, label int, code binary, error bigint"), np.zeros((parts, 0, 0), np.int64)
    seeds = whole_numbers(first.column(0).combine_chunks())
    books = np.stack(np.split(seeds, parts, axis=1))
    length = -(-(books.shape[1] - 1) // FIRST_SHARE)
    folder = scratch_dir(spark, "vector-codes")

    def stored(frame: DataFrame, number: int) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    state, kept = stored(_first_pass(usable, vector, books, length), 0), length
    for number in range(1, rounds + 1):
        before, books = books, _moved_books(state, books)
        moved = np.sqrt(((books - before)**2).sum(2)) * _MORE
        if number == rounds:
            # With nothing remembered, the nearest entries are all that is left: the code.
            last = _next_pass(state, books, moved, length, 0)
            state = stored(last.select("vec_id", "label", F.col("near").alias("code"), "error"), number)
        else:
            state = stored(_next_pass(state, books, moved, length, kept), number)
            length, needed = kept, state.agg(F.percentile_approx("depth", SERVED)).first()[0]
            kept = min(max(needed, 1), length)
    return state, books.astype(np.int64)
