"""Vector codes and hard negatives, against plain searches over all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from frontdesk.llm import hard_negatives, vector_codes
from frontdesk.llm.hard_negatives import mine_hard_negatives
from frontdesk.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, label int, embedding array<double>, leaf int, rank string"


def made_up_vectors(count: int = 700) -> list[tuple]:
    """Vectors around a few centres, with ties, repeated rows, nulls and components that are not finite."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, int(random.integers(4)), (centres[i % 6] + random.normal(size=8) * 0.2).round(1).tolist())
            for i in range(count)]
    rows += [(count + i, 1, rows[0][2]) for i in range(60)]
    odd = [(5000, 1, None), (5001, 1, [None] + [0.0] * 7), (5002, 1, [float("nan")] * 8), (5003, 2, [float("inf")] * 8),
           (5010, None, [0.5] * 8), (None, 1, [0.25] * 8), rows[3], rows[3]]
    return [(*row, 7, "x") for row in rows + odd]


def usable(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[2] is not None and all(x is not None and np.isfinite(x) for x in row[2])]


def whole(rows: list[tuple]) -> np.ndarray:
    return np.floor(np.array([row[2] for row in rows]) * 256).astype(np.int64)


@pytest.mark.parametrize("size, rounds", [(16, 1), (16, 4), (1, 2)])
def test_codes_equal_those_of_measuring_every_distance(spark, size, rounds):
    rows = sorted(usable(made_up_vectors()), key=lambda row: (row[0] is None, row[0] or 0))
    points = whole(rows).reshape(len(rows), 4, 2)
    books = points[:size].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        squares = ((points[:, :, None] - books)**2).sum(3)
        codes, errors = squares.argmin(2), squares.min(2).sum(1)
        for part, entry in np.ndindex(4, size):
            members = points[codes[:, part] == entry, part]
            if number < rounds and len(members):
                books[part, entry] = members.sum(0) // len(members)
    frame = spark.createDataFrame(made_up_vectors(), SCHEMA)
    found, found_books = compress_vectors(frame, parts=4, size=size, rounds=rounds)
    assert (found_books == books).all()
    expected = [(row[0], row[1], bytes(code.tolist()), error) for row, code, error in zip(rows, codes, errors.tolist())]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_bounds_spare_measuring_and_never_miss():
    random = np.random.default_rng(1)
    points, entries = random.integers(-200, 200, (3000, 4)).astype(float), random.integers(-200, 200, (64, 4)).astype(float)
    near, lower, _ = vector_codes.search_all(points, entries, 8)
    after = entries + random.integers(-4, 5, entries.shape)
    moved = np.sqrt(((after - entries)**2).sum(1))
    names, _, errors, depth = vector_codes.search_bounded(points, after, moved, near, lower)
    squares = ((points[:, None] - after)**2).sum(2)
    assert (names[:, 0] == squares.argmin(1)).all() and (errors == squares.min(1)).all()
    assert (depth == 0).mean() > 0.5 and (depth == 9).mean() < 0.1


def test_codes_of_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, 1, None, 7, "x")], SCHEMA), parts=4)
    assert codes.count() == 0 and books.size == 0


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    rows = [row for row in usable(rows) if row[0] is not None and row[1] is not None]
    points, result = whole(rows), []
    anchors = {row[0]: at for at, row in reversed(list(enumerate(rows))) if row[0] % 20 == 3}
    for anchor_id, at in anchors.items():
        scored = sorted((-int(points[i] @ points[at]), row[0], row[1]) for i, row in enumerate(rows))
        matches = [(-s, i) for s, i, label in scored if label == rows[at][1] and i != anchor_id][:5]
        for best, positive in matches:
            close = [(-s, i) for s, i, label in scored if label != rows[at][1] and 80 * best <= -100 * s <= 100 * best]
            result += [(anchor_id, positive, rank, i, best, s) for rank, (s, i) in enumerate(close[:5], 1)]
    return result


def test_hard_negatives_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    rows = made_up_vectors()
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 3")
    expected = plain_negatives(rows)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_anchors_and_no_rows(spark):
    frame = spark.createDataFrame(made_up_vectors(10), SCHEMA)
    assert mine_hard_negatives(frame, "vec_id < 0").count() == 0
    assert mine_hard_negatives(frame.limit(0), "vec_id > 0").count() == 0


def test_leaves_hold_every_row_once_and_stay_small():
    points = np.random.default_rng(2).integers(0, 3, (1000, 5))
    leaves = hard_negatives.tile_order(points, 16)
    assert sorted(np.concatenate(leaves).tolist()) == list(range(1000)) and max(map(len, leaves)) <= 16
