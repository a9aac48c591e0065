"""Hard negatives for contrastive training: other-label vectors that score almost as high as a true match.

Vectors are packed into a tree of boxes: sorted by one coordinate, cut into slabs, sorted by the next within each slab,
and so on.  A box gives the least and greatest inner product that any vector inside can have with an anchor.  An anchor
opens the boxes with the greatest possible scores first, and skips those outside the scores that it looks for or
strictly below the worst of enough finds.

The tree is stored as one subtree per tile, a range of the first coordinate.  Anchors are sent to the tiles that may
hold something for them, stream past one tile at a time, and the finds of all tiles are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frontdesk.llm.vectors import packed, unpacked, usable_vectors, whole_numbers
from frontdesk.spark import scratch_dir

#: Vectors in a leaf, boxes in an inner box, and vectors in a tile if there are enough for all cores.
LEAF, FANOUT, TILE = 256, 16, 200_000
#: Bounds of a score that anything may have.
ANY = (-(1 << 62), 1 << 62)

_LEAVES = "tile int, leaf int, ids binary, labels binary, points binary"
_ASKED = "tile int, anchor_id bigint, label int, point binary, low array<bigint>, high array<bigint>"
_FOUND = "anchor_id bigint, request int, score bigint, vec_id bigint"


def tile_order(points: np.ndarray, leaf: int, coordinate: int = 0) -> list[np.ndarray]:
    """Row numbers of the leaves, packed by sorting and cutting on one coordinate after the other.

    Sorting keeps the order of equal rows, so ties are cut like anything else and no leaf grows beyond ``leaf``.
    """
    leaves = -(-len(points) // leaf)
    left = points.shape[1] - coordinate
    if leaves <= 1 or left < 1:
        return [np.arange(start, min(start + leaf, len(points))) for start in range(0, len(points), leaf)]
    order = np.argsort(points[:, coordinate], kind="stable")
    slabs = max(2, round(leaves ** (1 / left)))
    size = leaf * -(-leaves // slabs)
    packed_rows = []
    for start in range(0, len(order), size):
        slab = order[start:start + size]
        packed_rows += [slab[rows] for rows in tile_order(points[slab], leaf, coordinate + 1)]
    return packed_rows


class BoxTree:
    """Leaves of vectors under boxes; the last box is the root."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.leaves = leaves
        self.low = [points.min(0) for _, _, points in leaves]
        self.high = [points.max(0) for _, _, points in leaves]
        self.children: dict[int, slice] = {}
        start, end = 0, len(leaves)
        while end - start > 1:
            for first in range(start, end, FANOUT):
                inside = slice(first, min(first + FANOUT, end))
                self.children[len(self.low)] = inside
                self.low.append(np.min(self.low[inside], axis=0))
                self.high.append(np.max(self.high[inside], axis=0))
            start, end = end, len(self.low)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, low: list[int], high: list[int], count: int,
               same_label: bool) -> list[list[tuple[int, int]]]:
        """For each range of scores, the first ``count`` vectors in it as (-score, id), by falling score, then by id."""
        found: list[list[tuple[int, int]]] = [[] for _ in low]
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)

        def floor(i: int) -> int:
            return max(low[i], -found[i][-1][0]) if len(found[i]) == count else low[i]

        queue = [(-ANY[1], ANY[0], len(self.low) - 1)]
        while queue:
            best, worst, box = heappop(queue)
            wanted = [i for i in range(len(low)) if -best >= floor(i)]
            if not wanted:
                break
            wanted = [i for i in wanted if worst <= high[i]]
            if not wanted:
                continue
            if box in self.children:
                inside = self.children[box]
                tops = self.high[inside] @ plus + self.low[inside] @ minus
                bottoms = self.low[inside] @ plus + self.high[inside] @ minus
                for child, top, bottom in zip(range(inside.start, inside.stop), tops.tolist(), bottoms.tolist()):
                    heappush(queue, (-top, bottom, child))
                continue
            ids, labels, points = self.leaves[box]
            scores = points @ anchor
            fitting = (labels == label) & (ids != anchor_id) if same_label else labels != label
            fitting &= (scores >= min(map(floor, wanted))) & (scores <= max(high[i] for i in wanted))
            rows = fitting.nonzero()[0]
            pairs = list(zip((-scores[rows]).astype(np.int64).tolist(), ids[rows].tolist()))
            for i in wanted:
                least = floor(i)
                more = [pair for pair in pairs if least <= -pair[0] <= high[i]]
                if more:
                    found[i] = sorted(found[i] + more)[:count]
        return found


def _pack(vectors: DataFrame, vector: str, tiles: int) -> DataFrame:
    """The leaves of the tree: one row each, with ids, labels and points side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        columns = list(zip(*((batch.column(0).to_numpy(), batch.column(1).to_numpy(), whole_numbers(batch.column(2)))
                             for batch in batches if batch.num_rows)))
        if not columns:
            return
        ids, labels, points = map(np.concatenate, columns)
        for leaf, rows in enumerate(tile_order(points, LEAF)):
            data = [ids[rows].astype("<i8"), labels[rows].astype("<i4"), points[rows].astype("<i4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([leaf], pa.int32())]
                + [pa.array([values.tobytes()], pa.binary()) for values in data],
                names=["tile", "leaf", "ids", "labels", "points"])

    ordered = vectors.select("vec_id", "label", vector).repartitionByRange(tiles, F.get(vector, F.lit(0)), "vec_id")
    return ordered.mapInArrow(run, _LEAVES)


def _search(leaves: DataFrame, asked: DataFrame, tiles: int, count: int, same_label: bool) -> DataFrame:
    """Bring every tile together with the anchors sent to it, and search it for one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, inside, tree = None, [], None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["tile"] != tile:
                    tile, inside, tree = row["tile"], [], None
                if row["ids"] is not None:
                    ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i4")
                    points = np.frombuffer(row["points"], "<i4").reshape(len(ids), -1).astype(np.float64)
                    inside.append((ids, labels, points))
                    continue
                tree = tree or BoxTree(inside)
                anchor = np.frombuffer(row["point"], "<i4").astype(np.float64)
                lists = tree.search(row["anchor_id"], row["label"], anchor, row["low"], row["high"], count, same_label)
                found += [(row["anchor_id"], request, -score, vec_id)
                          for request, pairs in enumerate(lists) for score, vec_id in pairs]
            if found:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types)],
                                                 names=["anchor_id", "request", "score", "vec_id"])

    together = (leaves.unionByName(asked, allowMissingColumns=True).repartition(tiles, "tile")
                .sortWithinPartitions("tile", F.asc_nulls_last("leaf")))
    return _first(together.mapInArrow(run, _FOUND), count)


def _first(found: DataFrame, count: int) -> DataFrame:
    """Number the first ``count`` finds of each request; there are at most that many from each tile."""
    order = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _tile_boxes(leaves: DataFrame, width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The box around each tile: two corners per tile reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [np.frombuffer(value, "<i4").reshape(-1, width) for value in batch.column(1).to_pylist()]
            low, high = (pa.array([side(p, axis=0).tolist() for p in points], pa.list_(pa.int32()))
                         for side in (np.min, np.max))
            yield pa.RecordBatch.from_arrays([batch.column(0), low, high], names=["tile", "low", "high"])

    corners = leaves.select("tile", "points").mapInArrow(run, "tile int, low array<int>, high array<int>")
    sides = [F.array(*(side(F.get(name, F.lit(i))) for i in range(width))).alias(name)
             for name, side in (("low", F.min), ("high", F.max))]
    return {tile: (np.array(low, np.float64), np.array(high, np.float64))
            for tile, low, high in corners.groupBy("tile").agg(*sides).collect()}


def _sent(anchors: DataFrame, boxes: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One row for each anchor and tile whose box allows a score that the anchor looks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, corners = np.array(list(boxes)), np.array(list(boxes.values()))
        for batch in batches:
            points = unpacked(batch.column(2), "<i4", corners.shape[2]).astype(np.float64)
            plus, minus = np.maximum(points, 0), np.minimum(points, 0)
            tops = plus @ corners[:, 1].T + minus @ corners[:, 0].T
            bottoms = plus @ corners[:, 0].T + minus @ corners[:, 1].T
            # Ranges of scores end at different heights, but a tile between two of them is rare.
            low = np.array([min(values) for values in batch.column(3).to_pylist()])[:, None]
            high = np.array([max(values) for values in batch.column(4).to_pylist()])[:, None]
            rows, tiles = ((tops >= low) & (bottoms <= high)).nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(names[tiles], pa.int32())] + [column.take(pa.array(rows)) for
                                              column in batch.columns], names=["tile", *batch.schema.names])

    return anchors.select("anchor_id", "label", "point", "low", "high").mapInArrow(run, _ASKED)


def _as_points(anchors: DataFrame, vector: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed(whole_numbers(
                batch.column(2)).astype("<i4"))], names=["anchor_id", "label", "point"])

    return anchors.select("vec_id", "label", vector).mapInArrow(run, "anchor_id bigint, label int, point binary")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column | str, vector: str = "embedding", positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``is_anchor`` is a condition on ``vec_id`` that picks the anchors.  A score is the inner product with the anchor, in
    whole numbers (components rounded down to steps of 1/256).  Positives are the ``positives`` other vectors of the
    anchor's label with the highest scores.  Negatives have another label and a score from ``least_percent`` to
    ``most_percent`` of the positive's.  Higher scores come first, ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; a
    positive without such negatives has no row, and an empty table has none.  Rows take no part if ``vec_id``, ``label``
    or the vector is null, or a component is null or not finite.  Repeated rows are found as often as they occur, but an
    id is one anchor only: of several rows, the one with the least label and vector.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, vector).where("vec_id is not null and label is not null")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tiles = max(tasks, -(-vectors.count() // TILE))
    folder = scratch_dir(spark, "hard-negatives")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    leaves = stored(_pack(usable, vector, tiles), "leaves")
    chosen = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", vector)).alias("row"))
    anchors = stored(_as_points(chosen.select("vec_id", "row.*"), vector), "anchors")
    first = anchors.first()
    if first is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    boxes = _tile_boxes(leaves, len(first["point"]) // 4)

    def ranges(low, high):
        return F.array(F.lit(low).cast("bigint")).alias("low"), F.array(F.lit(high).cast("bigint")).alias("high")

    asked = _sent(anchors.select("*", *ranges(*ANY)), boxes)
    matches = stored(_search(leaves, asked, tiles, positives, True), "positives")
    each = matches.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("matches"))
    # The least whole score is a quotient rounded up, the greatest one rounded down.
    limits = (F.transform("matches", lambda m: -_hundredth(-least_percent * m["score"])).alias("low"),
              F.transform("matches", lambda m: _hundredth(most_percent * m["score"])).alias("high"))
    asked = _sent(anchors.join(each, "anchor_id").select("anchor_id", "label", "point", *limits), boxes)
    found = _search(leaves, asked, tiles, negatives, False)
    of = matches.select("anchor_id", (F.col("rank") - 1).alias("request"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "request"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _hundredth(number: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((number - F.pmod(number, F.lit(100))) / 100).cast("bigint")
