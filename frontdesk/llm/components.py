"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that they can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, self-links and nulls do not matter.
    Returns ``node`` and ``component``; a component's smallest node, and nodes without a link to another, are absent.

    Large-star and small-star steps alternate: each node's neighbours move to its least neighbour, first the
    larger ones and then the smaller ones, until every component is a star around its smallest node.  The number of
    links never grows, hubs are only ever aggregated or joined, and each round is cut off by a reliable checkpoint.
    """
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"), "a", "b")
             .where("a != b").select("node", "other").distinct().checkpoint())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before or not now[0]:
            return stars.select("node", F.col("other").alias("component"))
        before = now
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _least_neighbour(large)
        small = (large.join(least, "node").where("other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        stars = small.unionByName(least.withColumnRenamed("least", "other")).distinct().checkpoint()
