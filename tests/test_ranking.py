"""Distributed row numbers equal a plain window, also when one group dominates and keys are null."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from frontdesk.operators.ranking import rank_within


def test_rank_within_matches_window_on_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        g = 1 if i % 3 else rnd.choice([2, 3, 4, None])  # group 1 holds two thirds of the rows
        rows.append((i, g, rnd.randint(0, 50)))
    df = spark.createDataFrame(rows, "id bigint, g bigint, t int")
    got = rank_within(df, ["g"], [F.desc("t"), F.col("id")], partitions=16)
    exp = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("t"), "id")))
    assert got.count() == df.count()
    assert got.select("id", "g", "t", "rank").exceptAll(exp.select("id", "g", "t", "rank")).count() == 0
