"""Row numbers within groups that never put a whole group into one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task, so a clinic holding a third of the rows makes one task do a third of
the work.  ``rank_within`` instead range-partitions on (g, o): a hot group is
cut into consecutive slices on several tasks.  Rows are numbered inside each
slice, and each slice's offset is the number of rows its group has in earlier
slices.  Those offsets come from a small table with one row per (slice, group),
so the result is exact.  The numbered rows are checkpointed once (a reliable
checkpoint in ``spark.checkpoint.dir``), which costs one extra write of the
ranked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in ``order``, which must end in a unique key."""
    from frontdesk.spark import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    keys = [F.col(c) for c in group_cols] + list(order)
    # Materialised once: the range bounds come from sampling, and both uses below must see the same
    # slices and row positions.
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint())
    slices = numbered.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_slice").alias("_s"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        "_first", "_before")
    cond = [numbered["_slice"] == slices["_s"]] + [
        numbered[c].eqNullSafe(slices[f"_g{i}"]) for i, c in enumerate(group_cols)]
    out = numbered.join(slices, cond).drop("_s", *[f"_g{i}" for i in range(len(group_cols))])
    rank = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return out.withColumn(name, rank).drop("_slice", "_row", "_first", "_before")
