"""Writers: idempotent appends, snapshot folders and JSON publication.

Plain Parquet has no MERGE, so an update is a new snapshot folder written next
to the old one; a job never overwrites the folder it reads.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a Parquet table at ``path``, in whatever store that is; other errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> int:
    """Append the rows of ``df`` whose keys are not yet in the table at ``path``; return how many.

    The anti join on the keys makes a rerun add nothing.  When the keys include a partition column, such as a day, only
    the partitions that ``df`` has rows for are read.
    """
    batch = df.cache()
    try:
        new = batch
        if table_exists(spark, path):
            stored = spark.read.parquet(path)
            for column in set(partition_by or ()) & set(keys):
                stored = stored.filter(F.col(column).isin([row[0] for row in batch.select(column).distinct().collect()]))
            new = batch.join(stored.select(*keys), keys, "left_anti")
        n = new.count()
        if n:
            w = new.write.mode("append")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)
    finally:
        batch.unpersist()
    return n


def write_snapshot(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` as a new snapshot folder ``<out_dir>/<name>/snapshot=<id>`` and return its path."""
    path = os.path.join(out_dir, name, f"snapshot={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_version(tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write several tables as one version, and return its folder.

    The version is listed in ``<out_dir>/versions`` once all its tables are complete, and readers find it there (see
    ``latest_version``), so nobody reads a half-written one.  Tables are named as in a data folder, and jobs can read it.
    """
    spark = next(iter(tables.values())).sparkSession
    number = _last_version(spark, out_dir)[0] + 1
    folder = f"{out_dir.rstrip('/')}/version={number}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    listed = spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
    listed.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/versions")
    return folder


def _last_version(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    listed = f"{out_dir.rstrip('/')}/versions"
    if not table_exists(spark, listed):
        return 0, None
    return tuple(spark.read.parquet(listed).agg(F.max(F.struct("number", "folder")).alias("last")).select("last.*").first())


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest complete version under ``out_dir``, or None."""
    return _last_version(spark, out_dir)[1]


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
