"""Shared pieces of the streaming jobs: sources, run helpers and the merge-on-read changelog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from frontdesk.schema import schema_of


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file through a glob that matches it."""
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def command_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The command log read as a stream of Parquet files, with the declared schema."""
    r = spark.readStream.schema(schema_of("commands"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(stream_path(source))


def run_batches(df: DataFrame, handler, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Run ``handler(batch_df, batch_id)`` for every micro-batch; with ``available_now`` process what has
    landed and stop.  The checkpoint lets a restarted query resume after the last committed batch."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q
