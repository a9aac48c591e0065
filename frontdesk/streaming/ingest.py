"""Streaming ingest of command files into the clean command table, and the late-arrival report.

Each micro-batch is cleaned like the batch job and appended to a table of arrivals, unusable commands with the reason.
Readers take the copy of each command that was received first (``clean_arrivals``).  Taking the least is the same in any
order and however often, so files may land in any order and a batch may be written twice after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.operators.commands import CLEAN_COLUMNS, judged_commands
from frontdesk.sources.tables import read_table, table_path
from frontdesk.spark import scratch_dir
from frontdesk.streaming.common import command_stream, run_batches


def ingest_batch(batch: DataFrame, clinics: DataFrame, arrivals: str) -> None:
    """Clean one micro-batch and append its commands to the table of arrivals."""
    judged_commands(batch, clinics).select(*CLEAN_COLUMNS, "received_at", "reason").write.mode("append").parquet(arrivals)


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The copy of each command that was received first, over all batches."""
    columns = [name for name in arrivals.columns if name != "cmd_id"]
    first = F.min_by(F.struct(*columns), F.struct("received_at", "ts"))
    return arrivals.groupBy("cmd_id").agg(first.alias("first")).select("cmd_id", "first.*")


def clean_arrivals(spark: SparkSession, arrivals: str) -> DataFrame:
    """The clean command table: one row per usable command."""
    return first_arrivals(spark.read.parquet(arrivals)).filter("reason is null").select(*CLEAN_COLUMNS)


def run_ingest_stream(spark: SparkSession, source: str, clinics: DataFrame, arrivals: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the ingest stream from ``source`` into the table ``arrivals``."""
    stream = command_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, lambda df, _bid: ingest_batch(df, clinics, arrivals), checkpoint, available_now)


def stream_ingest_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the command files of ``data_dir`` as a stream and return the resulting clean table."""
    work = scratch_dir(spark, "ingest-stream")
    run_ingest_stream(spark, table_path(data_dir, "commands"), read_table(spark, data_dir, "clinics"),
                      f"{work}/arrivals", f"{work}/checkpoint")
    return clean_arrivals(spark, f"{work}/arrivals")


LATE_AFTER_SECONDS = 600


def late_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append this batch's earliest delivery per cmd_id to the arrival changelog."""
    first = batch.groupBy("cmd_id").agg(
        F.min_by(F.struct("clinic_id", "session_date", "action", "ts"), "received_at").alias("c"),
        F.min("received_at").alias("received_at"))
    first.select("cmd_id", "c.*", "received_at", F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(path)


def late_commands_from(changelog: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Merge on read: each cmd_id's earliest delivery over all batches, kept when it arrived late.

    Taking the minimum is idempotent, so a batch written twice changes nothing.
    """
    first = changelog.groupBy("cmd_id").agg(
        F.min_by(F.struct("clinic_id", "session_date", "action", "ts"), "received_at").alias("c"),
        F.min("received_at").alias("received_at"))
    lag_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return first.select("cmd_id", "c.*", "received_at").select(
        "cmd_id", "clinic_id", "session_date", "action", "ts", "received_at",
        F.when(lag_us >= 0, F.floor(lag_us / 1_000_000)).otherwise(-F.floor(-lag_us / 1_000_000))
        .cast("bigint").alias("lag_seconds"), (lag_us > late_after * 1_000_000).alias("late")).filter(
        "late").drop("late")


def stream_late_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands received more than ten minutes after they were issued, from the command stream."""
    work = scratch_dir(spark, "late-stream")
    path = f"{work}/arrivals"
    run_batches(command_stream(spark, table_path(data_dir, "commands")),
                lambda df, bid: late_batch(df, bid, path), f"{work}/checkpoint")
    return late_commands_from(spark.read.parquet(path))
