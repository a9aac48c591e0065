"""Live per-session counters from the command stream: tokens issued and commands seen.

Each micro-batch is appended to the table of arrivals that the ingest stream keeps (``streaming.ingest``), and the
counters are computed from the copy of each command that was received first.  So a command counts once, also if its
copies name different days, and the result is exact whatever the order of files and across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.schema import ACTIONS
from frontdesk.sources.tables import read_table, table_path
from frontdesk.spark import scratch_dir
from frontdesk.streaming.ingest import first_arrivals, run_ingest_stream

K = ["clinic_id", "session_date"]


def session_counts(seen: DataFrame) -> DataFrame:
    """Per session: adds after the first open_session by (ts, cmd_id), and all valid commands."""
    first = seen.groupBy(*K).agg(
        F.min(F.when(F.col("action") == "open_session", F.struct("ts", "cmd_id"))).alias("first_open"),
        F.count(F.lit(1)).alias("commands_seen"))
    adds = seen.filter(F.col("action") == "add_patient").join(first.select(*K, "first_open"), K)
    issued = adds.filter(F.struct("ts", "cmd_id") > F.col("first_open")).groupBy(*K).agg(
        F.count(F.lit(1)).alias("issued"))
    return first.join(issued, K, "left").select(*K, F.coalesce("issued", F.lit(0)).cast("bigint").alias("issued"),
                                               "commands_seen")


def current_counters(spark: SparkSession, arrivals: str) -> DataFrame:
    """The counters of all sessions with a command that has a known action and clinic."""
    first = first_arrivals(spark.read.parquet(arrivals))
    unusable = F.coalesce(F.col("reason").isin("unknown_action", "unknown_clinic"), F.lit(False))
    return session_counts(first.filter(~unusable & F.col("action").isin(*ACTIONS)))


def stream_session_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the command files of ``data_dir`` as a stream and return the current counters."""
    work = scratch_dir(spark, "counters-stream")
    run_ingest_stream(spark, table_path(data_dir, "commands"), read_table(spark, data_dir, "clinics"),
                      f"{work}/arrivals", f"{work}/checkpoint")
    return current_counters(spark, f"{work}/arrivals")
