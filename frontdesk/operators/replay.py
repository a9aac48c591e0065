"""Replay of the command log: every session at once, one Spark group per session.

Plan: scan commands -> join the clinic (time zone, seed) -> hash-partition on
(clinic_id, session_date) -> sort each partition by (session, ts, cmd_id) ->
stream each partition's sessions, one after another, through ``SessionQueue``
with ``mapInPandas``.  That is one shuffle of the log.  Rows arrive in Arrow
batches and finished tokens are emitted as they finish, so of a very large
clinic-day a task only holds a few numbers per token.

The result is one tagged table of effects (``kind`` column); the views below
turn it into tokens, sessions, the consultation log, rejects and the applied
command stream.  Jobs that need several views should materialise the effects
once (``materialize``) instead of replaying again.
"""

from __future__ import annotations

from collections.abc import Iterator
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import local_date
from frontdesk.operators.queue_machine import OUTPUT_DDL, OUTPUT_NAMES, SessionQueue
from frontdesk.schema import ACTIONS, DEFAULT_AVG_CONSULT_SECS

K = ("clinic_id", "session_date")
MISSING_INT = -(2**31)  # stands for a null token_number or seconds on the way to Python

EFFECTS_DDL = f"clinic_id bigint, session_date date, {OUTPUT_DDL}"


def with_session_key(commands: DataFrame, clinics: DataFrame) -> DataFrame:
    """Attach each command's clinic (time zone and seed) and fill a null session_date.

    A null session_date becomes the calendar date of ts in the clinic's time
    zone.  Commands of unknown clinics keep their given date and take the
    default seed.  Adds ``clinic_known``, ``timezone`` and ``seed`` columns.
    """
    c = clinics.select(
        F.col("id").alias("clinic_id"),
        F.col("timezone"),
        F.col("default_avg_consult_secs").alias("seed"),
        F.lit(True).alias("clinic_known"),
    )
    return (
        commands.join(c, "clinic_id", "left")
        .withColumn("session_date", F.coalesce(F.col("session_date"), local_date("ts", "timezone")))
        .withColumn("seed", F.coalesce(F.col("seed"), F.lit(DEFAULT_AVG_CONSULT_SECS)))
        .withColumn("clinic_known", F.coalesce(F.col("clinic_known"), F.lit(False)))
    )


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay a partition whose rows are sorted by (clinic_id, session_date, ts, cmd_id).

    Sessions are contiguous runs of rows; the queue state is reset at each
    session boundary, so one Python worker streams through many sessions with
    no per-session overhead.
    """
    queue = None
    key = None
    rows: list = []
    keys: list = []

    def flush():
        if not rows:
            return None
        out = pd.DataFrame.from_records(rows, columns=OUTPUT_NAMES)
        out.insert(0, "session_date", [k[1] for k in keys])
        out.insert(0, "clinic_id", [k[0] for k in keys])
        rows.clear()
        keys.clear()
        return out

    for b in batches:
        for cid, day, cmd, ts, act, tok, sec, has_name, seed in zip(
            b["clinic_id"].tolist(), b["session_date"].tolist(), b["cmd_id"].tolist(), b["ts_us"].tolist(),
            b["action"].tolist(), b["token_number"].tolist(), b["seconds"].tolist(), b["has_name"].tolist(),
            b["seed"].tolist(),
        ):
            k = (cid, day)
            if k != key:
                if queue is not None:
                    done = queue.finish()
                    rows.extend(done)
                    keys.extend([key] * len(done))
                queue = SessionQueue(seed)
                key = k
            out = queue.apply(cmd, ts, act, None if tok == MISSING_INT else tok,
                              None if sec == MISSING_INT else sec, has_name)
            if out:
                rows.extend(out)
                keys.extend([k] * len(out))
        f = flush()
        if f is not None:
            yield f
    if queue is not None:
        done = queue.finish()
        rows.extend(done)
        keys.extend([key] * len(done))
    f = flush()
    if f is not None:
        yield f


def replay(keyed_commands: DataFrame, as_of=None, actions=None, partitions: int | None = None,
           require_name: bool = True) -> DataFrame:
    """Replay keyed commands (see ``with_session_key``) into the effects table.

    ``as_of`` (a timestamp string or column) keeps commands with ts at or
    before it; ``actions`` restricts the replay to some actions.  Rows whose
    action is not one of the eight, or without a session date, are not
    commands of any queue and are left out.  With ``require_name`` false, an
    add without a name still issues a token.  ``partitions`` (default: the
    larger of spark.sql.shuffle.partitions and the default parallelism) fixes
    the number of replay tasks, so the Python stage is never coalesced into
    a handful of tasks.
    """
    src = keyed_commands.filter(F.col("action").isin(*(actions or ACTIONS)) & F.col("session_date").isNotNull())
    if as_of is not None:
        src = src.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    src = src.select(
        "clinic_id", "session_date", "cmd_id",
        F.unix_micros("ts").alias("ts_us"),
        "action",
        F.coalesce(F.col("token_number"), F.lit(MISSING_INT)).alias("token_number"),
        F.coalesce(F.col("seconds"), F.lit(MISSING_INT)).alias("seconds"),
        (F.col("name").isNotNull() | F.lit(not require_name)).alias("has_name"),
        F.col("seed").cast("int").alias("seed"),
    )
    if partitions is None:
        spark = keyed_commands.sparkSession
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         spark.sparkContext.defaultParallelism)
    return (
        src.repartition(partitions, *K)
        .sortWithinPartitions(*K, "ts_us", "cmd_id")
        .mapInPandas(_replay_partition, EFFECTS_DDL)
    )


def materialize(effects: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write the effects once (partitioned by kind) and read them back, cutting the lineage.

    ``path`` should be a fresh folder on shared storage, for example one from
    ``frontdesk.spark.scratch_dir``.
    """
    effects.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.parquet(path)


def _ts(c: str):
    return F.timestamp_micros(F.col(c))


def tokens_view(effects: DataFrame) -> DataFrame:
    """Final state of every token: one row per issued token."""
    return effects.filter(F.col("kind") == "token").select(
        F.col("token_id").alias("id"), "session_id", "clinic_id", "session_date", "token_number",
        "status", "queue_order", _ts("called_us").alias("called_at"), _ts("done_us").alias("done_at"),
        F.col("ref_id").alias("requeued_from"), _ts("ts_us").alias("created_at"),
        F.col("ahead").alias("tokens_ahead"), F.col("avg").alias("session_avg"), "patient_cmd",
        F.col("estimate").alias("estimated_wait_secs"),
    )


def sessions_view(effects: DataFrame) -> DataFrame:
    """One row per opened session, in the shape of the stored session table plus close details."""
    return effects.filter(F.col("kind") == "session").select(
        F.col("session_id").alias("id"), "clinic_id", "session_date",
        F.col("active").alias("is_active"), _ts("ts_us").alias("opened_at"),
        _ts("close_us").alias("closed_at"),
        F.col("issued").alias("total_tokens_issued"), F.col("done").alias("total_tokens_done"),
        F.col("avg").alias("avg_consult_secs"), F.col("mode").alias("avg_mode"),
        F.col("waiting").alias("tokens_waiting"), F.col("closes").cast("bigint").alias("closes"),
        _ts("first_close_us").alias("first_closed_at"),
    )


def consult_log_view(effects: DataFrame) -> DataFrame:
    """One row per finished consultation; the id is the call_next command that finished it."""
    return effects.filter(F.col("kind") == "consult").select(
        F.col("cmd_id").alias("id"), "clinic_id", "session_id", "session_date", "token_id",
        F.col("duration").alias("duration_seconds"), _ts("ts_us").alias("recorded_at"),
    )


def rejects_view(effects: DataFrame) -> DataFrame:
    """Commands the queue refused, with the reason."""
    return effects.filter(F.col("kind") == "reject").select(
        "cmd_id", "clinic_id", "session_date", "action", "reason", _ts("ts_us").alias("ts"),
    )


def applied_view(effects: DataFrame) -> DataFrame:
    """Commands that changed a session, with what they did."""
    return effects.filter(F.col("kind") == "applied").select(
        "cmd_id", "clinic_id", "session_date", "session_id", "action", _ts("ts_us").alias("ts"),
        "token_id", "token_number", "queue_order",
        F.col("ref_id"), F.col("duration"), "avg", "mode", "waiting", "patient_cmd",
    )


def notices_view(effects: DataFrame) -> DataFrame:
    """'two_ahead' and 'your_turn' moments: one row per (token, trigger), with the time it happened."""
    return effects.filter(F.col("kind") == "notify").select(
        "token_id", "clinic_id", "session_id", "session_date", F.col("reason").alias("trigger_event"),
        "token_number", _ts("ts_us").alias("at"), "patient_cmd",
    )
