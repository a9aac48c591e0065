"""The live queue as a stream: each session's commands kept in state, the board emitted after every change.

Commands take effect as soon as they arrive.  The state holds a session's commands, and each micro-batch that brings new
ones replays them all in (ts, cmd_id) order with the same step function as the batch replay
(``operators.queue_machine``).  So a command that arrives late, be it by minutes or days, is part of every later board.
A notice is emitted once, when it is first due; a message that was sent can't be taken back.

A session for which nothing arrived in ``KEEP`` is closed: its commands leave the state, and what still arrives for it is
emitted as events of kind 'late'.  ``rebuild_closed_sessions`` replays such sessions from the stored log.

The outbox stream is a second query over this one's sink.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from frontdesk.functions.columns import local_date
from frontdesk.operators.commands import dedupe_commands
from frontdesk.operators.queue_machine import OUTPUT_NAMES, SessionQueue
from frontdesk.operators.replay import notices_view, replay, tokens_view, with_session_key
from frontdesk.schema import ACTIONS
from frontdesk.sources.sinks import table_exists
from frontdesk.spark import ensure_checkpoint_dir
from frontdesk.streaming.common import command_stream

BOARD_DDL = (
    "kind string, clinic_id bigint, session_date date, version bigint, token_id bigint, token_number int, "
    "status string, tokens_ahead int, est_wait_seconds int, trigger_event string, at timestamp, "
    "patient_cmd bigint"
)
#: Per clinic: its commands, the notices sent, the version of its board, and until when the session is open.
STATE_DDL = "sessions string"
#: Clinics whose sessions of a day share one state.  Handing a state over costs far more than a short replay.
CLINICS_AT_ONCE = 64
#: How long a session is kept after its last command arrived.  A file must not land later than this after newer ones.
KEEP = "3 days"
_AT = {n: i for i, n in enumerate(OUTPUT_NAMES)}
_COPY = ["cmd_id", "received_us", "ts_us", "action", "token_number", "seconds", "has_name", "seed"]


def _board_rows(key, queue: SessionQueue, version: int):
    """The live tokens of a session with position ahead and estimated wait."""
    out = []
    for k, i in enumerate(queue.live):
        serving = queue.status[i] == "serving"
        out.append(("board", key[0], key[1], version, queue.ids[i], i + 1, queue.status[i],
                    None if serving else k, None if serving else k * queue.avg, None, None, queue.patient_cmd(i)))
    # A row without a token clears the board of an emptied queue.
    return out or [("board", key[0], key[1], version, *[None] * 8)]


def _whole(value) -> int | None:
    return None if value is None or value != value else int(value)


def _take(clinic_id: int, day, arrived: list[tuple], commands: str, sent: str, version: int) -> tuple[list[tuple], list]:
    """The events that new commands of an open session cause, and what is kept of it."""
    # Per command, the copy that was received first, whatever the order of files.
    known = json.loads(commands)
    new = set()
    for cmd_id, *copy in arrived:
        copy = [*copy[:3], _whole(copy[3]), _whole(copy[4]), bool(copy[5]), int(copy[6])]
        if str(cmd_id) not in known or copy[:2] < known[str(cmd_id)][:2]:
            known[str(cmd_id)] = copy
            new.add(cmd_id)
    out = []
    if new:
        notices = {tuple(notice) for notice in json.loads(sent)}
        queue, changed = SessionQueue(next(iter(known.values()))[6]), False
        for ts, cmd_id, copy in sorted((copy[1], int(cmd_id), copy) for cmd_id, copy in known.items()):
            for row in queue.apply(cmd_id, ts, *copy[2:6]):
                notice = row[_AT["token_id"]], row[_AT["reason"]]
                if row[0] == "notify" and notice not in notices:
                    notices.add(notice)
                    out.append(("notice", clinic_id, day, version, notice[0], row[_AT["token_number"]], None, None, None,
                                notice[1], pd.Timestamp(ts, unit="us", tz="UTC"), row[_AT["patient_cmd"]]))
                changed |= row[0] == "applied" and cmd_id in new
        if changed:
            version += 1
            out += _board_rows((clinic_id, day), queue, version)
        commands, sent = json.dumps(known), json.dumps(sorted(notices))
    return out, [commands, sent, version, max(copy[0] for copy in known.values()) // 1000]


def _advance(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in what arrived for some clinics on one day, and close their sessions for which nothing arrived in time."""
    sessions = json.loads(state.get[0]) if state.exists else {}
    arrived = {}
    if not state.hasTimedOut:
        for frame in rows:
            for clinic_id, *copy in zip(*(frame[name].tolist() for name in ["clinic_id", *_COPY])):
                arrived.setdefault(clinic_id, []).append(copy)
    now, out = state.getCurrentWatermarkMs(), []
    for clinic_id, copies in arrived.items():
        commands, sent, version, _ = sessions.get(str(clinic_id), ("{}", "[]", 0, 0))
        if commands is None:
            out += [("late", clinic_id, key[0], version, *[None] * 5, copy[3], pd.Timestamp(copy[2], unit="us", tz="UTC"),
                     copy[0]) for copy in copies]
            continue
        events, kept = _take(clinic_id, key[0], copies, commands, sent, version)
        sessions[str(clinic_id)] = [*kept[:3], max(kept[3], now) + 1]
        out += events
    for clinic_id, (commands, _, version, until) in sessions.items():
        if commands is not None and until < now:
            sessions[clinic_id] = [None, None, version, until]
    state.update((json.dumps(sessions),))
    open_until = [until for commands, _, _, until in sessions.values() if commands is not None]
    if open_until:
        state.setTimeoutTimestamp(max(min(open_until), now + 1))
    if out:
        yield _events(out)


def _events(rows: list[tuple]) -> pd.DataFrame:
    # As objects, large ids stay exact beside nulls.
    events = pd.DataFrame(rows, columns=[column.split()[0] for column in BOARD_DDL.split(", ")], dtype=object)
    return events.assign(at=pd.to_datetime(events["at"], utc=True))


def queue_events(commands: DataFrame, clinics: DataFrame, keep: str = KEEP) -> DataFrame:
    """Boards (kind 'board'), notices (kind 'notice') and commands for closed sessions (kind 'late') from a command stream.

    Copies of a command that name different days reach both sessions, as neither knows of the other.
    """
    c = clinics.select(F.col("id").alias("clinic_id"), "timezone", F.col("default_avg_consult_secs").alias("seed"))
    # Time is that of arrival, so a command is never too old because it was issued long ago.
    source = (commands.withWatermark("received_at", keep).join(c, "clinic_id")
              .withColumn("session_date", F.coalesce("session_date", local_date("ts", "timezone")))
              .filter(F.col("action").isin(*ACTIONS))
              .select(F.expr(f"clinic_id div {CLINICS_AT_ONCE}").alias("clinics"), "clinic_id", "session_date",
                      "received_at", "cmd_id", F.unix_micros("received_at").alias("received_us"),
                      F.unix_micros("ts").alias("ts_us"), "action", "token_number", "seconds",
                      F.col("name").isNotNull().alias("has_name"), "seed"))
    return source.groupBy("session_date", "clinics").applyInPandasWithState(
        _advance, BOARD_DDL, STATE_DDL, "append", GroupStateTimeout.EventTimeTimeout)


def run_queue_stream(spark: SparkSession, source: str, clinics: DataFrame, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True, keep: str = KEEP):
    """Start (or resume) the live queue stream, appending boards and notices to ``sink``."""
    events = queue_events(command_stream(spark, source, max_files_per_trigger), clinics, keep)
    w = (events.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    q = w.trigger(availableNow=True).start() if available_now else w.trigger(processingTime="10 seconds").start()
    if available_now:
        q.awaitTermination()
    return q


def current_board(events: DataFrame) -> DataFrame:
    """The latest board per session from the sink of the queue stream."""
    b = events.filter(F.col("kind") == "board")
    last = b.groupBy("clinic_id", "session_date").agg(F.max("version").alias("version"))
    return b.join(last, ["clinic_id", "session_date", "version"]).filter(F.col("token_id").isNotNull()).select(
        "clinic_id", "session_date", "token_id", "token_number", "status", "tokens_ahead", "est_wait_seconds")


def read_events(spark: SparkSession, sink: str, rebuilt: str) -> DataFrame:
    """The events of the queue stream, and those of rebuilt sessions if there are any."""
    events = spark.read.schema(BOARD_DDL).parquet(sink)
    return events.unionByName(spark.read.schema(BOARD_DDL).parquet(rebuilt)) if table_exists(spark, rebuilt) else events


def rebuild_closed_sessions(spark: SparkSession, commands: DataFrame, clinics: DataFrame, sink: str, rebuilt: str) -> None:
    """Replay closed sessions for which commands still arrived, and append their boards and missing notices to ``rebuilt``.

    ``commands`` is everything that has landed.  Run it from time to time beside the stream; late commands that an earlier
    run took into account are not replayed again.  ``run_outbox_stream`` takes ``rebuilt`` like a sink.
    """
    events = read_events(spark, sink, rebuilt)
    session = ["clinic_id", "session_date"]
    ensure_checkpoint_dir(spark)
    seen = events.filter("kind = 'seen'").select(F.col("patient_cmd"))
    late = events.filter("kind = 'late'").join(seen, "patient_cmd", "left_anti").select(*session, "patient_cmd").distinct().checkpoint()
    if late.isEmpty():
        return
    touched = late.select(*session).distinct()
    versions = events.join(touched, session, "left_semi").groupBy(*session).agg((F.max("version") + 1).alias("version"))
    keyed = with_session_key(dedupe_commands(commands), clinics).filter("clinic_known").join(touched, session, "left_semi")
    effects = replay(keyed).checkpoint()
    waiting = F.col("status") == "waiting"
    live = tokens_view(effects).filter(F.col("status").isin("waiting", "serving")).select(
        *session, F.col("id").alias("token_id"), "token_number", "status",
        F.when(waiting, F.col("tokens_ahead")).cast("int").alias("tokens_ahead"),
        F.when(waiting, F.col("tokens_ahead") * F.col("session_avg")).cast("int").alias("est_wait_seconds"))
    # A session without live tokens keeps one row without a token, which clears its board.
    boards = versions.join(live, session, "left").withColumn("kind", F.lit("board"))
    sent = events.filter("kind = 'notice'").select("token_id", "trigger_event")
    notices = notices_view(effects).join(sent, ["token_id", "trigger_event"], "left_anti").select(
        F.lit("notice").alias("kind"), *session, F.lit(0).cast("bigint").alias("version"), "token_id", "token_number",
        "trigger_event", "at", "patient_cmd")
    found = boards.unionByName(notices, allowMissingColumns=True).unionByName(
        late.withColumn("kind", F.lit("seen")), allowMissingColumns=True).select(*events.columns)
    found.write.mode("append").parquet(rebuilt)


def run_outbox_stream(spark: SparkSession, queue_sink: str, outbox: str, checkpoint: str,
                      patients: DataFrame, available_now: bool = True):
    """Second query: read the notices of the queue sink and append each (token, trigger) once to the outbox.

    ``patients`` maps an add command (``patient_cmd``) to ``patient_id`` and ``phone``; notices of
    patients without a phone are not sent.
    """
    schema = spark.read.parquet(queue_sink).schema
    notices = (spark.readStream.schema(schema).parquet(queue_sink).filter(F.col("kind") == "notice"))

    def write(batch: DataFrame, _bid: int) -> None:
        # The outbox itself tells what was written before, so notices of any age are taken.
        rows = batch.dropDuplicates(["token_id", "trigger_event"]).join(patients, "patient_cmd").filter(F.col("phone").isNotNull()).select(
            "token_id", "clinic_id", "session_date", "patient_id", "phone", "trigger_event",
            F.col("at").alias("scheduled_at"), F.lit("pending").alias("status"))
        if table_exists(spark, outbox):
            rows = rows.join(spark.read.parquet(outbox).select("token_id", "trigger_event"),
                             ["token_id", "trigger_event"], "left_anti")
        rows.write.mode("append").parquet(outbox)

    w = notices.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if available_now else w.trigger(processingTime="10 seconds").start()
    if available_now:
        q.awaitTermination()
    return q
