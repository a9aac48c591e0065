"""Jobs over the command log: the live board, the replayed history and its per-command views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import DAY_MICROS
from frontdesk.operators import replay as rp
from frontdesk.operators.commands import dedupe_commands
from frontdesk.plans.common import as_date, latest_date
from frontdesk.sources.tables import read_table


def keyed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command log, one row per command, with each row's clinic attached and session_date filled."""
    return rp.with_session_key(dedupe_commands(read_table(spark, data_dir, "commands")), read_table(spark, data_dir, "clinics"))


def commands_on(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """``keyed_commands`` of one day, found without a shuffle of the whole log.

    Only ids with a copy on that day matter.  Ids rise with arrival, so their range lets Spark skip most of the log, and
    what is left is deduplicated with all its copies, also those that name another day.
    """
    commands = read_table(spark, data_dir, "commands")
    # Wherever the clinic is, its day lies within these hours.
    around = F.col("ts").between(F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) - dt.timedelta(hours=14)),
                                 F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(hours=38)))
    ids = commands.filter((F.col("session_date") == day) | (F.col("session_date").isNull() & around)).select("cmd_id")
    first, last = ids.agg(F.min("cmd_id"), F.max("cmd_id")).first()
    copies = commands.filter(F.col("cmd_id").between(first, last)).join(ids.distinct(), "cmd_id", "left_semi")
    keyed = rp.with_session_key(dedupe_commands(copies), read_table(spark, data_dir, "clinics"))
    return keyed.filter(F.col("session_date") == day)


def last_day(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The last day that commands name, without those that name a day after they were received."""
    commands = read_table(spark, data_dir, "commands").filter(
        F.unix_date("session_date") <= F.floor(F.unix_micros("received_at") / DAY_MICROS) + 1)
    return latest_date(commands, "session_date")


def live_wait_board(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Who is waiting or serving at the end of ``as_of`` in every clinic, and how long each will wait.

    Only the day's opens, adds and calls are replayed (skips and overrides are
    left out of this board), and every add issues a token, named or not.  ``as_of`` defaults to the last day of the log.  tokens_ahead counts live tokens with a lower number, the serving
    one included; est_wait_seconds = tokens_ahead x the session's average.
    Both are null for the serving token.
    """
    day = as_date(as_of) if as_of is not None else last_day(spark, data_dir)
    day_cmds = commands_on(spark, data_dir, day).filter("clinic_known")
    effects = rp.replay(day_cmds, actions=("open_session", "add_patient", "call_next"), require_name=False)
    live = rp.tokens_view(effects).filter(F.col("status").isin("waiting", "serving"))
    names = day_cmds.filter(F.col("action") == "add_patient").select(
        F.col("cmd_id").alias("token_id"), F.col("name").alias("patient_name")
    ).dropDuplicates(["token_id"])
    serving = F.col("status") == "serving"
    return live.join(names, live["id"] == names["token_id"], "left").select(
        "clinic_id", "session_date", live["id"].alias("token_id"), "token_number", "patient_name", "status",
        F.when(~serving, F.col("tokens_ahead")).cast("int").alias("tokens_ahead"),
        F.when(~serving, F.col("tokens_ahead") * F.col("session_avg")).cast("int").alias("est_wait_seconds"),
    )


def replay_effects(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The replay of every session of the log (commands of known clinics), as of a time."""
    return rp.replay(keyed_commands(spark, data_dir).filter(F.col("clinic_known")), as_of=as_of)


def patient_of_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every add command with a name: its patient id (per phone, the earliest add), name and phone."""
    # Joins on the command would add this condition to one of the two uses below only, and the log would be deduplicated twice.
    commands = read_table(spark, data_dir, "commands").filter(F.col("cmd_id").isNotNull())
    adds = dedupe_commands(commands).filter(
        (F.col("action") == "add_patient") & F.col("name").isNotNull())
    first = adds.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min_by("cmd_id", F.struct("ts", "cmd_id")).alias("pid"))
    return adds.join(first, "phone", "left").select(
        F.col("cmd_id").alias("patient_cmd"), F.coalesce("pid", "cmd_id").alias("patient_id"),
        F.col("name").alias("patient_name"), "phone")


def history_tokens(effects: DataFrame, patients: DataFrame) -> DataFrame:
    """Replayed tokens in the shape of the stored ones."""
    t = rp.tokens_view(effects)
    return t.join(patients.select("patient_cmd", "patient_id"), "patient_cmd", "left").select(
        "id", "session_id", "clinic_id", "patient_id", "token_number", "status", "queue_order", "called_at",
        "done_at", "requeued_from", "created_at")


def replay_queue_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tokens of every session replayed from the command log, as of ``as_of`` (default: the whole log).

    Returns the tokens table (the main derived fact); ``write_queue_history``
    also writes sessions, the consultation log and rejects from one replay.
    """
    return history_tokens(replay_effects(spark, data_dir, as_of), patient_of_add(spark, data_dir))


def replayed_sessions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The session table replayed from the command log: one row per opened session with its counters,
    final average and mode, open and close times and how many closes it received."""
    return rp.sessions_view(replay_effects(spark, data_dir, as_of))


def write_queue_history(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> dict[str, str]:
    """Replay once, materialise the effects, and write tokens, queue_sessions, consult_time_log and rejects."""
    import os

    from frontdesk.spark import scratch_dir

    effects = rp.materialize(replay_effects(spark, data_dir, as_of), spark, scratch_dir(spark, "replay"))
    outputs = {
        "tokens": history_tokens(effects, patient_of_add(spark, data_dir)),
        "queue_sessions": rp.sessions_view(effects),
        "consult_time_log": rp.consult_log_view(effects),
        "rejects": rp.rejects_view(effects),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def _per_action(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    """Applied and refused commands of one action, from a single replay pass."""
    e = replay_effects(spark, data_dir)
    return e.filter(F.col("kind").isin("applied", "reject") & (F.col("action") == action)).withColumn(
        "accepted", F.col("kind") == "applied").withColumn("ts", F.timestamp_micros("ts_us"))


def _outcomes(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    """What each command of one action did or why it was refused, also at clinics that are not registered.

    A command whose day is unknown belongs to no session.
    """
    keyed = keyed_commands(spark, data_dir)
    replayed = rp.replay(keyed).filter(F.col("kind").isin("applied", "reject") & (F.col("action") == action)).select(
        "cmd_id", "clinic_id", "session_date", "ref_id", "token_id", "token_number", "queue_order", "reason")
    undated = keyed.filter((F.col("action") == action) & F.col("session_date").isNull()).select(
        "cmd_id", "clinic_id", "session_date", F.lit("no_session").alias("reason"))
    return replayed.unionByName(undated, allowMissingColumns=True)


def issue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every add with the number of the token it issued, or null when it was refused.

    Accepted requeues take numbers from the same sequence (see ``requeue_outcomes``).
    """
    return _outcomes(spark, data_dir, "add_patient").select(
        F.col("cmd_id").alias("token_id"), "clinic_id", "session_date", F.col("reason").isNull().alias("accepted"),
        "token_number")


def requeue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requeue with the skipped token it brings back, the new token and its place, or why it was refused
    (``no_session``, ``unknown_token``, ``not_skipped``)."""
    return _outcomes(spark, data_dir, "requeue").select(
        "cmd_id", "clinic_id", "session_date", F.col("ref_id").alias("origin_token_id"),
        F.col("token_id").alias("new_token_id"), F.col("token_number").alias("new_token_number"), "queue_order", "reason")


def call_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call_next command: the token finished (and its duration), the token called, the new average
    and the waiting count.  A call on an empty queue still finishes the serving token and calls nobody;
    a call that would log a zero-second consultation is refused (``zero_duration``)."""
    rows = _per_action(spark, data_dir, "call_next")
    names = patient_of_add(spark, data_dir).select("patient_cmd", "patient_name")
    ok = F.col("accepted")

    def applied(c, alias):
        return F.when(ok, F.col(c)).alias(alias)

    return rows.join(names, "patient_cmd", "left").select(
        "cmd_id", "clinic_id", "session_date", applied("session_id", "session_id"), "ts", "accepted",
        F.when(~ok, F.col("reason")).alias("reason"), applied("ref_id", "finished_token_id"),
        applied("duration", "finished_duration_secs"), applied("token_id", "called_token_id"),
        applied("token_number", "called_token_number"), applied("patient_name", "patient_name"),
        applied("avg", "new_avg_secs"), applied("waiting", "tokens_remaining"))


def _token_command(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    rows = _per_action(spark, data_dir, action)
    asked = dedupe_commands(read_table(spark, data_dir, "commands")).filter(F.col("action") == action).select(
        "cmd_id", F.col("token_number").alias("asked"))
    ok = F.col("accepted")
    return rows.join(asked, "cmd_id", "left").select(
        "cmd_id", "clinic_id", "session_date", F.when(ok, F.col("session_id")).alias("session_id"), "ts",
        F.coalesce(F.when(ok, F.col("token_number")), F.col("asked")).alias("token_number"), "accepted",
        F.when(~ok, F.col("reason")).alias("reason"), F.when(ok, F.col("token_id")).alias("token_id"),
        F.when(ok, F.col("queue_order")).alias("queue_order"),
        F.when(ok, F.col("waiting")).alias("tokens_waiting"))


def skip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every skip command: the waiting token skipped and the position it left (those behind move up),
    or why it was refused (``unknown_token``, ``not_waiting``, ``no_session``)."""
    return _token_command(spark, data_dir, "skip")


def mark_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every no_show command: the serving token that became a no-show (no duration is logged),
    or why it was refused (``unknown_token``, ``not_serving``, ``no_session``)."""
    return _token_command(spark, data_dir, "no_show")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per applied command with its JSON payload (nulls kept as JSON null).

    Payloads: open_session {date} (only when the session is created),
    add_patient {patient_id, token_number, queue_order}, call_next
    {previous_serving_id, previous_duration_secs, called_token_id,
    called_token_number} (only when someone was called), skip
    {skipped_queue_order}, set_avg_time {seconds, mode}, close_session
    {closed_at}, no_show {token_number}, requeue {requeued_from, token_number,
    queue_order}.
    """
    effects = replay_effects(spark, data_dir)
    a = rp.applied_view(effects).filter((F.col("action") != "call_next") | F.col("token_id").isNotNull())
    pids = patient_of_add(spark, data_dir).select("patient_cmd", "patient_id")
    a = a.join(pids, "patient_cmd", "left")
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    act = F.col("action")

    def js(*cols):
        return F.to_json(F.struct(*cols), opts)

    payload = (
        F.when(act == "open_session", js(F.date_format("session_date", "yyyy-MM-dd").alias("date")))
        .when(act == "add_patient", js("patient_id", "token_number", "queue_order"))
        .when(act == "call_next", js(F.col("ref_id").alias("previous_serving_id"),
                                     F.col("duration").alias("previous_duration_secs"),
                                     F.col("token_id").alias("called_token_id"),
                                     F.col("token_number").alias("called_token_number")))
        .when(act == "skip", js(F.col("queue_order").alias("skipped_queue_order")))
        .when(act == "set_avg_time", js(F.col("avg").alias("seconds"), "mode"))
        .when(act == "close_session", js(F.col("ts").alias("closed_at")))
        .when(act == "no_show", js("token_number"))
        .when(act == "requeue", js(F.col("ref_id").alias("requeued_from"), "token_number", "queue_order"))
    )
    return a.select(F.col("cmd_id").alias("id"), "clinic_id", "session_id", "token_id", "action",
                    payload.alias("payload"), F.col("ts").alias("performed_at"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic, day and reason: how many commands the queue refused."""
    r = rp.rejects_view(replay_effects(spark, data_dir))
    return r.groupBy("clinic_id", "session_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day report for every session of the log: tokens by outcome, consultation times, rejects.

    The effects come out of the replay already partitioned by session, so this
    aggregation adds no shuffle.  Sessions that were never opened appear with
    a null session_id and only their rejected commands.
    """
    e = replay_effects(spark, data_dir)
    kind, status = F.col("kind"), F.col("status")
    tok = kind == "token"
    con = kind == "consult"
    ses = kind == "session"
    dur = F.when(con, F.col("duration").cast("bigint"))
    g = e.groupBy("clinic_id", "session_date").agg(
        F.max(F.when(ses, F.col("session_id"))).alias("session_id"),
        F.max(F.when(ses, F.timestamp_micros("ts_us"))).alias("opened_at"),
        F.max(F.when(ses, F.timestamp_micros("close_us"))).alias("closed_at"),
        F.max(F.when(ses, F.col("active"))).alias("is_active"),
        F.count_if(tok).alias("issued"),
        F.count_if(tok & (status == "done")).alias("done"),
        F.count_if(tok & (status == "skipped")).alias("skipped"),
        F.count_if(tok & (status == "no_show")).alias("no_shows"),
        F.count_if(tok & (status == "serving")).alias("serving"),
        F.count_if(tok & (status == "waiting")).alias("waiting"),
        F.count_if(con).alias("consultations"),
        F.sum(dur).alias("dur_sum"), F.min(dur).alias("min_consult_secs"), F.max(dur).alias("max_consult_secs"),
        F.max(F.when(ses, F.col("avg"))).alias("final_avg_secs"),
        F.max(F.when(ses, F.col("mode"))).alias("avg_mode"),
        F.count_if(kind == "reject").alias("rejected"),
    )
    from frontdesk.functions.columns import mean_half_up

    return g.select(
        "clinic_id", "session_date", "session_id", "opened_at", "closed_at", "is_active", "issued", "done",
        "skipped", "no_shows", "serving", "waiting", "consultations",
        mean_half_up("dur_sum", "consultations").alias("mean_consult_secs"),
        F.col("min_consult_secs").cast("int").alias("min_consult_secs"),
        F.col("max_consult_secs").cast("int").alias("max_consult_secs"), "final_avg_secs", "avg_mode", "rejected")


def sms_outbox(effects: DataFrame, patients: DataFrame) -> DataFrame:
    """Outbox rows from the replay's notices: each (token, trigger) once, for patients with a phone.

    'two_ahead' is due the first time a waiting token comes within two places
    of the head; 'your_turn' when it is called.
    """
    n = rp.notices_view(effects).join(patients, "patient_cmd", "inner").filter(F.col("phone").isNotNull())
    body = F.when(F.col("trigger_event") == "two_ahead",
                  F.format_string("Token T-%03d: two patients ahead of you. Please be ready.", "token_number")
                  ).otherwise(F.format_string("Token T-%03d: it is your turn now.", "token_number"))
    return n.select(
        (F.col("token_id") * 2 + F.when(F.col("trigger_event") == "your_turn", 1).otherwise(0)).alias("id"),
        "token_id", "clinic_id", "session_id", "patient_id", "phone", "trigger_event",
        body.alias("message_body"), F.lit("pending").alias("status"), F.col("at").alias("scheduled_at"),
        F.lit(0).cast("smallint").alias("retry_count"), F.col("at").alias("created_at"))


def sms_notify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's 'two ahead' and 'your turn' text messages from the replayed queue, once each."""
    return sms_outbox(replay_effects(spark, data_dir), patient_of_add(spark, data_dir))


def write_sms_outbox(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Append new outbox rows to ``<out_dir>/sms_outbox``; rows already there are not written again."""
    from frontdesk.sources.sinks import append_new

    return append_new(spark, sms_notify_job(spark, data_dir), f"{out_dir}/sms_outbox",
                      keys=["token_id", "trigger_event"])
