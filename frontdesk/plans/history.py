"""Jobs over the stored history: end-of-day close, requeue lineage, the audit timeline, log upkeep and exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontdesk.functions.columns import elapsed_seconds_rounded, utc_midnight
from frontdesk.plans.common import as_date, latest_date
from frontdesk.sources.tables import read_table

END_OF_DAY_CLOSE_SQL = """
SELECT s.id AS session_id, s.clinic_id, s.session_date,
       (s.session_date + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS closed_at,
       count(t.id) FILTER (WHERE t.status = 'waiting') AS no_shows,
       count(t.id) FILTER (WHERE t.status = 'serving') AS still_serving
FROM queue_sessions s LEFT JOIN tokens t ON t.session_id = s.id
WHERE s.is_active AND s.session_date < DATE '2024-11-30'
GROUP BY s.id, s.clinic_id, s.session_date
"""


def _close_targets(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    sessions = read_table(spark, data_dir, "queue_sessions")
    day = as_date(as_of) if as_of is not None else latest_date(sessions, "session_date")
    return sessions.filter(F.col("is_active") & (F.col("session_date") < F.lit(day))).withColumn(
        "close_at", utc_midnight(F.date_add("session_date", 1)))


def end_of_day_close(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Sessions left active before ``as_of`` (default: the latest session date), with how many waiting
    tokens become no-shows and how many serving tokens stay; closing time is midnight UTC after the day."""
    targets = _close_targets(spark, data_dir, as_of)
    t = (read_table(spark, data_dir, "tokens").filter(F.col("status").isin("waiting", "serving"))
         .join(targets.select(F.col("id").alias("session_id")), "session_id", "left_semi")
         .groupBy("session_id").agg(F.count_if(F.col("status") == "waiting").alias("no_shows"),
                                    F.count_if(F.col("status") == "serving").alias("still_serving")))
    j = targets.join(t, targets["id"] == t["session_id"], "left")
    return j.select(targets["id"].alias("session_id"), "clinic_id", "session_date",
                    F.col("close_at").alias("closed_at"), F.coalesce("no_shows", F.lit(0)).alias("no_shows"),
                    F.coalesce("still_serving", F.lit(0)).alias("still_serving"))


def write_end_of_day(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> dict[str, str]:
    """Write new queue_sessions and tokens snapshots with the closes applied, and the close audit rows."""
    from frontdesk.sources.sinks import write_snapshot

    targets = _close_targets(spark, data_dir, as_of).select(F.col("id").alias("tid"), "close_at")
    s = read_table(spark, data_dir, "queue_sessions")
    s2 = s.join(targets, s["id"] == targets["tid"], "left").select(
        *[F.when(F.col("tid").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias(c) if c == "is_active"
          else F.coalesce("close_at", "closed_at").alias(c) if c == "closed_at" else F.col(c)
          for c in s.columns])
    t = read_table(spark, data_dir, "tokens")
    hit = targets.withColumnRenamed("tid", "session_id")
    t2 = t.join(hit, "session_id", "left")
    noshow = F.col("close_at").isNotNull() & (F.col("status") == "waiting")
    t2 = t2.select(*[F.when(noshow, F.lit("no_show")).otherwise(F.col("status")).alias(c) if c == "status"
                     else F.when(noshow, F.col("close_at")).otherwise(F.col("done_at")).alias(c) if c == "done_at"
                     else F.col(c) for c in t.columns])
    audit = targets.join(s, s["id"] == targets["tid"]).select(
        F.col("tid").alias("session_id"), "clinic_id", F.lit("close_session").alias("action"),
        F.to_json(F.struct(F.col("close_at").alias("closed_at")),
                  {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX", "timeZone": "UTC"})
        .alias("payload"), F.col("close_at").alias("performed_at"))
    return {"queue_sessions": write_snapshot(s2, out_dir, "queue_sessions"),
            "tokens": write_snapshot(t2, out_dir, "tokens"),
            "close_audit": write_snapshot(audit, out_dir, "close_audit")}


REQUEUE_LINEAGE_SQL = """
WITH RECURSIVE walk(token_id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM tokens
  UNION ALL
  SELECT w.token_id, t.requeued_from, w.depth + 1, list_append(w.path, t.requeued_from)
  FROM walk w JOIN tokens t ON t.id = w.cur JOIN tokens p ON p.id = t.requeued_from
  WHERE NOT list_contains(w.path, t.requeued_from)),
last AS (SELECT token_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path
         FROM walk GROUP BY token_id)
SELECT l.token_id,
       CASE WHEN list_contains(l.path, t.requeued_from) THEN NULL ELSE l.cur END AS origin_id,
       CASE WHEN list_contains(l.path, t.requeued_from) THEN NULL ELSE l.depth END::INTEGER AS depth,
       t.requeued_from IS NOT NULL AS broken
FROM last l JOIN tokens t ON t.id = l.cur
"""


def requeue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token, the original token of its requeue chain and how many requeues deep it is.

    Pointer jumping: each round every unresolved token jumps to where its
    current ancestor had got to, so chains of length n resolve in about
    log2(n) rounds of one join each.  Only unresolved tokens move and are
    rewritten each round; resolved ones are only looked up.  A link to a
    missing token stops the chain there (broken); tokens on or behind a cycle
    never resolve and get null origin and depth (broken).  Each round's new
    state is checkpointed, so the plan stays shallow whatever the number of
    rounds.
    """
    from frontdesk.spark import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    t = read_table(spark, data_dir, "tokens").select(F.col("id").alias("token_id"), "requeued_from")
    ids = t.select(F.col("token_id").alias("link"), F.lit(True).alias("link_ok"))
    # link state of every token: its parent and whether that parent exists
    links = t.join(ids, t["requeued_from"] == ids["link"], "left").select(
        "token_id", F.col("requeued_from").alias("link"), F.coalesce("link_ok", F.lit(False)).alias("link_ok"))
    # state: cur = ancestor reached after `depth` links; done when cur has no valid link
    state = links.select("token_id", F.when(F.col("link_ok"), F.col("link")).otherwise(F.col("token_id")).alias("cur"),
                         F.when(F.col("link_ok"), 1).otherwise(0).alias("depth"))
    cur_links = links.select(F.col("token_id").alias("cur"), F.col("link_ok").alias("cur_link_ok"))
    state = state.join(cur_links, "cur").checkpoint()
    # Only unresolved tokens move; resolved ones are set aside once and only looked up.
    resolved = [state.filter(~F.col("cur_link_ok"))]
    pending = state.filter("cur_link_ok").checkpoint()
    left = pending.count()
    while left:
        lookup = state.select(F.col("token_id").alias("cur"), F.col("cur").alias("next_cur"),
                              F.col("depth").alias("next_depth"))
        moved = pending.join(lookup, "cur").select(
            "token_id", F.col("next_cur").alias("cur"), (F.col("depth") + F.col("next_depth")).alias("depth"))
        moved = moved.join(cur_links, "cur").checkpoint()
        pending = moved.filter("cur_link_ok").checkpoint()
        now = pending.count()
        resolved.append(moved.filter(~F.col("cur_link_ok")))
        state = reduce(DataFrame.unionByName, resolved + [pending])  # pieces are all checkpointed
        if now == left:
            break  # what is left sits on or behind a cycle
        left = now
    final = reduce(DataFrame.unionByName, resolved + [pending])
    return _finish_lineage(final, links)


def _finish_lineage(state: DataFrame, links: DataFrame) -> DataFrame:
    """origin, depth and broken from the final pointer state."""
    origin_links = links.select(F.col("token_id").alias("cur"), F.col("link").alias("origin_link"))
    s = state.join(origin_links, "cur")
    cyclic = F.col("cur_link_ok")
    return s.select(
        "token_id", F.when(~cyclic, F.col("cur")).alias("origin_id"),
        F.when(~cyclic, F.col("depth")).cast("int").alias("depth"),
        (cyclic | F.col("origin_link").isNotNull()).alias("broken"))


ACTION_TIMELINE_SQL = """
WITH a AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS ok
  FROM receptionist_actions)
SELECT id, clinic_id, session_id, token_id, action, performed_at,
       row_number() OVER (PARTITION BY clinic_id ORDER BY performed_at DESC, id DESC) AS rank,
       CASE WHEN ok AND json_type(payload, '$.patient_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.patient_id') AS BIGINT) END AS patient_id,
       CASE WHEN ok AND json_type(payload, '$.token_number') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.token_number') AS INTEGER) END AS token_number,
       CASE WHEN ok AND json_type(payload, '$.queue_order') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.queue_order') AS INTEGER) END AS queue_order,
       CASE WHEN ok AND json_type(payload, '$.called_token_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.called_token_id') AS BIGINT) END AS called_token_id,
       CASE WHEN ok AND json_type(payload, '$.previous_duration_secs') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.previous_duration_secs') AS INTEGER) END AS previous_duration_secs,
       CASE WHEN ok AND json_type(payload, '$.seconds') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.seconds') AS INTEGER) END AS seconds,
       CASE WHEN ok AND json_type(payload, '$.mode') = 'VARCHAR' THEN json_extract_string(payload, '$.mode') END AS mode
FROM a
"""


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail per clinic, newest first (rank 1 = latest), with payload fields as typed columns.

    A field is null when absent, JSON null, of another JSON type, or when the
    payload is null, truncated or not a JSON object.  The rank is computed
    with ``rank_within``, so a busy clinic's trail is numbered by many tasks.
    """
    from frontdesk.operators.ranking import rank_within
    from frontdesk.sources.requests import INTEGER_TYPES, json_field

    a = read_table(spark, data_dir, "receptionist_actions")
    v = F.try_parse_json("payload")
    obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    a = rank_within(a, ["clinic_id"], [F.desc("performed_at"), F.desc("id")])
    a = a.withColumn("_v", F.when(obj, v))
    j = F.col("_v")
    return a.select(
        "id", "clinic_id", "session_id", "token_id", "action", "performed_at", "rank",
        json_field(j, "patient_id", "bigint", INTEGER_TYPES).alias("patient_id"),
        json_field(j, "token_number", "int", INTEGER_TYPES).alias("token_number"),
        json_field(j, "queue_order", "int", INTEGER_TYPES).alias("queue_order"),
        json_field(j, "called_token_id", "bigint", INTEGER_TYPES).alias("called_token_id"),
        json_field(j, "previous_duration_secs", "int", INTEGER_TYPES).alias("previous_duration_secs"),
        json_field(j, "seconds", "int", INTEGER_TYPES).alias("seconds"),
        json_field(j, "mode", "string", ("STRING",)).alias("mode"))


APPEND_CONSULT_LOG_SQL = """
SELECT * FROM (
  SELECT t.id AS token_id, t.clinic_id, t.session_id,
         (CASE WHEN d >= 0 THEN (d + 500000) // 1000000 ELSE -((-d + 500000) // 1000000) END)::INTEGER
           AS duration_seconds,
         t.done_at AS recorded_at
  FROM (SELECT *, epoch_us(done_at) - epoch_us(called_at) AS d FROM tokens
        WHERE status = 'done' AND called_at IS NOT NULL AND done_at IS NOT NULL) t
  WHERE t.id NOT IN (SELECT token_id FROM consult_time_log))
WHERE duration_seconds > 0
"""


def append_consult_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished consultations missing from the log: done tokens with a positive rounded duration."""
    t = read_table(spark, data_dir, "tokens").filter(
        (F.col("status") == "done") & F.col("called_at").isNotNull() & F.col("done_at").isNotNull())
    c = t.select(F.col("id").alias("token_id"), "clinic_id", "session_id",
                 elapsed_seconds_rounded("called_at", "done_at").cast("int").alias("duration_seconds"),
                 F.col("done_at").alias("recorded_at")).filter(F.col("duration_seconds") > 0)
    logged = read_table(spark, data_dir, "consult_time_log").select("token_id")
    return c.join(logged, "token_id", "left_anti")


def run_append_consult_log(spark: SparkSession, data_dir: str, log_path: str) -> int:
    """Append the missing consultations to the log at ``log_path``; a rerun appends nothing.

    The log row id is the token id, so the log keeps one row per token.
    """
    from frontdesk.sources.sinks import append_new

    rows = append_consult_log(spark, data_dir).withColumn("id", F.col("token_id"))
    return append_new(spark, rows, log_path, keys=["token_id"])


_EXPORT_COLS = ("id", "session_date", "is_active", "opened_at", "closed_at", "total_tokens_issued",
                "total_tokens_done", "avg_consult_secs")


def export_session_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session as (id, json): eight keys, nulls written as JSON null, dates yyyy-MM-dd and
    timestamps ISO-8601 instants in UTC."""
    s = read_table(spark, data_dir, "queue_sessions")
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"}
    return s.select("id", F.to_json(F.struct(*_EXPORT_COLS), opts).alias("json"))


def write_session_json(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the session JSON lines to a folder."""
    export_session_json(spark, data_dir).select("json").write.mode("overwrite").text(path)


LOAD_TABLE_SQL = "SELECT * FROM clinics"


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the clinic registry with declared defaults for missing columns."""
    from frontdesk.sources.tables import load_table as typed_scan
    from frontdesk.sources.tables import table_path

    return typed_scan(spark, table_path(data_dir, "clinics"), "clinics")
