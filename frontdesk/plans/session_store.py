"""New versions of the stored session history: console requests applied to it, and the command log's sessions added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.operators import replay as rp
from frontdesk.plans.console import END_REQUESTS_SQL, START_SESSIONS_SQL, end_requests, started_sessions
from frontdesk.plans.queue_jobs import history_tokens, patient_of_add, replay_effects
from frontdesk.schema import schema_of
from frontdesk.sources.sinks import publish_version
from frontdesk.sources.tables import read_table
from frontdesk.spark import scratch_dir

APPLY_SESSION_REQUESTS_SQL = f"""
WITH created AS (
  SELECT s.session_id AS id, s.clinic_id, s.session_date, true AS is_active, a.received_at AS opened_at,
         NULL::TIMESTAMPTZ AS closed_at, 0 AS total_tokens_issued, 0 AS total_tokens_done, 600 AS avg_consult_secs,
         'auto' AS avg_mode, NULL::VARCHAR AS notes, true AS is_new
  FROM ({START_SESSIONS_SQL}) s JOIN api_requests a USING (req_id) WHERE s.outcome = 'created'),
store AS (SELECT *, false AS is_new FROM queue_sessions UNION ALL SELECT * FROM created),
ended AS (
  SELECT s.id, min(e.received_at) AS ended_at
  FROM store s JOIN ({END_REQUESTS_SQL}) e ON e.sid = s.id AND e.clinic_id = s.clinic_id
  WHERE s.is_active AND (NOT s.is_new OR e.received_at > s.opened_at
                         OR (e.received_at = s.opened_at AND e.req_id > s.id))
  GROUP BY s.id)
SELECT s.* EXCLUDE (is_new) REPLACE (s.is_active AND e.id IS NULL AS is_active,
                                     coalesce(e.ended_at, s.closed_at) AS closed_at)
FROM store s LEFT JOIN ended e ON e.id = s.id
"""


def apply_session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole session store after the console's start and end requests, applied in the order of arrival.

    A start adds a session if its clinic has none on that day.  An end closes the named session of its clinic if it is
    active, be it stored or started by an earlier request.  Every other request changes nothing.

    Each request can matter in one way only, so no task has to go through them one by one: the first start of a
    clinic's day is found by that day, and the first end that comes after the start by the session's id.
    """
    stored = read_table(spark, data_dir, "queue_sessions").withColumn("starts_after", F.lit(None).cast("struct<at:timestamp,id:bigint>"))
    created = started_sessions(spark, data_dir).withColumn("starts_after", F.struct(F.col("opened_at").alias("at"), "id"))
    store = stored.unionByName(created)
    ends = end_requests(spark, data_dir).select(
        F.col("session_id").alias("id"), "clinic_id", F.struct(F.col("received_at").alias("at"), F.col("req_id").alias("id")).alias("end"))
    ended = (store.filter("is_active").select("id", "clinic_id", "starts_after").join(ends, ["id", "clinic_id"])
             .filter("starts_after is null or end > starts_after").groupBy("id").agg(F.min("end.at").alias("ended_at")))
    closes = F.col("ended_at").isNotNull()
    return (store.join(ended, "id", "left").withColumn("is_active", F.col("is_active") & ~closes)
            .withColumn("closed_at", F.coalesce("ended_at", "closed_at")).select(*schema_of("queue_sessions").names))


def write_session_requests(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish the session store with the requests applied as a new version, and return its folder."""
    return publish_version({"queue_sessions": apply_session_requests(spark, data_dir)}, out_dir)


def _new_sessions(effects: DataFrame, stored: DataFrame) -> DataFrame:
    """Replayed sessions of clinic-days that the store lacks, in its shape."""
    known = stored.select("clinic_id", "session_date")
    return (rp.sessions_view(effects).join(known, ["clinic_id", "session_date"], "left_anti")
            .withColumn("notes", F.lit(None).cast("string")).select(*schema_of("queue_sessions").names))


def extend_session_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """The stored sessions, unchanged, and the sessions of the command log on clinic-days that the store lacks.

    ``history_dir`` holds the stored history if it isn't in ``data_dir``, for example an earlier version of this job.
    """
    stored = read_table(spark, history_dir or data_dir, "queue_sessions")
    return stored.unionByName(_new_sessions(replay_effects(spark, data_dir), stored))


def write_session_history(spark: SparkSession, data_dir: str, out_dir: str, history_dir: str | None = None) -> str:
    """Publish the extended history as one version: sessions, their tokens and their consultations.

    The log is replayed once.  Tokens and consultations are added only for sessions that are, so a run on its own
    output adds nothing.
    """
    source = history_dir or data_dir
    effects = rp.materialize(replay_effects(spark, data_dir), spark, scratch_dir(spark, "history"))
    stored = read_table(spark, source, "queue_sessions")
    sessions = _new_sessions(effects, stored)
    added = sessions.select(F.col("id").alias("session_id"))

    def extended(name: str, rows: DataFrame) -> DataFrame:
        new = rows.join(added, "session_id", "left_semi").select(*schema_of(name).names)
        return read_table(spark, source, name).unionByName(new)

    return publish_version({
        "queue_sessions": stored.unionByName(sessions),
        "tokens": extended("tokens", history_tokens(effects, patient_of_add(spark, data_dir))),
        "consult_time_log": extended("consult_time_log", rp.consult_log_view(effects))}, out_dir)
