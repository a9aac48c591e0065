"""The visit table: every stored token with what clinic owners ask about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import elapsed_seconds_truncated
from frontdesk.operators.ranking import rank_within
from frontdesk.sources.sinks import write_snapshot
from frontdesk.sources.tables import read_table

VISIT_FACTS_SQL = """
WITH consults AS (
  SELECT token_id, arg_min(duration_seconds, (recorded_at, id)) AS consult_secs FROM consult_time_log GROUP BY token_id),
messages AS (
  SELECT token_id, count(*) AS texts, count(*) FILTER (WHERE status = 'delivered') AS texts_delivered
  FROM sms_notifications GROUP BY token_id)
SELECT t.id AS token_id, t.clinic_id, c.name AS clinic_name, t.session_id, s.session_date, t.patient_id,
       row_number() OVER (PARTITION BY t.patient_id ORDER BY t.created_at, t.id) AS visit_number,
       t.status, t.requeued_from IS NOT NULL AS requeued,
       trunc((epoch_us(t.called_at) - epoch_us(t.created_at)) / 1000000)::BIGINT AS wait_secs,
       consults.consult_secs, coalesce(texts, 0) AS texts, coalesce(texts_delivered, 0) AS texts_delivered
FROM tokens t
LEFT JOIN clinics c ON c.id = t.clinic_id
LEFT JOIN queue_sessions s ON s.id = t.session_id
LEFT JOIN consults ON consults.token_id = t.id
LEFT JOIN messages ON messages.token_id = t.id
"""


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored token: clinic, day, the patient's how-manyth visit, wait, consultation and text messages.

    Every token counts as a visit, whatever became of it.  Of several logged consultations the earliest counts.
    Consultations and messages are summed up per token before they are joined, so no token appears twice.
    """
    tokens = read_table(spark, data_dir, "tokens").select(
        F.col("id").alias("token_id"), "clinic_id", "session_id", "patient_id", "status", "created_at",
        F.col("requeued_from").isNotNull().alias("requeued"),
        elapsed_seconds_truncated("created_at", "called_at").alias("wait_secs"))
    # Walk-ins may share one placeholder patient, who then has a large part of all visits.
    numbered = rank_within(tokens, ["patient_id"], [F.col("created_at"), F.col("token_id")], "visit_number")
    clinics = read_table(spark, data_dir, "clinics").select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    sessions = read_table(spark, data_dir, "queue_sessions").select(F.col("id").alias("session_id"), "session_date")
    consults = read_table(spark, data_dir, "consult_time_log").groupBy("token_id").agg(
        F.min_by("duration_seconds", F.struct("recorded_at", "id")).alias("consult_secs"))
    messages = read_table(spark, data_dir, "sms_notifications").groupBy("token_id").agg(
        F.count("*").alias("texts"), F.count_if(F.col("status") == "delivered").alias("texts_delivered"))
    return (numbered.join(consults, "token_id", "left").join(messages, "token_id", "left")
            .join(sessions, "session_id", "left").join(clinics, "clinic_id", "left")
            .select("token_id", "clinic_id", "clinic_name", "session_id", "session_date", "patient_id", "visit_number",
                    "status", "requeued", "wait_secs", "consult_secs", F.coalesce("texts", F.lit(0)).alias("texts"),
                    F.coalesce("texts_delivered", F.lit(0)).alias("texts_delivered")))


def write_visit_facts(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the visit table as a new snapshot under ``<out_dir>/visit_facts`` and return its path."""
    return write_snapshot(visit_facts(spark, data_dir), out_dir, "visit_facts")
