"""Text-message history: applying provider delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import utc_month_start
from frontdesk.sources.requests import INTEGER_TYPES, is_whole_json, json_field
from frontdesk.sources.tables import read_table

# Receipt statuses that count, and their precedence when two receipts share a time.
RECEIPT_RANK = {"SENT": 1, "FAILED": 2, "DELIVERED": 3}


def winning_receipts(receipts: DataFrame) -> DataFrame:
    """Per provider message id, the receipt that decides the outcome.

    Status is compared trimmed and case-insensitively; only SENT, DELIVERED
    and FAILED count.  The latest ts wins; on equal ts DELIVERED beats FAILED
    beats SENT.  Repeated rows collapse in the aggregation, which combines
    map-side, so a message with many reports stays cheap.
    """
    st = F.upper(F.regexp_replace("status", r"^\s+|\s+$", ""))
    rank = F.when(st == "SENT", 1).when(st == "FAILED", 2).when(st == "DELIVERED", 3)
    r = receipts.select("provider_msg_id", "ts", "response", st.alias("st"), rank.alias("rank")).filter(
        F.col("rank").isNotNull())
    order = F.struct("ts", "rank", F.coalesce("response", F.lit("")))
    return r.groupBy("provider_msg_id").agg(F.max_by(F.struct("ts", "st", "response"), order).alias("w")).select(
        "provider_msg_id", F.col("w.ts").alias("r_ts"), F.col("w.st").alias("r_status"),
        F.col("w.response").alias("r_response"))


SMS_DELIVERY_UPDATE_JOB_SQL = r"""
WITH r AS (
  SELECT DISTINCT provider_msg_id, ts, response, upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
  FROM receipts),
k AS (
  SELECT *, CASE st WHEN 'SENT' THEN 1 WHEN 'FAILED' THEN 2 WHEN 'DELIVERED' THEN 3 END AS rank
  FROM r WHERE st IN ('SENT', 'FAILED', 'DELIVERED')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_msg_id ORDER BY ts DESC, rank DESC,
                                 coalesce(response, '') DESC) AS rn FROM k) WHERE rn = 1)
SELECT s.id,
       CASE WHEN w.st IS NOT NULL THEN lower(w.st) ELSE s.status END AS status,
       CASE WHEN w.st IS NOT NULL THEN coalesce(s.sent_at, w.ts) ELSE s.sent_at END AS sent_at,
       CASE WHEN w.st = 'DELIVERED' THEN w.ts ELSE s.delivered_at END AS delivered_at,
       CASE WHEN w.st = 'FAILED' THEN w.ts ELSE s.failed_at END AS failed_at,
       CASE WHEN w.st = 'FAILED' THEN
         (CASE WHEN json_valid(w.response) THEN json_extract_string(w.response, '$.err') END)
         ELSE s.failure_reason END AS failure_reason
FROM sms_notifications s LEFT JOIN w ON w.provider_msg_id = s.provider_msg_id
"""


def apply_receipts(sms: DataFrame, receipts: DataFrame) -> DataFrame:
    """The SMS history with each message's winning receipt applied (full rows, same schema)."""
    w = winning_receipts(receipts)
    j = sms.join(w, "provider_msg_id", "left")
    won = F.col("r_status").isNotNull()
    err = F.try_variant_get(F.try_parse_json("r_response"), "$.err", "string")
    return j.select(
        *[c for c in sms.columns if c not in ("status", "sent_at", "delivered_at", "failed_at", "failure_reason")],
        F.when(won, F.lower("r_status")).otherwise(F.col("status")).alias("status"),
        F.when(won, F.coalesce("sent_at", "r_ts")).otherwise(F.col("sent_at")).alias("sent_at"),
        F.when(F.col("r_status") == "DELIVERED", F.col("r_ts")).otherwise(F.col("delivered_at")).alias("delivered_at"),
        F.when(F.col("r_status") == "FAILED", F.col("r_ts")).otherwise(F.col("failed_at")).alias("failed_at"),
        F.when(F.col("r_status") == "FAILED", err).otherwise(F.col("failure_reason")).alias("failure_reason"),
    ).select(*sms.columns)


def sms_delivery_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply provider delivery receipts to the SMS history: (id, status, sent/delivered/failed times, reason)."""
    updated = apply_receipts(read_table(spark, data_dir, "sms_notifications"), read_table(spark, data_dir, "receipts"))
    return updated.select("id", "status", "sent_at", "delivered_at", "failed_at", "failure_reason")


UNKNOWN_RECEIPTS_SQL = """
SELECT * FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM sms_notifications s WHERE s.provider_msg_id = r.provider_msg_id)
"""


def unknown_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose provider message id matches no message (set aside by the delivery update)."""
    sms = read_table(spark, data_dir, "sms_notifications").select("provider_msg_id")
    return read_table(spark, data_dir, "receipts").join(sms, "provider_msg_id", "left_anti")


def write_sms_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the updated SMS history as a new snapshot folder (the one read is never overwritten)."""
    from frontdesk.sources.sinks import write_snapshot

    updated = apply_receipts(read_table(spark, data_dir, "sms_notifications"), read_table(spark, data_dir, "receipts"))
    return write_snapshot(updated, out_dir, "sms_notifications")


SMS_BILLING_SQL = """
WITH m AS (
  SELECT *, CASE WHEN json_valid(provider_response) AND json_type(provider_response) = 'OBJECT'
                  AND json_type(provider_response, '$.credits') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract(provider_response, '$.credits') AS BIGINT) END AS charged
  FROM sms_notifications WHERE provider_msg_id IS NOT NULL)
SELECT clinic_id, provider, date_trunc('month', sent_at)::DATE AS month, count(*) AS messages,
       coalesce(sum(charged), 0)::BIGINT AS credits,
       coalesce(sum(charged) FILTER (WHERE status = 'failed'), 0)::BIGINT AS credits_failed,
       count(*) FILTER (WHERE charged IS NULL) AS without_credits
FROM m GROUP BY ALL
"""


def sms_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits that providers charged, per clinic, provider and UTC month of sending, to reconcile their bills.

    ``without_credits`` counts the messages whose response names no whole number of credits, to be asked for.
    """
    handed_over = read_table(spark, data_dir, "sms_notifications").filter("provider_msg_id is not null")
    response = F.when(is_whole_json("provider_response"), F.try_parse_json("provider_response"))
    charged = F.when(F.schema_of_variant(response).startswith("OBJECT"), json_field(response, "credits", "bigint", INTEGER_TYPES))
    return (handed_over.withColumn("charged", charged).groupBy("clinic_id", "provider", utc_month_start("sent_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("charged"), F.lit(0)).alias("credits"),
                 F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("charged"))), F.lit(0)).alias("credits_failed"),
                 F.count_if(F.col("charged").isNull()).alias("without_credits")))


SMS_TIMELINESS_SQL = """
SELECT n.clinic_id, date_trunc('month', t.called_at)::DATE AS month, count(*) AS messages,
       count(*) FILTER (WHERE n.delivered_at <= t.called_at) AS in_time,
       count(*) FILTER (WHERE n.delivered_at > t.called_at) AS late,
       count(*) FILTER (WHERE n.delivered_at IS NULL) AS undelivered,
       avg((epoch_us(t.called_at) - epoch_us(n.delivered_at)) / 1e6) AS mean_lead_secs
FROM sms_notifications n JOIN tokens t ON t.id = n.token_id
WHERE n.trigger_event = 'two_ahead' AND t.called_at IS NOT NULL GROUP BY ALL
"""


def sms_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many 'two ahead' messages reached patients before they were called, per clinic and UTC month of the call."""
    messages = read_table(spark, data_dir, "sms_notifications").filter("trigger_event = 'two_ahead'").select(
        "token_id", "clinic_id", "delivered_at")
    calls = read_table(spark, data_dir, "tokens").filter("called_at is not null").select(F.col("id").alias("token_id"), "called_at")
    lead = (F.unix_micros("called_at") - F.unix_micros("delivered_at")) / 1_000_000
    return (messages.join(calls, "token_id").withColumn("lead", lead)
            .groupBy("clinic_id", utc_month_start("called_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.expr("lead >= 0")).alias("in_time"), F.count_if(F.expr("lead < 0")).alias("late"),
                 F.count_if(F.expr("lead is null")).alias("undelivered"), F.avg("lead").alias("mean_lead_secs")))
