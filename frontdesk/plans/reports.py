"""Reports over the stored tables of the operational database.

Every job aggregates each side before joining (so a session's tokens and its
log rows never multiply each other), filters before it shuffles, and lets
Spark's adaptive execution choose broadcast or sort-merge joins from runtime
sizes.  Each job has SQL beside it that states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontdesk.functions.columns import (
    elapsed_seconds_rounded,
    elapsed_seconds_truncated,
    mean_half_up,
    month_start,
    token_label,
    utc_month_start,
)
from frontdesk.operators.ranking import rank_within
from frontdesk.plans.common import as_date, latest_date
from frontdesk.sources.tables import read_table

_SECS = 1_000_000.0


def _latest_sms(sms: DataFrame) -> DataFrame:
    """Newest row per token by (created_at, id)."""
    order = F.struct("created_at", "id")
    return sms.groupBy("token_id").agg(
        F.max_by("status", order).alias("status"),
        F.max_by("trigger_event", order).alias("trigger_event"),
        F.max("created_at").alias("created_at"),
    )


QUEUE_STATE_SQL = """
WITH live AS (SELECT * FROM tokens WHERE status IN ('waiting', 'serving')),
heads AS (SELECT session_id, min(queue_order) AS head FROM live GROUP BY session_id),
sms AS (
  SELECT token_id, status FROM (
    SELECT token_id, status,
           row_number() OVER (PARTITION BY token_id ORDER BY created_at DESC, id DESC) AS rn
    FROM sms_notifications) WHERE rn = 1)
SELECT t.id AS token_id, t.session_id, t.clinic_id, t.token_number,
       printf('T-%03d', t.token_number) AS label, p.name AS patient_name, t.status, t.queue_order,
       t.called_at,
       CASE WHEN t.status = 'waiting' THEN (t.queue_order - h.head)::INTEGER END AS tokens_ahead,
       CASE WHEN t.status = 'waiting' THEN ((t.queue_order - h.head) * s.avg_consult_secs)::INTEGER END
         AS est_wait_seconds,
       m.status AS sms_status
FROM live t
JOIN heads h ON h.session_id = t.session_id
LEFT JOIN queue_sessions s ON s.id = t.session_id
LEFT JOIN patients p ON p.id = t.patient_id
LEFT JOIN sms m ON m.token_id = t.id
"""


def queue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting and serving tokens with position ahead, estimated wait and latest text status.

    tokens_ahead = queue_order - the lowest queue_order among the session's
    live tokens; est_wait_seconds = tokens_ahead x the session's average.  Both
    are null for the serving token; time already spent serving is not
    subtracted.  Patients and messages are cut down to the live tokens before
    they are joined, so only live rows travel.
    """
    live = read_table(spark, data_dir, "tokens").filter(F.col("status").isin("waiting", "serving"))
    sessions = read_table(spark, data_dir, "queue_sessions").select(
        F.col("id").alias("session_id"), "avg_consult_secs")
    patients = read_table(spark, data_dir, "patients").select(F.col("id").alias("patient_id"), F.col("name"))
    sms = read_table(spark, data_dir, "sms_notifications").select("id", "token_id", "status", "trigger_event",
                                                                   "created_at")
    live_ids = live.select(F.col("id").alias("token_id"))
    latest = _latest_sms(sms.join(live_ids, "token_id", "left_semi")).select(
        "token_id", F.col("status").alias("sms_status"))
    patients = patients.join(live.select("patient_id"), "patient_id", "left_semi")
    head = F.min("queue_order").over(Window.partitionBy("session_id"))
    waiting = F.col("status") == "waiting"
    t = (live.withColumn("ahead", F.col("queue_order") - head)
         .join(sessions, "session_id", "left")
         .join(patients, "patient_id", "left")
         .join(latest, F.col("id") == latest["token_id"], "left"))
    return t.select(
        F.col("id").alias("token_id"), "session_id", "clinic_id", "token_number",
        token_label("token_number").alias("label"), F.col("name").alias("patient_name"), "status",
        "queue_order", "called_at",
        F.when(waiting, F.col("ahead")).cast("int").alias("tokens_ahead"),
        F.when(waiting, F.col("ahead") * F.col("avg_consult_secs")).cast("int").alias("est_wait_seconds"),
        "sms_status",
    )


CONSULT_DURATIONS_SQL = """
SELECT id AS token_id, session_id, clinic_id,
       CASE WHEN d >= 0 THEN (d + 500000) // 1000000 ELSE -((-d + 500000) // 1000000) END AS duration_seconds
FROM (SELECT *, epoch_us(done_at) - epoch_us(called_at) AS d FROM tokens
      WHERE status = 'done' AND called_at IS NOT NULL AND done_at IS NOT NULL)
"""


def consult_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultation length of every finished token, in whole seconds rounded half away from zero."""
    t = read_table(spark, data_dir, "tokens").filter(
        (F.col("status") == "done") & F.col("called_at").isNotNull() & F.col("done_at").isNotNull())
    return t.select(F.col("id").alias("token_id"), "session_id", "clinic_id",
                    elapsed_seconds_rounded("called_at", "done_at").alias("duration_seconds"))


ROLLING_AVERAGE_SQL = """
SELECT id, session_id, recorded_at, duration_seconds,
       ((2 * s + n) // (2 * n))::INTEGER AS rolling_avg_secs, n::INTEGER AS samples
FROM (SELECT *,
        sum(duration_seconds::BIGINT) OVER w AS s, count(*) OVER w AS n
      FROM consult_time_log
      WINDOW w AS (PARTITION BY session_id ORDER BY recorded_at, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
"""


def rolling_average(spark: SparkSession, data_dir: str, rows_together: int = 100_000) -> DataFrame:
    """After each logged consultation, the rounded mean of the session's last five durations.

    A session's log is cut into runs of ``rows_together`` rows, each of which also gets the last four rows before it, so no
    task needs a whole large session.
    """
    log = read_table(spark, data_dir, "consult_time_log").select("id", "session_id", "recorded_at", "duration_seconds")
    place = F.col("place") - 1
    run = F.floor(place / rows_together)
    lent = F.struct((run + 1).alias("number"), F.lit(True).alias("lent"))
    own = F.struct(run.alias("number"), F.lit(False).alias("lent"))
    is_last = place % rows_together >= rows_together - 4
    runs = rank_within(log, ["session_id"], [F.col("recorded_at"), F.col("id")], "place").withColumn(
        "run", F.explode(F.when(is_last, F.array(own, lent)).otherwise(F.array(own))))
    w = Window.partitionBy("session_id", "run.number").orderBy("place").rowsBetween(-4, 0)
    s, n = F.sum(F.col("duration_seconds").cast("bigint")).over(w), F.count(F.lit(1)).over(w)
    return runs.select(*log.columns, mean_half_up(s, n).alias("rolling_avg_secs"), n.cast("int").alias("samples"),
                       "run.lent").filter(~F.col("lent")).drop("lent")


TODAY_SUMMARY_SQL = """
SELECT s.clinic_id, c.name AS clinic_name, c.slug, s.id AS session_id, s.session_date, s.is_active,
       s.avg_consult_secs, s.avg_mode, s.total_tokens_issued, s.total_tokens_done,
       s.total_tokens_issued - s.total_tokens_done AS tokens_remaining,
       (SELECT min(t.token_number) FROM tokens t WHERE t.session_id = s.id AND t.status = 'serving')
         AS serving_token_number
FROM queue_sessions s JOIN clinics c ON c.id = s.clinic_id
WHERE s.session_date = DATE '2024-11-30'
"""


def today_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One line per clinic with a session on ``as_of`` (default: the latest session date)."""
    sessions = read_table(spark, data_dir, "queue_sessions")
    day = as_date(as_of) if as_of is not None else latest_date(sessions, "session_date")
    s = sessions.filter(F.col("session_date") == F.lit(day))
    clinics = read_table(spark, data_dir, "clinics").select(
        F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"), "slug")
    serving = (read_table(spark, data_dir, "tokens").filter(F.col("status") == "serving")
               .join(s.select(F.col("id").alias("session_id")), "session_id", "left_semi")
               .groupBy("session_id").agg(F.min("token_number").alias("serving_token_number")))
    return (s.join(clinics, "clinic_id").join(serving, s["id"] == serving["session_id"], "left")
            .select("clinic_id", "clinic_name", "slug", F.col("id").alias("session_id"), "session_date",
                    "is_active", "avg_consult_secs", "avg_mode", "total_tokens_issued", "total_tokens_done",
                    (F.col("total_tokens_issued") - F.col("total_tokens_done")).alias("tokens_remaining"),
                    "serving_token_number"))


SESSION_ANALYTICS_SQL = """
WITH tk AS (
  SELECT session_id, count(*) FILTER (WHERE status = 'skipped') AS skipped,
         count(*) FILTER (WHERE status = 'no_show') AS no_shows
  FROM tokens GROUP BY session_id),
lg AS (
  SELECT session_id, sum(duration_seconds::BIGINT) AS s, count(*) AS n,
         min(duration_seconds) AS mn, max(duration_seconds) AS mx
  FROM consult_time_log GROUP BY session_id)
SELECT q.id AS session_id, q.clinic_id, c.name AS clinic_name, q.session_date, q.total_tokens_issued,
       q.total_tokens_done, coalesce(tk.skipped, 0) AS skipped, coalesce(tk.no_shows, 0) AS no_shows,
       ((2 * lg.s + lg.n) // (2 * lg.n))::INTEGER AS actual_avg_consult_secs,
       lg.mn AS min_consult_secs, lg.mx AS max_consult_secs, q.opened_at, q.closed_at
FROM queue_sessions q
LEFT JOIN clinics c ON c.id = q.clinic_id
LEFT JOIN tk ON tk.session_id = q.id
LEFT JOIN lg ON lg.session_id = q.id
"""


def session_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: outcome counts and actual consultation times, each side aggregated before the join."""
    q = read_table(spark, data_dir, "queue_sessions")
    clinics = read_table(spark, data_dir, "clinics").select(F.col("id").alias("clinic_id"),
                                                            F.col("name").alias("clinic_name"))
    tk = read_table(spark, data_dir, "tokens").groupBy("session_id").agg(
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"))
    lg = read_table(spark, data_dir, "consult_time_log").groupBy("session_id").agg(
        F.sum(F.col("duration_seconds").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n"),
        F.min("duration_seconds").alias("min_consult_secs"), F.max("duration_seconds").alias("max_consult_secs"))
    j = (q.join(clinics, "clinic_id", "left")
         .join(tk, q["id"] == tk["session_id"], "left").drop(tk["session_id"])
         .join(lg, q["id"] == lg["session_id"], "left").drop(lg["session_id"]))
    return j.select(
        F.col("id").alias("session_id"), "clinic_id", "clinic_name", "session_date", "total_tokens_issued",
        "total_tokens_done", F.coalesce("skipped", F.lit(0)).alias("skipped"),
        F.coalesce("no_shows", F.lit(0)).alias("no_shows"),
        mean_half_up("s", "n").alias("actual_avg_consult_secs"), "min_consult_secs", "max_consult_secs",
        "opened_at", "closed_at")


NEXT_UP_SQL = """
SELECT session_id, clinic_id, token_id, token_number, queue_order, patient_name FROM (
  SELECT t.session_id, t.clinic_id, t.id AS token_id, t.token_number, t.queue_order, p.name AS patient_name,
         row_number() OVER (PARTITION BY t.session_id ORDER BY t.queue_order, t.token_number, t.id) AS rn
  FROM tokens t LEFT JOIN patients p ON p.id = t.patient_id
  WHERE t.status = 'waiting') WHERE rn = 1
"""


def next_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head of every waiting line: lowest queue_order (then token_number, then id), with the name."""
    w = read_table(spark, data_dir, "tokens").filter(F.col("status") == "waiting")
    head = w.groupBy("session_id").agg(F.min(F.struct(
        "queue_order", "token_number", F.col("id").alias("token_id"), "clinic_id", "patient_id")).alias("h"))
    head = head.select("session_id", "h.*")
    patients = read_table(spark, data_dir, "patients").select(F.col("id").alias("patient_id"),
                                                              F.col("name").alias("patient_name"))
    patients = patients.join(head.select("patient_id"), "patient_id", "left_semi")
    return head.join(patients, "patient_id", "left").select(
        "session_id", "clinic_id", "token_id", "token_number", "queue_order", "patient_name")


LATEST_SMS_STATUS_SQL = """
SELECT token_id, status, trigger_event, created_at FROM (
  SELECT token_id, status, trigger_event, created_at,
         row_number() OVER (PARTITION BY token_id ORDER BY created_at DESC, id DESC) AS rn
  FROM sms_notifications) WHERE rn = 1
"""


def latest_sms_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest text-message status of every token with messages (ties: highest id)."""
    return _latest_sms(read_table(spark, data_dir, "sms_notifications"))


PATIENT_HISTORY_SQL = """
SELECT p.id AS patient_id, p.name, p.phone, count(t.id) AS visits, count(DISTINCT t.clinic_id) AS clinics,
       min(t.created_at) AS first_visit, max(t.created_at) AS last_visit
FROM patients p LEFT JOIN tokens t ON t.patient_id = p.id
GROUP BY p.id, p.name, p.phone
"""


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: visits, distinct clinics, first and last visit (tokens aggregated before the join)."""
    t = read_table(spark, data_dir, "tokens").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("clinic_id").alias("clinics"),
        F.min("created_at").alias("first_visit"), F.max("created_at").alias("last_visit"))
    p = read_table(spark, data_dir, "patients")
    return p.join(t, p["id"] == t["patient_id"], "left").select(
        p["id"].alias("patient_id"), "name", "phone", F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("clinics", F.lit(0)).alias("clinics"), "first_visit", "last_visit")


CLINIC_MONTHLY_KPIS_SQL = """
WITH s AS (SELECT id, clinic_id, date_trunc('month', session_date)::DATE AS month FROM queue_sessions),
tk AS (
  SELECT session_id, count(*) AS tokens, count(*) FILTER (WHERE status = 'done') AS done,
         count(*) FILTER (WHERE status = 'skipped') AS skipped,
         count(*) FILTER (WHERE status = 'no_show') AS no_shows,
         sum(CASE WHEN called_at IS NOT NULL THEN (epoch_us(called_at) - epoch_us(created_at)) / 1e6 END) AS wsum,
         count(called_at) AS wn
  FROM tokens GROUP BY session_id)
SELECT s.clinic_id, s.month, count(*) AS sessions, coalesce(sum(tk.tokens), 0)::BIGINT AS tokens,
       coalesce(sum(tk.done), 0)::BIGINT AS done, coalesce(sum(tk.skipped), 0)::BIGINT AS skipped,
       coalesce(sum(tk.no_shows), 0)::BIGINT AS no_shows,
       CASE WHEN coalesce(sum(tk.tokens), 0) > 0 THEN sum(tk.no_shows)::DOUBLE / sum(tk.tokens) END AS no_show_rate,
       CASE WHEN coalesce(sum(tk.wn), 0) > 0 THEN sum(tk.wsum) / sum(tk.wn) END AS mean_wait_secs
FROM s LEFT JOIN tk ON tk.session_id = s.id
GROUP BY s.clinic_id, s.month
"""


def clinic_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and month: sessions, tokens by outcome, no-show rate and mean wait before the call."""
    s = read_table(spark, data_dir, "queue_sessions").select(
        F.col("id").alias("session_id"), "clinic_id", month_start("session_date").alias("month"))
    wait = (F.unix_micros("called_at") - F.unix_micros("created_at")) / _SECS
    tk = read_table(spark, data_dir, "tokens").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"),
        F.sum(F.when(F.col("called_at").isNotNull(), wait)).alias("wsum"), F.count("called_at").alias("wn"))
    j = s.join(tk, "session_id", "left").groupBy("clinic_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("done"), F.lit(0)).cast("bigint").alias("done"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("bigint").alias("skipped"),
        F.coalesce(F.sum("no_shows"), F.lit(0)).cast("bigint").alias("no_shows"),
        F.sum("wsum").alias("wsum"), F.coalesce(F.sum("wn"), F.lit(0)).alias("wn"))
    return j.select(
        "clinic_id", "month", "sessions", "tokens", "done", "skipped", "no_shows",
        F.when(F.col("tokens") > 0, F.col("no_shows") / F.col("tokens")).alias("no_show_rate"),
        F.when(F.col("wn") > 0, F.col("wsum") / F.col("wn")).alias("mean_wait_secs"))


WAIT_TIME_STATS_SQL = """
SELECT session_id, min(clinic_id) AS clinic_id, count(*) AS called, avg(w)::DOUBLE AS mean_wait_secs,
       min(w) AS min_wait_secs, max(w) AS max_wait_secs
FROM (SELECT session_id, clinic_id,
        CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END AS w
      FROM (SELECT *, epoch_us(called_at) - epoch_us(created_at) AS d FROM tokens WHERE called_at IS NOT NULL))
GROUP BY session_id
"""


def wait_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, whole seconds between joining the queue and being called, over called tokens."""
    t = read_table(spark, data_dir, "tokens").filter(F.col("called_at").isNotNull()).withColumn(
        "w", elapsed_seconds_truncated("created_at", "called_at"))
    return t.groupBy("session_id").agg(
        F.min("clinic_id").alias("clinic_id"), F.count(F.lit(1)).alias("called"),
        F.avg("w").alias("mean_wait_secs"), F.min("w").alias("min_wait_secs"), F.max("w").alias("max_wait_secs"))


CLINIC_WAIT_LEADERBOARD_SQL = """
SELECT month, rank, clinic_id, mean_wait_secs, called FROM (
  SELECT month, clinic_id, mean_wait_secs, called,
         row_number() OVER (PARTITION BY month ORDER BY mean_wait_secs DESC, clinic_id)::INTEGER AS rank
  FROM (SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, clinic_id,
               avg((epoch_us(called_at) - epoch_us(created_at)) / 1e6) AS mean_wait_secs, count(*) AS called
        FROM tokens WHERE called_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def clinic_wait_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each month, the clinics whose called patients waited longest on average (top ``top``)."""
    t = read_table(spark, data_dir, "tokens").filter(F.col("called_at").isNotNull())
    per = t.groupBy(utc_month_start("created_at").alias("month"), "clinic_id").agg(
        F.avg((F.unix_micros("called_at") - F.unix_micros("created_at")) / _SECS).alias("mean_wait_secs"),
        F.count(F.lit(1)).alias("called"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("mean_wait_secs"), "clinic_id"))
    return per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top).select(
        "month", "rank", "clinic_id", "mean_wait_secs", "called")


BUSIEST_SESSIONS_SQL = """
SELECT clinic_id, rank, session_id, session_date, tokens FROM (
  SELECT s.clinic_id, s.id AS session_id, s.session_date, coalesce(t.n, 0) AS tokens,
         row_number() OVER (PARTITION BY s.clinic_id ORDER BY coalesce(t.n, 0) DESC, s.session_date DESC, s.id DESC)
           ::INTEGER AS rank
  FROM queue_sessions s LEFT JOIN (SELECT session_id, count(*) AS n FROM tokens GROUP BY 1) t
    ON t.session_id = s.id)
WHERE rank <= 3
"""


def busiest_sessions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For each clinic, its busiest days by tokens issued (ties: later date, then higher id)."""
    n = read_table(spark, data_dir, "tokens").groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    s = read_table(spark, data_dir, "queue_sessions")
    j = s.join(n, s["id"] == n["session_id"], "left").select(
        "clinic_id", s["id"].alias("session_id"), "session_date", F.coalesce("n", F.lit(0)).alias("tokens"))
    rank = F.row_number().over(Window.partitionBy("clinic_id").orderBy(
        F.desc("tokens"), F.desc("session_date"), F.desc("session_id")))
    return j.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top).select(
        "clinic_id", "rank", "session_id", "session_date", "tokens")


RETURNING_PATIENTS_SQL = """
WITH v AS (
  SELECT t.clinic_id, t.patient_id, count(DISTINCT s.session_date) AS days
  FROM tokens t JOIN queue_sessions s ON s.id = t.session_id GROUP BY 1, 2)
SELECT clinic_id, count(*) AS patients, count(*) FILTER (WHERE days >= 2) AS returning,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS return_rate
FROM v GROUP BY clinic_id
"""


def returning_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: distinct patients, and how many came back on another day."""
    s = read_table(spark, data_dir, "queue_sessions").select(F.col("id").alias("session_id"), "session_date")
    t = read_table(spark, data_dir, "tokens").select("session_id", "clinic_id", "patient_id")
    days = (t.join(s, "session_id").select("clinic_id", "patient_id", "session_date").distinct()
            .groupBy("clinic_id", "patient_id").agg(F.count(F.lit(1)).alias("days")))
    return days.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("days") >= 2).alias("returning")).withColumn(
        "return_rate", F.col("returning") / F.col("patients"))


CONSULT_TIME_TREND_SQL = """
WITH d AS (
  SELECT l.clinic_id, s.session_date, count(*) AS n, sum(l.duration_seconds::BIGINT) AS total
  FROM consult_time_log l JOIN queue_sessions s ON s.id = l.session_id GROUP BY 1, 2)
SELECT a.clinic_id, a.session_date, a.n AS day_count,
       sum(b.total)::DOUBLE / sum(b.n) AS trailing_mean_secs, sum(b.n)::BIGINT AS trailing_count
FROM d a JOIN d b ON b.clinic_id = a.clinic_id
  AND b.session_date BETWEEN a.session_date - INTERVAL 6 DAY AND a.session_date
GROUP BY a.clinic_id, a.session_date, a.n
"""


def consult_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and day with log rows: the trailing seven-day mean consultation length.

    Rows are first summed per clinic-day; a range window over the day number
    then adds up the last seven days, so no pair of days is ever joined.
    """
    s = read_table(spark, data_dir, "queue_sessions").select(F.col("id").alias("session_id"), "session_date")
    log = read_table(spark, data_dir, "consult_time_log").select("session_id", "clinic_id", "duration_seconds")
    d = log.join(s, "session_id").groupBy("clinic_id", "session_date").agg(
        F.count(F.lit(1)).alias("day_count"), F.sum(F.col("duration_seconds").cast("bigint")).alias("total"))
    w = Window.partitionBy("clinic_id").orderBy(F.unix_date("session_date")).rangeBetween(-6, 0)
    return d.select(
        "clinic_id", "session_date", "day_count",
        (F.sum("total").over(w) / F.sum("day_count").over(w)).alias("trailing_mean_secs"),
        F.sum("day_count").over(w).cast("bigint").alias("trailing_count"))


RECEPTIONIST_ACTIVITY_SQL = """
SELECT clinic_id, date_trunc('month', performed_at AT TIME ZONE 'UTC')::DATE AS month, action,
       count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM receptionist_actions GROUP BY 1, 2, 3
"""


def receptionist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic, month and action: audited actions and distinct sessions touched."""
    a = read_table(spark, data_dir, "receptionist_actions")
    return a.groupBy("clinic_id", utc_month_start("performed_at").alias("month"), "action").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("session_id").alias("sessions"))


SESSION_COUNTERS_SQL = """
SELECT s.id AS session_id, coalesce(t.issued, 0) AS issued, coalesce(t.done, 0) AS done,
       coalesce(t.waiting, 0) AS waiting, coalesce(t.last_number, 0) AS last_number,
       (coalesce(t.issued, 0) <> s.total_tokens_issued OR coalesce(t.done, 0) <> s.total_tokens_done) AS drift
FROM queue_sessions s LEFT JOIN (
  SELECT session_id, count(*) AS issued, count(*) FILTER (WHERE status = 'done') AS done,
         count(*) FILTER (WHERE status = 'waiting') AS waiting, max(token_number) AS last_number
  FROM tokens GROUP BY session_id) t ON t.session_id = s.id
"""


def session_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each stored session's counters from its tokens and flag drift from the stored ones."""
    t = read_table(spark, data_dir, "tokens").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("issued"), F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") == "waiting").alias("waiting"), F.max("token_number").alias("last_number"))
    s = read_table(spark, data_dir, "queue_sessions")
    j = s.join(t, s["id"] == t["session_id"], "left")
    issued, done = F.coalesce("issued", F.lit(0)), F.coalesce("done", F.lit(0))
    return j.select(
        s["id"].alias("session_id"), issued.alias("issued"), done.alias("done"),
        F.coalesce("waiting", F.lit(0)).alias("waiting"), F.coalesce("last_number", F.lit(0)).alias("last_number"),
        ((issued != F.col("total_tokens_issued")) | (done != F.col("total_tokens_done"))).alias("drift"))


STALE_ACTIVE_SESSIONS_SQL = """
WITH a AS (SELECT * FROM queue_sessions WHERE is_active),
cur AS (SELECT clinic_id, id AS current_session_id, session_date AS current_date_ FROM (
  SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY session_date DESC, id DESC) AS rn FROM a)
  WHERE rn = 1)
SELECT a.id AS session_id, a.clinic_id, a.session_date, cur.current_session_id,
       (cur.current_date_ - a.session_date)::INTEGER AS days_behind
FROM a JOIN cur ON cur.clinic_id = a.clinic_id WHERE a.id <> cur.current_session_id
"""


def stale_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sessions other than each clinic's current one (latest date, then highest id)."""
    a = read_table(spark, data_dir, "queue_sessions").filter(F.col("is_active"))
    cur = F.max(F.struct("session_date", "id")).over(Window.partitionBy("clinic_id"))
    return a.withColumn("cur", cur).filter(F.col("id") != F.col("cur.id")).select(
        F.col("id").alias("session_id"), "clinic_id", "session_date", F.col("cur.id").alias("current_session_id"),
        F.datediff(F.col("cur.session_date"), F.col("session_date")).alias("days_behind"))


ACTIVE_SESSIONS_SQL = """
SELECT c.id AS clinic_id, s.id IS NOT NULL AS active, s.id AS session_id
FROM clinics c LEFT JOIN (SELECT clinic_id, max(id) AS id FROM queue_sessions
  WHERE session_date = DATE '2024-11-30' AND is_active GROUP BY clinic_id) s ON s.clinic_id = c.id
"""


def active_sessions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """For each clinic, whether it has an active session on ``as_of`` (default: the latest session date)."""
    sessions = read_table(spark, data_dir, "queue_sessions")
    day = as_date(as_of) if as_of is not None else latest_date(sessions, "session_date")
    s = sessions.filter((F.col("session_date") == F.lit(day)) & F.col("is_active")).groupBy("clinic_id").agg(
        F.max("id").alias("session_id"))
    c = read_table(spark, data_dir, "clinics").select(F.col("id").alias("clinic_id"))
    return c.join(s, "clinic_id", "left").select(
        "clinic_id", F.col("session_id").isNotNull().alias("active"), "session_id")


SMS_DUE_SQL = """
SELECT id, clinic_id, token_id, phone, trigger_event, scheduled_at,
       row_number() OVER (PARTITION BY clinic_id ORDER BY scheduled_at, id) AS rank
FROM sms_notifications
WHERE status = 'pending' AND scheduled_at <= TIMESTAMPTZ '2024-11-30 12:00:00+00'
"""


def sms_due(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pending messages scheduled at or before ``as_of``, oldest first per clinic.

    ``as_of`` defaults to midday UTC of the latest session date, the time of
    the daily dispatch run.
    """
    sms = read_table(spark, data_dir, "sms_notifications")
    if as_of is None:
        day = latest_date(read_table(spark, data_dir, "queue_sessions"), "session_date")
        as_of = f"{day.isoformat()}T12:00:00Z"
    due = sms.filter((F.col("status") == "pending") & (F.col("scheduled_at") <= F.lit(as_of).cast("timestamp")))
    ranked = rank_within(due.select("id", "clinic_id", "token_id", "phone", "trigger_event", "scheduled_at"),
                         ["clinic_id"], [F.col("scheduled_at"), F.col("id")])
    return ranked.select("id", "clinic_id", "token_id", "phone", "trigger_event", "scheduled_at", "rank")


SMS_DELIVERY_RATES_SQL = """
SELECT clinic_id, provider, count(*) AS messages,
       count(*) FILTER (WHERE status = 'delivered') AS delivered, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'sent') AS sent,
       (count(*) FILTER (WHERE status = 'delivered'))::DOUBLE / count(*) AS delivery_rate
FROM sms_notifications GROUP BY clinic_id, provider
"""


def sms_delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and provider (null is its own group): messages by status and the delivery rate."""
    s = read_table(spark, data_dir, "sms_notifications")
    g = s.groupBy("clinic_id", "provider").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("status") == v).alias(v) for v in ("delivered", "failed", "pending", "sent")])
    return g.withColumn("delivery_rate", F.col("delivered") / F.col("messages"))


RESTRICTED_DELETES_SQL = """
WITH refs AS (
  SELECT clinic_id, count(*) AS n FROM (
    SELECT clinic_id FROM queue_sessions UNION ALL SELECT clinic_id FROM tokens) GROUP BY clinic_id)
SELECT c.id AS clinic_id, coalesce(r.n, 0) > 0 AS blocked, coalesce(r.n, 0) AS referencing_rows
FROM clinics c LEFT JOIN refs r ON r.clinic_id = c.id WHERE NOT c.is_active
"""


def restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the purge list (inactive clinics) into still-referenced and safe-to-delete clinics."""
    purge = read_table(spark, data_dir, "clinics").filter(~F.col("is_active")).select(F.col("id").alias("clinic_id"))
    refs = (read_table(spark, data_dir, "queue_sessions").select("clinic_id")
            .unionByName(read_table(spark, data_dir, "tokens").select("clinic_id"))
            .join(purge, "clinic_id", "left_semi")
            .groupBy("clinic_id").agg(F.count(F.lit(1)).alias("n")))
    n = F.coalesce("n", F.lit(0))
    return purge.join(refs, "clinic_id", "left").select(
        "clinic_id", (n > 0).alias("blocked"), n.alias("referencing_rows"))


CLINIC_DIRECTORY_SQL = """
SELECT s.slug, c.clinic_id, c.clinic_name
FROM (SELECT DISTINCT slug FROM signups WHERE slug IS NOT NULL) s
LEFT JOIN (SELECT slug, min(id) AS clinic_id, arg_min(name, id) AS clinic_name
           FROM clinics WHERE is_active GROUP BY slug) c ON c.slug = s.slug
"""


def clinic_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the distinct slugs of screen links to active clinics (exact match; lowest id if shared)."""
    slugs = read_table(spark, data_dir, "signups").filter(F.col("slug").isNotNull()).select("slug").distinct()
    c = (read_table(spark, data_dir, "clinics").filter(F.col("is_active"))
         .groupBy("slug").agg(F.min(F.struct(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name")))
                              .alias("c"))
         .select("slug", "c.*"))
    return slugs.join(c, "slug", "left")
