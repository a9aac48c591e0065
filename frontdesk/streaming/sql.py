"""Batch SQL stating what the streaming jobs hold once every file is processed."""

STREAM_SESSION_COUNTERS_SQL = """
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn FROM commands) WHERE rn = 1),
k AS (
  SELECT d.cmd_id, d.ts, d.clinic_id, coalesce(d.session_date, (d.ts AT TIME ZONE c.timezone)::DATE) AS session_date,
         d.action
  FROM d JOIN clinics c ON c.id = d.clinic_id
  WHERE d.action IN ('add_patient', 'call_next', 'skip', 'set_avg_time', 'no_show', 'requeue', 'open_session',
                     'close_session')),
o AS (
  SELECT clinic_id, session_date, ts AS fo_ts, cmd_id AS fo_id FROM (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, session_date ORDER BY ts, cmd_id) AS rn
    FROM k WHERE action = 'open_session') WHERE rn = 1)
SELECT k.clinic_id, k.session_date,
       count(*) FILTER (WHERE k.action = 'add_patient' AND o.fo_ts IS NOT NULL
                        AND (k.ts > o.fo_ts OR (k.ts = o.fo_ts AND k.cmd_id > o.fo_id))) AS issued,
       count(*) AS commands_seen
FROM k LEFT JOIN o ON o.clinic_id = k.clinic_id AND o.session_date = k.session_date
GROUP BY k.clinic_id, k.session_date
"""

STREAM_LATE_COMMANDS_SQL = """
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn FROM commands) WHERE rn = 1)
SELECT cmd_id, clinic_id, session_date, action, ts, received_at,
       CASE WHEN lag_us >= 0 THEN lag_us // 1000000 ELSE -((-lag_us) // 1000000) END AS lag_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(ts) AS lag_us FROM d)
WHERE lag_us > 600000000
"""
