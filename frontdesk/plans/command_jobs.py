"""Jobs over the raw command log that need no replay: cleaning, numbering, counts and identities.

Per-session rules ("after the session's first open_session") join each row
to a per-session aggregate, and numbering within a session uses
``rank_within``, so a very busy session is never one task's work.  Counts use
two-level aggregation: first per command id (even spread), then per clinic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import local_date, local_hour
from frontdesk.operators.commands import (
    CLEAN_COLUMNS,
    clean_commands,
    dedupe_commands,
    first_open_window,
    invalid_reason,
    judged_commands,
    with_clinic,
)
from frontdesk.schema import ACTIONS, DEFAULT_AVG_CONSULT_SECS, schema_of
from frontdesk.sources.requests import parse_requests
from frontdesk.sources.tables import read_table

# Shared SQL prefix: commands once per cmd_id (earliest delivery), with the clinic and local session date.
_KEYED = """
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn FROM commands) WHERE rn = 1),
k AS (
  SELECT d.cmd_id, d.ts, d.clinic_id,
         coalesce(d.session_date, (d.ts AT TIME ZONE c.timezone)::DATE) AS session_date,
         d.action, d.name, d.phone, d.token_number, d.seconds,
         c.id IS NOT NULL AS clinic_known, c.timezone, c.default_avg_consult_secs
  FROM d LEFT JOIN clinics c ON c.id = d.clinic_id),
o AS (
  SELECT clinic_id, session_date, ts AS fo_ts, cmd_id AS fo_id FROM (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, session_date ORDER BY ts, cmd_id) AS rn
    FROM k WHERE action = 'open_session' AND session_date IS NOT NULL) WHERE rn = 1),
ko AS (
  SELECT k.*, coalesce(o.fo_ts IS NOT NULL AND (k.ts > o.fo_ts OR (k.ts = o.fo_ts AND k.cmd_id > o.fo_id)), false)
           AS after_open
  FROM k LEFT JOIN o ON o.clinic_id = k.clinic_id AND o.session_date = k.session_date)
"""


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commands")


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands once per cmd_id with clinic and filled session date."""
    return with_clinic(dedupe_commands(_commands(spark, data_dir)), read_table(spark, data_dir, "clinics"))


INGEST_COMMANDS_SQL = _KEYED + """
SELECT cmd_id, ts, clinic_id, session_date, action, name, phone, token_number, seconds FROM k
WHERE action IN ('add_patient', 'call_next', 'skip', 'set_avg_time', 'no_show', 'requeue', 'open_session',
                 'close_session')
  AND clinic_known
  AND NOT (action = 'add_patient' AND name IS NULL)
  AND NOT (action IN ('skip', 'no_show', 'requeue') AND token_number IS NULL)
  AND NOT (action = 'set_avg_time' AND seconds IS NULL)
"""


def ingest_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean command log: one typed row per valid cmd_id (see ``operators.commands``)."""
    clean, _ = clean_commands(_commands(spark, data_dir), read_table(spark, data_dir, "clinics"))
    return clean


def quarantined_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw command and request body that no job can use, and why."""
    _, commands = clean_commands(_commands(spark, data_dir), read_table(spark, data_dir, "clinics"))
    bodies = parse_requests(read_table(spark, data_dir, "api_requests")).filter("corrupt")
    return commands.select(F.lit("commands").alias("source"), F.col("cmd_id").alias("id"), "received_at", "reason").union(
        bodies.select(F.lit("api_requests"), "req_id", "received_at", F.lit("corrupt_body")))


def unusable_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``quarantined_inputs`` with their content as it was received, as JSON or as the raw request body."""
    _, commands = clean_commands(_commands(spark, data_dir), read_table(spark, data_dir, "clinics"))
    raw = _commands(spark, data_dir).groupBy("cmd_id").agg(
        F.min_by(F.to_json(F.struct(*schema_of("commands").names)), F.struct("received_at", "ts")).alias("content"))
    bodies = parse_requests(read_table(spark, data_dir, "api_requests")).filter("corrupt").select("req_id", "received_at")
    requests = read_table(spark, data_dir, "api_requests").select("req_id", F.col("body").alias("content"))
    return commands.join(raw, "cmd_id").select(
        F.lit("commands").alias("source"), F.col("cmd_id").alias("id"), "received_at", "reason", "content").union(
        bodies.join(requests, "req_id").select(F.lit("api_requests"), "req_id", "received_at", F.lit("corrupt_body"), "content"))


def write_unusable_inputs(spark: SparkSession, data_dir: str, path: str) -> int:
    """Append unusable inputs with their raw content to the table at ``path``, each once; return how many were new."""
    from frontdesk.sources.sinks import append_new

    return append_new(spark, unusable_inputs(spark, data_dir), path, keys=["source", "id"])


MEND_COMMANDS_SQL = _KEYED + """
, names AS (SELECT unnest(['add_patient', 'call_next', 'skip', 'set_avg_time', 'no_show', 'requeue', 'open_session',
                           'close_session']) AS mended)
SELECT cmd_id, ts, clinic_id, session_date, mended AS action, action AS raw_action, name, phone, token_number, seconds
FROM k JOIN names ON replace(mended, '_', '') = regexp_replace(lower(action), '[\\s_]', '', 'g')
WHERE action != mended AND clinic_known AND NOT (mended = 'add_patient' AND name IS NULL)
  AND NOT (mended IN ('skip', 'no_show', 'requeue') AND token_number IS NULL)
  AND NOT (mended = 'set_avg_time' AND seconds IS NULL)
"""


def mend_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands that were set aside only because their action was mistyped, with the action that was meant.

    White space, underscores and upper case are ignored and nothing else is guessed, so ``CALL NEXT`` is mended and
    ``cal_next`` isn't.  A mended command must be usable otherwise.
    """
    judged = judged_commands(_commands(spark, data_dir), read_table(spark, data_dir, "clinics"))
    typed = F.regexp_replace(F.lower("action"), r"[\s_]", "")
    meant = F.lit(None).cast("string")
    for action in ACTIONS:
        meant = F.when(typed == action.replace("_", ""), action).otherwise(meant)
    mended = judged.filter("reason = 'unknown_action'").withColumn("raw_action", F.col("action")).withColumn("action", meant)
    return mended.filter(F.col("action").isNotNull() & invalid_reason().isNull()).select(
        "cmd_id", "ts", "clinic_id", "session_date", "action", "raw_action", "name", "phone", "token_number", "seconds")


def write_mended_commands(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Append mended commands to the clean log that ``run_ingest`` writes; a rerun adds nothing."""
    from frontdesk.sources.sinks import append_new

    return append_new(spark, mend_commands(spark, data_dir).select(*CLEAN_COLUMNS), f"{out_dir}/commands_clean",
                      keys=["session_date", "cmd_id"], partition_by=["session_date"])


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the clean log (partitioned by session_date) and the quarantine under ``out_dir``.

    Rows whose cmd_id is already in the clean table are not written again,
    so a rerun on the same input adds nothing.
    """
    from frontdesk.sources.sinks import append_new

    clean, quarantine = clean_commands(_commands(spark, data_dir), read_table(spark, data_dir, "clinics"))
    added = append_new(spark, clean, f"{out_dir}/commands_clean", keys=["session_date", "cmd_id"],
                       partition_by=["session_date"])
    bad = append_new(spark, quarantine, f"{out_dir}/commands_quarantine", keys=["cmd_id"])
    return {"clean_added": added, "quarantined_added": bad}


OVERRIDE_AVERAGE_SQL = _KEYED + """
, r AS (
  SELECT *, CASE WHEN NOT after_open THEN 'no_session'
                 WHEN seconds IS NULL OR seconds <= 0 THEN 'bad_seconds' END AS reason
  FROM ko WHERE action = 'set_avg_time')
SELECT cmd_id, clinic_id, session_date, seconds, reason,
       coalesce(reason IS NULL AND row_number() OVER (PARTITION BY clinic_id, session_date, reason IS NULL
                                                      ORDER BY ts DESC, cmd_id DESC) = 1, false) AS final
FROM r
"""


def override_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set_avg_time command with its outcome; ``final`` marks each session's last accepted override."""
    k = first_open_window(_keyed(spark, data_dir).filter(F.col("action").isin("set_avg_time", "open_session")))
    s = k.filter(F.col("action") == "set_avg_time").withColumn(
        "reason",
        F.when(~F.col("after_open"), "no_session")
        .when(F.col("seconds").isNull() | (F.col("seconds") <= 0), "bad_seconds"))
    ok = F.col("reason").isNull()
    last = s.filter(ok).groupBy("clinic_id", "session_date").agg(F.max(F.struct("ts", "cmd_id")).alias("last_ok"))
    s = s.join(last, ["clinic_id", "session_date"], "left")
    return s.select("cmd_id", "clinic_id", "session_date", "seconds", "reason",
                    F.coalesce(ok & (F.struct("ts", "cmd_id") == F.col("last_ok")), F.lit(False)).alias("final"))


CLOSE_SESSIONS_SQL = _KEYED + """
SELECT clinic_id, session_date, count(*) AS closes, min(ts) AS first_closed_at, max(ts) AS closed_at
FROM ko WHERE action = 'close_session' AND after_open GROUP BY clinic_id, session_date
"""


def close_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions closed by close_session commands after their first open; a later close moves closed_at."""
    k = first_open_window(_keyed(spark, data_dir).filter(F.col("action").isin("close_session", "open_session")))
    c = k.filter((F.col("action") == "close_session") & F.col("after_open"))
    return c.groupBy("clinic_id", "session_date").agg(
        F.count(F.lit(1)).alias("closes"), F.min("ts").alias("first_closed_at"), F.max("ts").alias("closed_at"))


OPEN_SESSIONS_SQL = _KEYED + """
, req AS (SELECT clinic_id, session_date, count(*) AS requests FROM k
          WHERE action = 'open_session' AND session_date IS NOT NULL GROUP BY 1, 2)
SELECT o.clinic_id, o.session_date, coalesce(q.id, o.fo_id) AS session_id, q.id IS NULL AS created,
       CASE WHEN q.id IS NULL THEN o.fo_ts ELSE q.opened_at END AS opened_at,
       CASE WHEN q.id IS NULL THEN coalesce(c.default_avg_consult_secs, 600) ELSE q.avg_consult_secs END
         AS avg_consult_secs,
       req.requests
FROM o JOIN req ON req.clinic_id = o.clinic_id AND req.session_date = o.session_date
LEFT JOIN queue_sessions q ON q.clinic_id = o.clinic_id AND q.session_date = o.session_date
LEFT JOIN clinics c ON c.id = o.clinic_id
"""


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One session per clinic-day with an open_session, reusing a stored session when one exists."""
    k = _keyed(spark, data_dir).filter((F.col("action") == "open_session") & F.col("session_date").isNotNull())
    opens = k.groupBy("clinic_id", "session_date").agg(
        F.min(F.struct("ts", "cmd_id")).alias("first"), F.count(F.lit(1)).alias("requests"))
    stored = read_table(spark, data_dir, "queue_sessions").select(
        "clinic_id", "session_date", F.col("id").alias("sid"), F.col("opened_at").alias("s_opened"),
        F.col("avg_consult_secs").alias("s_avg"))
    seeds = read_table(spark, data_dir, "clinics").select(
        F.col("id").alias("clinic_id"), F.col("default_avg_consult_secs").alias("seed"))
    j = opens.join(stored, ["clinic_id", "session_date"], "left").join(seeds, "clinic_id", "left")
    created = F.col("sid").isNull()
    return j.select(
        "clinic_id", "session_date", F.coalesce("sid", F.col("first.cmd_id")).alias("session_id"),
        created.alias("created"),
        F.when(created, F.col("first.ts")).otherwise(F.col("s_opened")).alias("opened_at"),
        F.when(created, F.coalesce("seed", F.lit(DEFAULT_AVG_CONSULT_SECS))).otherwise(F.col("s_avg"))
        .cast("int").alias("avg_consult_secs"),
        "requests")


def opened_sessions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per session that ``open_sessions`` creates, in the shape of the stored audit trail."""
    created = open_sessions(spark, data_dir).filter("created")
    payload = F.to_json(F.struct(F.date_format("session_date", "yyyy-MM-dd").alias("date")))
    return created.select(F.col("session_id").alias("id"), "clinic_id", "session_id", F.lit(None).cast("bigint").alias("token_id"),
                          F.lit("open_session").alias("action"), payload.alias("payload"), F.col("opened_at").alias("performed_at"))


def write_opened_sessions_audit(spark: SparkSession, data_dir: str, path: str) -> int:
    """Append the audit rows of created sessions to the trail at ``path``; a rerun adds nothing."""
    from frontdesk.sources.sinks import append_new

    return append_new(spark, opened_sessions_audit(spark, data_dir), path, keys=["id"])


HOURLY_ARRIVALS_SQL = _KEYED + """
SELECT clinic_id, hour(ts AT TIME ZONE timezone)::INTEGER AS hour, count(*) AS arrivals,
       count(DISTINCT (ts AT TIME ZONE timezone)::DATE) AS days
FROM k WHERE action = 'add_patient' AND clinic_known GROUP BY 1, 2
"""


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added patients per clinic and local hour of day, and on how many local days they came."""
    k = _keyed(spark, data_dir).filter((F.col("action") == "add_patient") & F.col("clinic_known"))
    return k.groupBy("clinic_id", local_hour("ts", "timezone").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct(local_date("ts", "timezone")).alias("days"))


COMMAND_MIX_SQL = _KEYED + """
SELECT clinic_id, session_date,
       count(*) FILTER (WHERE action = 'add_patient') AS add_patient,
       count(*) FILTER (WHERE action = 'call_next') AS call_next,
       count(*) FILTER (WHERE action = 'skip') AS skip,
       count(*) FILTER (WHERE action = 'set_avg_time') AS set_avg_time,
       count(*) FILTER (WHERE action = 'no_show') AS no_show,
       count(*) FILTER (WHERE action = 'requeue') AS requeue,
       count(*) FILTER (WHERE action = 'open_session') AS open_session,
       count(*) FILTER (WHERE action = 'close_session') AS close_session,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('add_patient', 'call_next', 'skip', 'set_avg_time',
                        'no_show', 'requeue', 'open_session', 'close_session')) AS invalid
FROM k WHERE clinic_known GROUP BY clinic_id, session_date
"""


def command_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and day, how many of each action were sent; ``invalid`` counts the rest."""
    k = _keyed(spark, data_dir).filter(F.col("clinic_known"))
    a = F.col("action")
    counts = [F.count_if(a == x).alias(x) for x in ACTIONS]
    return k.groupBy("clinic_id", "session_date").agg(
        *counts, F.count_if(a.isNull() | ~a.isin(*ACTIONS)).alias("invalid"))


PHONE_SHAPE_REPORT_SQL = _KEYED + """
SELECT clinic_id, count(*) AS adds, count(*) FILTER (WHERE phone IS NULL) AS missing,
       count(*) FILTER (WHERE regexp_full_match(phone, '[0-9]{10}')) AS ten_digit,
       count(*) FILTER (WHERE regexp_full_match(phone, '\\+[1-9][0-9]{7,14}')) AS e164,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}')
                        AND NOT regexp_full_match(phone, '\\+[1-9][0-9]{7,14}')) AS other
FROM d WHERE action = 'add_patient' GROUP BY clinic_id
"""


def phone_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the phones typed for added patients are shaped, per clinic (missing, ten digits, E.164, other)."""
    adds = dedupe_commands(_commands(spark, data_dir)).filter(F.col("action") == "add_patient")
    p = F.col("phone")
    ten = p.rlike(r"\A[0-9]{10}\z")
    e164 = p.rlike(r"\A\+[1-9][0-9]{7,14}\z")
    return adds.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("adds"), F.count_if(p.isNull()).alias("missing"),
        F.count_if(ten).alias("ten_digit"), F.count_if(e164).alias("e164"),
        F.count_if(p.isNotNull() & ~ten & ~e164).alias("other"))


def approx_consult_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per clinic: exact row count and approximate median and 90th percentile of consultation length.

    ``percentile_approx`` keeps a bounded sketch per clinic and merges sketches
    across partitions, so a hot clinic costs no more memory than a small one.
    """
    log = read_table(spark, data_dir, "consult_time_log")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return log.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "clinic_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_patients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per clinic: exact adds with a phone, and a HyperLogLog estimate of distinct phone strings."""
    adds = dedupe_commands(_commands(spark, data_dir)).filter(
        (F.col("action") == "add_patient") & F.col("phone").isNotNull())
    g = adds.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("adds"),
                                      F.approx_count_distinct("phone", rsd).alias("est"))
    return g.select("clinic_id", "adds", F.least("est", "adds").alias("distinct_phones"))


DUPLICATE_COMMANDS_SQL = """
SELECT cmd_id, count(*) AS copies,
       count(DISTINCT (ts, clinic_id, session_date, action, name, phone, token_number, seconds)) = 1
         AS same_content,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM commands GROUP BY cmd_id HAVING count(*) > 1
"""


def duplicate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command ids delivered more than once, and whether the copies agree apart from received_at.

    Counting per id is a cheap fixed-width aggregation; only the repeated ids
    are then compared column by column.
    """
    cmds = _commands(spark, data_dir)
    repeated = cmds.groupBy("cmd_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    body = F.struct("ts", "clinic_id", "session_date", "action", "name", "phone", "token_number", "seconds")
    d = cmds.join(repeated.select("cmd_id"), "cmd_id", "left_semi").groupBy("cmd_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(body).eqNullSafe(F.max(body)).alias("same_content"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return d


RESOLVE_PATIENTS_SQL = _KEYED + """
, a AS (SELECT * FROM d WHERE action = 'add_patient' AND name IS NOT NULL)
SELECT arg_min(cmd_id, (ts, cmd_id)) AS patient_id, phone, arg_max(name, (ts, cmd_id)) AS name,
       min(ts) AS created_at, max(ts) AS updated_at, count(*) AS visits
FROM a WHERE phone IS NOT NULL GROUP BY phone
UNION ALL
SELECT cmd_id, phone, name, ts, ts, 1 FROM a WHERE phone IS NULL
"""


def resolve_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity per phone across all clinics; each add without a phone is its own patient.

    Phones compare as exact strings.  The per-phone aggregation combines
    map-side, so a phone shared by a third of all adds is still cheap.
    """
    adds = dedupe_commands(_commands(spark, data_dir)).filter(
        (F.col("action") == "add_patient") & F.col("name").isNotNull())
    order = F.struct("ts", "cmd_id")
    by_phone = adds.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min_by(F.struct("cmd_id", "ts"), order).alias("first"), F.max_by("name", order).alias("name"),
        F.max("ts").alias("updated_at"), F.count(F.lit(1)).alias("visits"))
    known = by_phone.select(F.col("first.cmd_id").alias("patient_id"), "phone", "name",
                            F.col("first.ts").alias("created_at"), "updated_at", "visits")
    walk_ins = adds.filter(F.col("phone").isNull()).select(
        F.col("cmd_id").alias("patient_id"), "phone", "name", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.lit(1).cast("bigint").alias("visits"))
    return known.unionByName(walk_ins)


UPSERT_PATIENTS_SQL = _KEYED + """
, a AS (SELECT * FROM d WHERE action = 'add_patient' AND name IS NOT NULL),
g AS (SELECT phone, arg_min(cmd_id, (ts, cmd_id)) AS first_id, min(ts) AS first_ts,
             arg_max(name, (ts, cmd_id)) AS last_name, max(ts) AS last_ts
      FROM a WHERE phone IS NOT NULL GROUP BY phone)
SELECT coalesce(p.id, g.first_id) AS id,
       CASE WHEN g.phone IS NOT NULL THEN g.last_name ELSE p.name END AS name,
       coalesce(p.phone, g.phone) AS phone,
       coalesce(p.created_at, g.first_ts) AS created_at,
       CASE WHEN g.phone IS NOT NULL THEN g.last_ts ELSE p.updated_at END AS updated_at
FROM patients p FULL OUTER JOIN g ON g.phone = p.phone
UNION ALL
SELECT cmd_id, name, phone, ts, ts FROM a WHERE phone IS NULL
"""


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient store after merging the named adds of the command log (the whole new store).

    Known phones keep id and created_at and take the latest add's name and
    time; new phones are inserted with the earliest add's id; each add
    without a phone inserts its own row; untouched patients stay as they were.
    """
    adds = dedupe_commands(_commands(spark, data_dir)).filter(
        (F.col("action") == "add_patient") & F.col("name").isNotNull())
    order = F.struct("ts", "cmd_id")
    g = adds.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min_by(F.struct("cmd_id", "ts"), order).alias("first"), F.max_by("name", order).alias("last_name"),
        F.max("ts").alias("last_ts"), F.lit(True).alias("seen"))
    p = read_table(spark, data_dir, "patients")
    # Patients without a phone match nothing; in the join they would all land in one task.
    j = p.filter(F.col("phone").isNotNull()).join(g, "phone", "full_outer")
    seen = F.coalesce(F.col("seen"), F.lit(False))
    merged = j.select(
        F.coalesce(F.col("id"), F.col("first.cmd_id")).alias("id"),
        F.when(seen, F.col("last_name")).otherwise(F.col("name")).alias("name"), "phone",
        F.coalesce(F.col("created_at"), F.col("first.ts")).alias("created_at"),
        F.when(seen, F.col("last_ts")).otherwise(F.col("updated_at")).alias("updated_at"))
    walk_ins = adds.filter(F.col("phone").isNull()).select(
        F.col("cmd_id").alias("id"), "name", "phone", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return merged.unionByName(p.filter(F.col("phone").isNull()).select(*merged.columns)).unionByName(walk_ins)


def write_patients(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the merged patient store as a new snapshot folder and return its path."""
    from frontdesk.sources.sinks import write_snapshot

    return write_snapshot(upsert_patients(spark, data_dir), out_dir, "patients")
