"""Data-quality checks over the stored tables: row rules, references and unique keys.

Each check is one pass per table (rules become an array of broken rule names
that is exploded), and reference checks run one anti join per parent table
over the union of every column that points at it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.schema import ACTIONS, AVG_MODES, TOKEN_STATUSES
from frontdesk.sources.tables import read_table


def _broken(df: DataFrame, table: str, id_col: str, rules: dict) -> DataFrame:
    """One row per (row, broken rule); a rule whose test is null passes."""
    flags = [F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules.items()]
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                     F.explode(F.array_compact(F.array(*flags))).alias("rule"))


def row_rules() -> dict[str, dict]:
    """The rules per table: rule name -> column test that is true when the row breaks it."""
    return {
        "clinics": {
            "slug_format": ~F.col("slug").rlike(r"\A[a-z0-9-]+\z"),
            "name_length": F.length("name") > 255,
            "slug_length": F.length("slug") > 100,
            "seed_positive": F.col("default_avg_consult_secs") <= 0,
        },
        "queue_sessions": {
            "closed_after_opened": F.col("closed_at") <= F.col("opened_at"),
            "avg_mode_value": ~F.col("avg_mode").isin(*AVG_MODES),
        },
        "tokens": {
            "status_value": ~F.col("status").isin(*TOKEN_STATUSES),
            "done_after_called": F.col("done_at") < F.col("called_at"),
            "serving_called": (F.col("status") == "serving") & F.col("called_at").isNull(),
        },
        "consult_time_log": {"duration_positive": F.col("duration_seconds") <= 0},
        "receptionist_actions": {"action_value": ~F.col("action").isin(*ACTIONS)},
    }


CHECK_ROWS_SQL = """
SELECT 'clinics' AS table_name, id AS row_id, 'slug_format' AS rule FROM clinics
  WHERE NOT regexp_full_match(slug, '[a-z0-9-]+')
UNION ALL SELECT 'clinics', id, 'name_length' FROM clinics WHERE length(name) > 255
UNION ALL SELECT 'clinics', id, 'slug_length' FROM clinics WHERE length(slug) > 100
UNION ALL SELECT 'clinics', id, 'seed_positive' FROM clinics WHERE default_avg_consult_secs <= 0
UNION ALL SELECT 'queue_sessions', id, 'closed_after_opened' FROM queue_sessions WHERE closed_at <= opened_at
UNION ALL SELECT 'queue_sessions', id, 'avg_mode_value' FROM queue_sessions WHERE avg_mode NOT IN ('auto', 'manual')
UNION ALL SELECT 'tokens', id, 'status_value' FROM tokens
  WHERE status NOT IN ('waiting', 'serving', 'done', 'skipped', 'no_show')
UNION ALL SELECT 'tokens', id, 'done_after_called' FROM tokens WHERE done_at < called_at
UNION ALL SELECT 'tokens', id, 'serving_called' FROM tokens WHERE status = 'serving' AND called_at IS NULL
UNION ALL SELECT 'consult_time_log', id, 'duration_positive' FROM consult_time_log WHERE duration_seconds <= 0
UNION ALL SELECT 'receptionist_actions', id, 'action_value' FROM receptionist_actions
  WHERE action NOT IN ('add_patient', 'call_next', 'skip', 'set_avg_time', 'no_show', 'requeue', 'open_session',
                       'close_session')
"""


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (table, row id, rule) broken: formats, lengths (in characters), allowed values and checks."""
    parts = [_broken(read_table(spark, data_dir, t), t, "id", rules) for t, rules in row_rules().items()]
    return reduce(DataFrame.unionByName, parts)


# (child table, column, parent table); every parent key is the parent's id.
REFERENCES = (
    ("queue_sessions", "clinic_id", "clinics"),
    ("tokens", "clinic_id", "clinics"),
    ("consult_time_log", "clinic_id", "clinics"),
    ("sms_notifications", "clinic_id", "clinics"),
    ("receptionist_actions", "clinic_id", "clinics"),
    ("tokens", "session_id", "queue_sessions"),
    ("consult_time_log", "session_id", "queue_sessions"),
    ("receptionist_actions", "session_id", "queue_sessions"),
    ("tokens", "patient_id", "patients"),
    ("sms_notifications", "patient_id", "patients"),
    ("tokens", "requeued_from", "tokens"),
    ("consult_time_log", "token_id", "tokens"),
    ("sms_notifications", "token_id", "tokens"),
    ("receptionist_actions", "token_id", "tokens"),
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, c.id AS row_id, '{col}' AS column_name, c.{col} AS missing_id "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
    for child, col, parent in REFERENCES
)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose non-null reference has no parent row (null references pass)."""
    tables: dict[str, DataFrame] = {}

    def table(name):
        if name not in tables:
            tables[name] = read_table(spark, data_dir, name)
        return tables[name]

    out = []
    for parent in dict.fromkeys(p for _, _, p in REFERENCES):
        refs = [table(child).select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit(col).alias("column_name"), F.col(col).alias("missing_id"))
                .filter(F.col("missing_id").isNotNull())
                for child, col, p in REFERENCES if p == parent]
        ids = table(parent).select(F.col("id").alias("missing_id"))
        out.append(reduce(DataFrame.unionByName, refs).join(ids, "missing_id", "left_anti"))
    return reduce(DataFrame.unionByName, out).select("table_name", "row_id", "column_name", "missing_id")


# (table, key name, key columns, row filter); a key with a null part never collides.
UNIQUE_KEYS = (
    ("clinics", "slug", ("slug",), None),
    ("queue_sessions", "clinic_id_session_date", ("clinic_id", "session_date"), None),
    ("patients", "phone", ("phone",), None),
    ("tokens", "session_id_token_number", ("session_id", "token_number"), None),
    ("tokens", "session_id_queue_order_live", ("session_id", "queue_order"), "status IN ('waiting', 'serving')"),
    ("consult_time_log", "token_id", ("token_id",), None),
    ("sms_notifications", "token_id_trigger_event", ("token_id", "trigger_event"), None),
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS key_name, concat_ws('|', "
    + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    + f") AS key_value, count(*) AS occurrences FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    + (f" AND {where}" if where else "")
    + " GROUP BY " + ", ".join(cols) + " HAVING count(*) > 1"
    for t, name, cols, where in UNIQUE_KEYS
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the declared unique keys held by more than one row (positions among live tokens only)."""
    out = []
    for t, name, cols, where in UNIQUE_KEYS:
        df = read_table(spark, data_dir, t)
        if where:
            df = df.filter(where)
        df = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
        out.append(g.select(F.lit(t).alias("table_name"), F.lit(name).alias("key_name"),
                            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                            "occurrences"))
    return reduce(DataFrame.unionByName, out)
