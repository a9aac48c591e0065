"""Command-log jobs compared with their DuckDB SQL, and the approximate ones checked against exact bounds."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from frontdesk.plans import command_jobs as c
from tests.compare import assert_same, duckdb_frame
from tests.tables import DAY, at, clinic, command, write_tables

CASES = [
    (c.ingest_commands, c.INGEST_COMMANDS_SQL, ["cmd_id"]),
    (c.override_average, c.OVERRIDE_AVERAGE_SQL, ["cmd_id"]),
    (c.close_sessions, c.CLOSE_SESSIONS_SQL, ["clinic_id", "session_date"]),
    (c.open_sessions, c.OPEN_SESSIONS_SQL, ["clinic_id", "session_date"]),
    (c.hourly_arrivals, c.HOURLY_ARRIVALS_SQL, ["clinic_id", "hour"]),
    (c.command_mix, c.COMMAND_MIX_SQL, ["clinic_id", "session_date"]),
    (c.phone_shape_report, c.PHONE_SHAPE_REPORT_SQL, ["clinic_id"]),
    (c.duplicate_commands, c.DUPLICATE_COMMANDS_SQL, ["cmd_id"]),
    (c.resolve_patients, c.RESOLVE_PATIENTS_SQL, ["patient_id"]),
    (c.upsert_patients, c.UPSERT_PATIENTS_SQL, ["id"]),
    (c.mend_commands, c.MEND_COMMANDS_SQL, ["cmd_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_command_job_matches_sql(spark, sf001, fn, sql, key):
    assert_same(fn(spark, sf001), duckdb_frame(sf001, sql), key)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = c.approx_consult_quantiles(spark, sf001).toPandas()
    log = pd.read_parquet(os.path.join(sf001, "consult_time_log.parquet"))
    for row in got.itertuples():
        d = log.loc[log.clinic_id == row.clinic_id, "duration_seconds"]
        n = len(d)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert (d < v).sum() <= q * n + 0.01 * n
            assert (d <= v).sum() >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    got = c.approx_distinct_patients(spark, sf001).toPandas()
    exact = duckdb_frame(sf001, """
        SELECT clinic_id, count(*) AS adds, count(DISTINCT phone) AS d FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) rn FROM commands)
          WHERE rn = 1) WHERE action = 'add_patient' AND phone IS NOT NULL GROUP BY clinic_id""")
    m = got.merge(exact, on="clinic_id")
    assert len(m) == len(exact) == len(got)
    assert (m["adds_x"] == m["adds_y"]).all()
    assert ((m["distinct_phones"] - m["d"]).abs() <= 0.05 * m["d"]).all()
    assert (m["distinct_phones"] <= m["adds_x"]).all()


def test_unusable_inputs_are_kept_raw_and_mended_ones_reach_the_clean_log(spark, tmp_path):
    """Actions mistyped on purpose: two can be mended, one lacks its token number, and one isn't known."""
    commands = [command(1, at(9), "open_session"), command(2, at(9, 1), " Call Next"), command(3, at(9, 2), "SKIP"),
                command(4, at(9, 3), "cal_next"), command(5, at(9, 4), "addpatient", name="Made up")]
    requests = [{"req_id": 9, "received_at": at(9), "route": "/api/session/end", "body": '{"id": 1'}]
    folder = write_tables(spark, tmp_path / "in", commands=commands, clinics=[clinic()], api_requests=requests)
    out = str(tmp_path / "out")
    assert c.write_unusable_inputs(spark, folder, f"{out}/unusable") == 5
    assert c.write_unusable_inputs(spark, folder, f"{out}/unusable") == 0
    raw = {(row.source, row.id): row for row in spark.read.parquet(f"{out}/unusable").collect()}
    assert json.loads(raw["commands", 2].content)["action"] == " Call Next" and raw["api_requests", 9].content == '{"id": 1'
    assert {key for key, row in raw.items() if row.reason == "unknown_action"} == {("commands", n) for n in (2, 3, 4, 5)}
    c.run_ingest(spark, folder, out)
    assert c.write_mended_commands(spark, folder, out) == 2 and c.write_mended_commands(spark, folder, out) == 0
    clean = {row.cmd_id: row.action for row in spark.read.parquet(f"{out}/commands_clean").collect()}
    assert clean == {1: "open_session", 2: "call_next", 5: "add_patient"}


def test_created_sessions_have_one_audit_row(spark, tmp_path):
    commands = [command(1, at(9), "open_session"), command(2, at(9, 1), "open_session"),
                command(3, at(9), "open_session", clinic_id=2)]
    stored = [{"id": 7, "clinic_id": 2, "session_date": DAY, "is_active": True, "opened_at": at(8), "avg_consult_secs": 600}]
    folder = write_tables(spark, tmp_path / "in", commands=commands, clinics=[clinic(1), clinic(2)], queue_sessions=stored)
    trail = str(tmp_path / "trail")
    assert [c.write_opened_sessions_audit(spark, folder, trail) for _ in range(2)] == [1, 0]
    (row,) = spark.read.parquet(trail).collect()
    assert (row.id, row.session_id, row.action, row.payload) == (1, 1, "open_session", '{"date":"2024-12-01"}')
