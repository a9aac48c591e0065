"""Reports over stored tables compared with their DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from frontdesk.plans import reports as r
from tests.compare import assert_same, duckdb_frame

CASES = [
    (r.queue_state, r.QUEUE_STATE_SQL, ["token_id"]),
    (r.consult_durations, r.CONSULT_DURATIONS_SQL, ["token_id"]),
    (r.rolling_average, r.ROLLING_AVERAGE_SQL, ["id"]),
    (r.today_summary, r.TODAY_SUMMARY_SQL, ["session_id"]),
    (r.session_analytics, r.SESSION_ANALYTICS_SQL, ["session_id"]),
    (r.next_up, r.NEXT_UP_SQL, ["session_id"]),
    (r.latest_sms_status, r.LATEST_SMS_STATUS_SQL, ["token_id"]),
    (r.patient_history, r.PATIENT_HISTORY_SQL, ["patient_id"]),
    (r.clinic_monthly_kpis, r.CLINIC_MONTHLY_KPIS_SQL, ["clinic_id", "month"]),
    (r.wait_time_stats, r.WAIT_TIME_STATS_SQL, ["session_id"]),
    (r.clinic_wait_leaderboard, r.CLINIC_WAIT_LEADERBOARD_SQL, ["month", "rank"]),
    (r.busiest_sessions, r.BUSIEST_SESSIONS_SQL, ["clinic_id", "rank"]),
    (r.returning_patients, r.RETURNING_PATIENTS_SQL, ["clinic_id"]),
    (r.consult_time_trend, r.CONSULT_TIME_TREND_SQL, ["clinic_id", "session_date"]),
    (r.receptionist_activity, r.RECEPTIONIST_ACTIVITY_SQL, ["clinic_id", "month", "action"]),
    (r.session_counters, r.SESSION_COUNTERS_SQL, ["session_id"]),
    (r.stale_active_sessions, r.STALE_ACTIVE_SESSIONS_SQL, ["session_id"]),
    (r.active_sessions, r.ACTIVE_SESSIONS_SQL, ["clinic_id"]),
    (r.sms_due, r.SMS_DUE_SQL, ["id"]),
    (r.sms_delivery_rates, r.SMS_DELIVERY_RATES_SQL, ["clinic_id", "provider"]),
    (r.restricted_deletes, r.RESTRICTED_DELETES_SQL, ["clinic_id"]),
    (r.clinic_directory, r.CLINIC_DIRECTORY_SQL, ["slug"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, fn, sql, key):
    assert_same(fn(spark, sf001), duckdb_frame(sf001, sql), key)


def test_rolling_average_across_runs_of_a_large_session(spark, sf001):
    assert_same(r.rolling_average(spark, sf001, rows_together=5), duckdb_frame(sf001, r.ROLLING_AVERAGE_SQL), ["id"])
