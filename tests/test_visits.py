"""The visit table, and forecasts of waits."""

from __future__ import annotations

import datetime as dt

from frontdesk.plans import forecasts, visits
from tests.compare import assert_same, duckdb_frame
from tests.tables import DAY, at, clinic, command, write_tables


def test_visit_facts_match_sql(spark, sf001):
    assert_same(visits.visit_facts(spark, sf001), duckdb_frame(sf001, visits.VISIT_FACTS_SQL), ["token_id"])


def test_visits_without_parents_and_with_repeated_consultations(spark, tmp_path):
    token = {"session_id": 5, "clinic_id": 1, "patient_id": 7, "status": "done", "queue_order": 1}
    tokens = [token | {"id": 1, "token_number": 1, "created_at": at(9, 1), "called_at": at(9, 0, 58.5)},
              token | {"id": 2, "token_number": 2, "created_at": at(9), "requeued_from": 1, "session_id": 6, "clinic_id": 2}]
    consult = {"clinic_id": 1, "session_id": 5, "token_id": 1}
    texts = [{"id": n, "token_id": 1, "status": status} for n, status in enumerate(["delivered", "sent"])]
    folder = write_tables(
        spark, tmp_path / "in", tokens=tokens, clinics=[clinic()], sms_notifications=texts,
        queue_sessions=[{"id": 5, "clinic_id": 1, "session_date": DAY}],
        consult_time_log=[consult | {"id": 9, "duration_seconds": 60, "recorded_at": at(10)},
                          consult | {"id": 8, "duration_seconds": 70, "recorded_at": at(10)}])
    written = spark.read.parquet(visits.write_visit_facts(spark, folder, str(tmp_path / "out")))
    assert sorted(map(tuple, written.collect())) == [
        (1, 1, "Clinic 1", 5, DAY, 7, 2, "done", False, -1, 70, 2, 1),
        (2, 2, None, 6, None, 7, 1, "done", True, None, None, 0, 0)]


def _day(first_id: int, day: int, wait: int) -> list[dict]:
    """A day on which twelve patients come one by one, and each is called after ``wait`` minutes."""
    start, date = at(3, day=day), DAY.replace(day=day)
    commands = [command(first_id, start, "open_session", session_date=date)]
    for n in range(12):
        came = start + dt.timedelta(minutes=30 * n + 1)
        commands += [command(first_id + 2 * n + 1, came, "add_patient", session_date=date),
                     command(first_id + 2 * n + 2, came + dt.timedelta(minutes=wait), "call_next", session_date=date)]
    return commands


def test_forecasts_learn_from_earlier_days_only(spark, tmp_path):
    past, today = _day(100, 20, 10), _day(200, 26, 20)
    folder = write_tables(spark, tmp_path / "a", commands=past + today, clinics=[clinic()])
    found = {row.token_id: row.predicted_wait_secs for row in forecasts.forecast_waits(spark, folder).collect()}
    assert found == {201 + 2 * n: 600.0 for n in range(12)}
    # Without the last calls, the same forecasts.
    folder = write_tables(spark, tmp_path / "b", commands=past + today[:14], clinics=[clinic()])
    assert {row.token_id: row.predicted_wait_secs for row in forecasts.forecast_waits(spark, folder).collect()} == {
        token: wait for token, wait in found.items() if token <= today[13]["cmd_id"]}
    # Nothing to learn from: what the queue tells patients, whose average goes from 300 s to 1,800 s after a consultation.
    folder = write_tables(spark, tmp_path / "c", commands=today, clinics=[clinic()])
    assert {row.predicted_wait_secs for row in forecasts.forecast_waits(spark, folder).collect()} == {0.0, 300.0, 1800.0}


def test_forecasts_beat_the_simple_ones(spark, sf001):
    (errors,) = forecasts.forecast_errors(spark, sf001).collect()
    assert errors.called > 100
    assert errors.forecast_error_secs < min(errors.estimate_error_secs, errors.median_error_secs)
