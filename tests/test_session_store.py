"""New versions of the session history: console requests applied, and sessions of the command log added."""

from __future__ import annotations

import json

from frontdesk.plans import session_store
from frontdesk.sources.sinks import latest_version
from frontdesk.sources.tables import read_table
from tests.compare import assert_same, duckdb_frame
from tests.tables import DAY, at, clinic, command, write_tables


def session(session_id: int, clinic_id: int, active: bool = True) -> dict:
    return {"id": session_id, "clinic_id": clinic_id, "session_date": DAY, "is_active": active, "opened_at": at(3),
            "closed_at": None if active else at(4), "total_tokens_issued": 1, "total_tokens_done": 0,
            "avg_consult_secs": 600, "avg_mode": "auto", "notes": "kept"}


def request(req_id: int, when, kind: str, **body) -> dict:
    return {"req_id": req_id, "received_at": when, "route": f"/api/session/{kind}", "body": json.dumps(body)}


def test_requests_match_sql(spark, sf001):
    expected = duckdb_frame(sf001, session_store.APPLY_SESSION_REQUESTS_SQL)
    assert_same(session_store.apply_session_requests(spark, sf001), expected, ["id"])


def test_a_session_started_by_a_request_can_be_ended_by_a_later_one(spark, tmp_path):
    requests = [
        request(50, at(5), "end", id=60, clinic_id=2),     # too early: session 60 starts later
        request(60, at(6), "start", clinic_id=2), request(61, at(6, 1), "start", clinic_id=2),
        request(62, at(6), "end", id=60, clinic_id=2),     # at the same moment, but after it
        request(63, at(7), "end", id=60, clinic_id=2),     # already ended
        request(64, at(7), "start", clinic_id=3),          # that day is closed
        request(65, at(7), "end", id=1, clinic_id=2),      # another clinic's session
        request(66, at(8), "end", id=1, clinic_id=1), request(67, at(9), "start", clinic_id=1),
        request(68, at(9), "start", clinic_id=99)]         # unknown clinic
    folder = write_tables(spark, tmp_path / "in", api_requests=requests, clinics=[clinic(n) for n in (1, 2, 3)],
                          queue_sessions=[session(1, 1), session(3, 3, active=False)])
    version = session_store.write_session_requests(spark, folder, str(tmp_path / "out"))
    store = {row.id: row for row in read_table(spark, version, "queue_sessions").collect()}
    closed = {key: row.closed_at.astimezone(at(0).tzinfo) for key, row in store.items()}
    assert closed == {1: at(8), 3: at(4), 60: at(6)} and not any(row.is_active for row in store.values())
    assert (store[60].session_date, store[60].avg_consult_secs, store[60].notes) == (DAY, 600, None)
    assert store[1].notes == "kept" and read_table(spark, folder, "queue_sessions").filter("is_active").count() == 1


def test_history_grows_once(spark, tmp_path):
    """The log has a day that the store has and one that it lacks; only the second is added, with what belongs to it."""
    second = {"session_date": DAY.replace(day=2)}
    commands = [command(10, at(5), "open_session"), command(11, at(5, 1), "add_patient"), command(12, at(5, 2), "call_next"),
                command(13, at(5, 9), "call_next"),
                command(20, at(5, day=2), "open_session", **second), command(21, at(5, 1, day=2), "add_patient", **second),
                command(22, at(5, 2, day=2), "call_next", **second), command(23, at(5, 9, day=2), "call_next", **second),
                command(24, at(6, day=2), "close_session", **second)]
    folder = write_tables(spark, tmp_path / "in", commands=commands, clinics=[clinic()], queue_sessions=[session(1, 1)])
    out = str(tmp_path / "out")
    first = session_store.write_session_history(spark, folder, out)
    sessions = {row.id: row for row in read_table(spark, first, "queue_sessions").collect()}
    assert sorted(sessions) == [1, 20] and sessions[1].notes == "kept"
    assert (sessions[20].total_tokens_issued, sessions[20].total_tokens_done, sessions[20].is_active) == (1, 1, False)
    assert [row.id for row in read_table(spark, first, "tokens").collect()] == [21]
    assert [(row.token_id, row.duration_seconds) for row in read_table(spark, first, "consult_time_log").collect()] == [(21, 420)]
    again = session_store.write_session_history(spark, folder, out, history_dir=first)
    assert latest_version(spark, out) == again
    for name in ("queue_sessions", "tokens", "consult_time_log"):
        before, after = (read_table(spark, version, name) for version in (first, again))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    found = session_store.extend_session_history(spark, folder)
    assert found.exceptAll(read_table(spark, first, "queue_sessions")).isEmpty() and found.count() == 2
