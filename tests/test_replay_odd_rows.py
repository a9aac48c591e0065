"""The replay job on a small command log built here, with the odd rows real desks send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from frontdesk.plans import queue_jobs
from frontdesk.schema import schema_of

UTC = dt.timezone.utc


def t(h, m, s=0):
    return dt.datetime(2024, 12, 1, h, m, s, tzinfo=UTC)


def write_tables(spark, folder):
    clinics = [(1, "Made-up Clinic", "made-up-clinic", None, None, "x", "Asia/Kolkata", 300, True, t(0, 0), t(0, 0))]
    day = dt.date(2024, 12, 1)
    rows = [
        # cmd_id, ts, received_at, clinic_id, session_date, action, name, phone, token_number, seconds
        (1, t(3, 0), t(3, 0), 1, day, "open_session", None, None, None, None),
        (2, t(3, 5), t(3, 5), 1, day, "add_patient", "A", "9000000001", None, None),
        (2, t(3, 5), t(3, 9), 1, day, "add_patient", "A", "9000000001", None, None),  # repeated delivery
        (2, t(3, 50), t(3, 51), 1, day, "add_patient", "A", "9000000001", None, None),  # and one with another time
        (4, t(3, 6), t(3, 6), 1, None, "add_patient", "B", None, None, None),  # date filled: 08:36 local
        (3, t(3, 6), t(3, 6), 1, day, "add_patient", None, None, None, None),  # nameless, ties with 4
        (5, t(3, 7), t(3, 7), 1, day, "Call_Next", None, None, None, None),  # mistyped action
        (6, t(3, 10), t(3, 10), 1, day, "call_next", None, None, None, None),
        (7, t(3, 12), t(3, 12), 1, day, "skip", None, None, None, None),  # no token number
        (8, t(3, 20), t(3, 20), 1, day, "call_next", None, None, None, None),
        (9, t(3, 30), t(3, 30), 99, day, "add_patient", "C", None, None, None),  # unknown clinic
        (10, t(20, 0), t(20, 0), 1, None, "add_patient", "D", None, None, None),  # 01:30 next local day
    ]
    spark.createDataFrame(clinics, schema_of("clinics")).write.parquet(f"{folder}/clinics.parquet")
    spark.createDataFrame(rows, schema_of("commands")).write.parquet(f"{folder}/commands.parquet")


def test_replay_handles_odd_rows(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    effects = queue_jobs.replay_effects(spark, folder)
    tokens = {r.token_id: r for r in effects.filter("kind = 'token'").collect()}
    # the nameless add is refused, the unknown clinic left out, and command 10 falls on the next
    # local day, which was never opened
    assert set(tokens) == {2, 4}
    assert tokens[2].status == "done" and tokens[4].status == "serving"
    assert tokens[4].session_date == dt.date(2024, 12, 1)
    rejected = effects.filter("kind = 'reject'").collect()
    assert {r.cmd_id: r.reason for r in rejected} == {3: "no_name", 7: "no_token_number", 10: "no_session"}
    assert [r.session_date for r in rejected if r.cmd_id == 10] == [dt.date(2024, 12, 2)]
    consult = effects.filter("kind = 'consult'").collect()
    assert [(r.token_id, r.duration) for r in consult] == [(2, 600)]
    calls = queue_jobs.call_next(spark, folder).orderBy("cmd_id").collect()
    assert [c.cmd_id for c in calls] == [6, 8]
    assert calls[1].finished_token_id == 2 and calls[1].called_token_id == 4 and calls[1].new_avg_secs == 600


def test_live_board_counts_nameless_adds(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    board = queue_jobs.live_wait_board(spark, folder, as_of="2024-12-01").orderBy("token_number").collect()
    # on the board every add issues a token: 2 done, 3 (nameless) serving, 4 waiting one place behind
    assert [(b.token_id, b.status, b.tokens_ahead) for b in board] == [(3, "serving", None), (4, "waiting", 1)]
    assert board[0].patient_name is None and board[1].est_wait_seconds == 600


def test_adds_and_requeues_share_one_number_sequence(spark, tmp_path):
    folder, day = str(tmp_path), dt.date(2024, 12, 1)
    write_tables(spark, folder)
    log = [(1, "open_session", None, None), (2, "add_patient", "A", None), (3, "add_patient", "B", None),
           (4, "skip", None, 1), (5, "requeue", None, 1), (6, "requeue", None, 2), (7, "requeue", None, 9),
           (8, "add_patient", "C", None), (9, "requeue", None, None), (10, "add_patient", None, None)]
    rows = [(n, t(4, n), t(4, n), 1, day, action, name, None, token, None) for n, action, name, token in log]
    rows.append((11, t(4, 11), t(4, 11), 99, None, "requeue", None, None, 1, None))  # unknown clinic, so no local day
    spark.createDataFrame(rows, schema_of("commands")).write.mode("overwrite").parquet(f"{folder}/commands.parquet")
    issued = {r.token_id: r.token_number for r in queue_jobs.issue_tokens(spark, folder).collect()}
    assert issued == {2: 1, 3: 2, 8: 4, 10: None}
    outcomes = {r.cmd_id: tuple(r)[3:] for r in queue_jobs.requeue_outcomes(spark, folder).collect()}
    assert outcomes == {5: (2, 5, 3, 2, None), 6: (3, None, None, None, "not_skipped"),
                        7: (None, None, None, None, "unknown_token"), 9: (None, None, None, None, "unknown_token"),
                        11: (None, None, None, None, "no_session")}
    assert queue_jobs.replay_effects(spark, folder).filter("kind = 'token' and status = 'skipped'").count() == 1
