"""The per-session queue: golden walk-throughs, invariants on random logs, and Spark against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from frontdesk.operators.queue_machine import OUTPUT_NAMES, SessionQueue
from frontdesk.plans import queue_jobs
from tests.brute import live_board

S = 1_000_000  # microseconds per second
AT = {n: i for i, n in enumerate(OUTPUT_NAMES)}


def f(row, name):
    return row[AT[name]]


def run(cmds, seed=600):
    """Apply (cmd_id, t_seconds, action, token_number, seconds) tuples; return (queue, rows)."""
    q = SessionQueue(seed)
    rows = []
    for cmd_id, t, action, tok, secs in cmds:
        rows.extend(q.apply(cmd_id, int(t * S), action, tok, secs, True))
    rows.extend(q.finish())
    return q, rows


def kind(rows, k):
    return [r for r in rows if r[0] == k]


def test_one_day_walk_through():
    cmds = [(1, 0, "open_session", None, None), (2, 10, "add_patient", None, None),
            (3, 20, "add_patient", None, None), (4, 30, "add_patient", None, None),
            (5, 40, "call_next", None, None)]
    q, _ = run(cmds)
    assert [q.status[i] for i in range(3)] == ["serving", "waiting", "waiting"]
    assert q.avg == 600 and q._waiting_count() == 2
    # positions ahead: serving head, then 1 and 2 ahead
    assert [q._position(i) - q.base for i in q.live] == [0, 1, 2]
    q.apply(6, 50 * S, "skip", 2, None, True)
    assert q.status[1] == "skipped" and q._position(2) - q.base == 1
    q.apply(7, 60 * S, "set_avg_time", None, 480, True)
    assert q.mode == "manual" and q.avg == 480
    q.apply(8, 70 * S, "close_session", None, None, True)
    assert [q.status[i] for i in range(3)] == ["serving", "skipped", "no_show"]
    assert q.issued == 3 and q.done_count == 0


def test_rolling_average_walk_through():
    cmds = [(1, -100, "open_session", None, None)]
    cmds += [(10 + i, -50 + i, "add_patient", None, None) for i in range(7)]
    calls = [0, 300, 601, 1201, 1321, 2221, 2281, 3281]
    cmds += [(100 + i, t, "call_next", None, None) for i, t in enumerate(calls)]
    _, rows = run(cmds)
    applied = [r for r in kind(rows, "applied") if f(r, "action") == "call_next"]
    avgs = [f(r, "avg") for r in applied]
    assert avgs == [600, 300, 301, 400, 330, 444, 396, None]
    durations = [f(r, "duration") for r in kind(rows, "consult")]
    assert durations == [300, 301, 600, 120, 900, 60, 1000]


def test_zero_second_finish_voids_the_call():
    cmds = [(1, 0, "open_session", None, None), (2, 1, "add_patient", None, None),
            (3, 2, "add_patient", None, None), (4, 10, "call_next", None, None),
            (5, 10.2, "call_next", None, None)]
    q, rows = run(cmds)
    assert [f(r, "reason") for r in kind(rows, "reject")] == ["zero_duration"]
    assert q.status[:2] == ["serving", "waiting"]


def test_commands_before_open_are_rejected_and_repeats_ignored():
    cmds = [(1, 0, "add_patient", None, None), (2, 1, "open_session", None, None),
            (3, 2, "open_session", None, None), (4, 3, "skip", 9, None), (5, 4, "set_avg_time", None, 0)]
    _, rows = run(cmds)
    assert [f(r, "reason") for r in kind(rows, "reject")] == ["no_session", "unknown_token", "bad_seconds"]
    assert [f(r, "reason") for r in kind(rows, "ignored")] == ["already_open"]


def test_requeue_issues_a_linked_token_at_the_tail():
    cmds = [(1, 0, "open_session", None, None), (2, 1, "add_patient", None, None),
            (3, 2, "add_patient", None, None), (4, 3, "skip", 1, None), (5, 4, "requeue", 1, None),
            (6, 5, "requeue", 2, None)]
    q, rows = run(cmds)
    assert q.ids == [2, 3, 5] and q.origin == [None, None, 2]
    assert [f(r, "reason") for r in kind(rows, "reject")] == ["not_skipped"]
    assert q.patient_cmd(2) == 2


actions = st.sampled_from(["add_patient", "call_next", "call_next", "skip", "no_show", "requeue",
                           "set_avg_time", "close_session", "open_session"])
commands = st.lists(st.tuples(actions, st.integers(0, 6), st.integers(-5, 900), st.integers(1, 400)),
                    max_size=60)


@settings(max_examples=300, deadline=None)
@given(commands)
def test_invariants_hold_on_random_logs(log):
    q = SessionQueue(600)
    t = 0
    rows = []
    q.apply(0, 0, "open_session", None, None, True)
    for n, (action, tok, secs, gap) in enumerate(log, start=1):
        t += gap * S // 3
        rows.extend(q.apply(n, t, action, tok, secs, True))
        statuses = q.status
        assert statuses.count("serving") <= 1
        live_positions = [q._position(i) for i in q.live]
        assert live_positions == list(range(q.base, q.base + len(q.live))) or not q.live
        assert all(statuses[i] in ("waiting", "serving") for i in q.live)
        assert sum(s in ("waiting", "serving") for s in statuses) == len(q.live)
    rows.extend(q.finish())
    tokens = kind(rows, "token")
    assert sorted(f(r, "token_number") for r in tokens) == list(range(1, q.issued + 1))
    done = [r for r in tokens if f(r, "status") == "done"]
    assert len(done) == len(kind(rows, "consult")) == q.done_count
    assert len({(f(r, "token_id"), f(r, "reason")) for r in kind(rows, "notify")}) == len(kind(rows, "notify"))


def test_live_board_matches_brute_force(spark, sf001):
    got = queue_jobs.live_wait_board(spark, sf001).toPandas()
    exp = live_board(sf001, dt.date(2024, 12, 31))
    assert len(got) == len(exp)
    m = got.merge(exp, on="token_id", suffixes=("_s", "_b"))
    assert len(m) == len(exp)
    for c in ("token_number", "patient_name", "status", "tokens_ahead", "est_wait_seconds"):
        a, b = m[c + "_s"], m[c + "_b"]
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_spark_replay_equals_one_process_replay(spark, sf001):
    """The distributed replay gives the same effects as replaying each session alone in one process."""
    import pandas as pd

    from frontdesk.operators import replay as rp
    from tests.brute import load_commands

    got = queue_jobs.replay_effects(spark, sf001).select("clinic_id", "session_date", "kind", "cmd_id",
                                                         "token_id", "status").toPandas()
    cmds, clinics = load_commands(sf001)
    seeds = clinics.set_index("id")["default_avg_consult_secs"].to_dict()
    cmds = cmds[cmds["clinic_id"].isin(seeds.keys()) & cmds["action"].isin(
        ["add_patient", "call_next", "skip", "set_avg_time", "no_show", "requeue", "open_session", "close_session"])]
    cmds = cmds.assign(ts_us=(cmds["ts"] - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1))
    cmds = cmds.sort_values(["ts_us", "cmd_id"])
    rows = []
    for (cid, day), g in cmds.groupby(["clinic_id", "session_date"]):
        q = SessionQueue(seeds[cid])
        out = []
        for r in g.itertuples():
            tok = None if pd.isna(r.token_number) else int(r.token_number)
            sec = None if pd.isna(r.seconds) else int(r.seconds)
            out.extend(q.apply(r.cmd_id, r.ts_us, r.action, tok, sec, r.name is not None))
        out.extend(q.finish())
        rows.extend((cid, day, f(o, "kind"), f(o, "cmd_id"), f(o, "token_id"), f(o, "status")) for o in out)
    assert rp.EFFECTS_DDL
    exp = pd.DataFrame(rows, columns=["clinic_id", "session_date", "kind", "cmd_id", "token_id", "status"])
    key = ["kind", "cmd_id", "token_id", "status"]
    a = got.fillna(-1).groupby(key).size().sort_index()
    b = exp.fillna(-1).groupby(key).size().sort_index()
    assert a.equals(b)


def test_finding_the_patients_of_messages_reads_the_command_log_once(spark, sf001, capsys):
    """Patients and the first command of each phone come from one deduplicated log, also in a join on the command."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is shared only after it ran
    try:
        notices = spark.range(5).withColumnRenamed("id", "patient_cmd")
        notices.join(queue_jobs.patient_of_add(spark, sf001), "patient_cmd").filter("phone is not null").explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert capsys.readouterr().out.count("FileScan parquet") == 1
