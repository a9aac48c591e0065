"""Peaks of waiting patients, and estimated against actual waits."""

from __future__ import annotations

import random

from frontdesk.plans import waits
from tests.compare import assert_same, duckdb_frame
from tests.tables import DAY, at, clinic, command, write_tables


def test_queue_peaks_match_sql(spark, sf001):
    assert_same(waits.queue_peaks(spark, sf001), duckdb_frame(sf001, waits.QUEUE_PEAKS_SQL), ["session_id"])


def test_peaks_at_shared_moments_and_across_minutes(spark, tmp_path):
    dice = random.Random(4)
    spans = {1: [(0, 10), (10, 20), (10, 10), (20, 5)],         # one leaves as the next joins; two never wait
             2: [(0, None), (70, 130), (130, 200), (131, None)],  # the peak comes minutes later
             3: [(dice.randrange(900), dice.choice([None, dice.randrange(2000)])) for _ in range(300)]}
    tokens = [{"id": 1000 * session + n, "session_id": session, "clinic_id": 1, "patient_id": n, "token_number": n,
               "status": "done", "queue_order": n, "created_at": at(9, 0, start),
               "called_at": None if end is None else at(9, 0, end)}
              for session, pairs in spans.items() for n, (start, end) in enumerate(pairs)]
    sessions = [{"id": n, "clinic_id": 1, "session_date": DAY, "is_active": True, "opened_at": at(8)} for n in (1, 2, 3, 4)]
    folder = write_tables(spark, tmp_path, tokens=tokens, queue_sessions=sessions)
    found = {row.session_id: (row.peak_waiting, row.peak_at) for row in waits.queue_peaks(spark, folder).collect()}
    levels = [(sum(start <= now and (end is None or now < end) for start, end in spans[3]), -now) for now in range(2000)]
    expected = {1: (1, at(9)), 2: (3, at(9, 2, 11)), 3: (max(levels)[0], at(9, 0, -max(levels)[1])), 4: (0, None)}
    assert {key: (peak, when and when.astimezone(at(0).tzinfo)) for key, (peak, when) in found.items()} == expected


def test_estimates_are_those_given_on_joining(spark, tmp_path):
    """The first two are told 0 and 300 s (the clinic's average), the requeued one 100 s after an override."""
    commands = [command(1, at(9), "open_session"), command(2, at(9, 1), "add_patient"), command(3, at(9, 2), "add_patient"),
                command(4, at(9, 3), "skip", token_number=2), command(5, at(9, 4), "set_avg_time", seconds=100),
                command(6, at(9, 5), "requeue", token_number=2), command(7, at(9, 6), "add_patient"),
                command(8, at(9, 10), "call_next"), command(9, at(9, 20, 0.5), "call_next")]
    folder = write_tables(spark, tmp_path, commands=commands, clinics=[clinic()])
    (row,) = waits.wait_estimate_accuracy(spark, folder).collect()
    # Called: token 1 (told 0, waited 540 s) and the requeued one (told 100, waited 900.5 s).
    assert tuple(row) == (1, DAY, 2, 50.0, 720.25, 670.25)
