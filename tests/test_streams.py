"""Streams equal their batch forms, whatever the file order and across a stop and restart."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from frontdesk.plans import command_jobs
from frontdesk.sources.tables import read_table
from frontdesk.streaming import counters, ingest, queue
from frontdesk.streaming.sql import STREAM_LATE_COMMANDS_SQL, STREAM_SESSION_COUNTERS_SQL
from tests.compare import assert_same, duckdb_frame
from tests.tables import DAY, at, clinic, command, write_tables


def split_commands(src_dir: str, dest: str, parts: int, seed: int) -> list[str]:
    """Cut the command table into ``parts`` files in a shuffled row order; return their paths."""
    table = pq.read_table(os.path.join(src_dir, "commands.parquet"))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for p in range(parts):
        chunk = table.take(idx[p::parts])
        path = os.path.join(dest, f"c{p:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_ingest_stream_survives_restart(spark, sf001, tmp_path):
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = split_commands(sf001, str(staged), 6, seed=7)
    clinics = read_table(spark, sf001, "clinics")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for f in files[:3]:
        os.link(f, landing / os.path.basename(f))
    ingest.run_ingest_stream(spark, str(landing), clinics, out, ck, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(f, landing / os.path.basename(f))
    ingest.run_ingest_stream(spark, str(landing), clinics, out, ck, max_files_per_trigger=2)
    got = ingest.clean_arrivals(spark, out)
    assert_same(got, command_jobs.ingest_commands(spark, sf001).toPandas(), ["cmd_id"])


def test_counters_stream_matches_batch(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    split_commands(sf001, str(landing), 5, seed=11)
    arrivals = str(tmp_path / "arrivals")
    ingest.run_ingest_stream(spark, str(landing), read_table(spark, sf001, "clinics"), arrivals, str(tmp_path / "ck"),
                             max_files_per_trigger=1)
    assert_same(counters.current_counters(spark, arrivals), duckdb_frame(sf001, STREAM_SESSION_COUNTERS_SQL),
                ["clinic_id", "session_date"])


def test_late_commands_stream_matches_batch(spark, sf001):
    got = ingest.stream_late_commands(spark, sf001)
    assert_same(got, duckdb_frame(sf001, STREAM_LATE_COMMANDS_SQL), ["cmd_id"])


def test_the_copy_received_first_counts_in_any_order_and_batches_may_be_written_twice(spark, tmp_path):
    """Copies of command 2 name different days and land in separate files, the first one last."""
    other = command(2, at(9, 1), "add_patient", session_date=DAY.replace(day=5), name="Later copy") | {"received_at": at(15)}
    files = [[other], [command(1, at(9), "open_session")], [command(2, at(9, 1), "add_patient", name="First copy")]]
    arrivals = str(tmp_path / "arrivals")
    for number, rows in enumerate(files):
        source = write_tables(spark, tmp_path / f"in{number}", commands=rows, clinics=[clinic()])
        for _ in range(2):
            ingest.ingest_batch(read_table(spark, source, "commands"), read_table(spark, source, "clinics"), arrivals)
    clean = {row.cmd_id: (row.name, row.session_date) for row in ingest.clean_arrivals(spark, arrivals).collect()}
    assert clean == {1: (None, DAY), 2: ("First copy", DAY)}
    assert [tuple(row) for row in counters.current_counters(spark, arrivals).collect()] == [(1, DAY, 1, 2)]


def test_live_queue_keeps_late_commands_on_every_later_board(spark, tmp_path):
    """A patient added late is on the board that follows and on the one after the next change; copies may disagree."""
    clinics = [clinic(1, seed=300)]
    landed = [
        [command(1, at(9), "open_session"), command(2, at(9, 1), "add_patient"), command(4, at(9, 30), "call_next")],
        [command(3, at(9, 2), "add_patient") | {"received_at": at(12)}],                      # late
        [command(5, at(13), "add_patient"), command(3, at(9, 40), "add_patient") | {"received_at": at(13)}],  # a later copy
        [command(6, at(13, 30), "call_next")]]
    boards = []
    folder, sink = str(tmp_path), str(tmp_path / "events")
    for number, rows in enumerate(landed):
        source = write_tables(spark, tmp_path / f"in{number}", commands=rows, clinics=clinics)
        read_table(spark, source, "commands").write.mode("append").parquet(f"{folder}/landing")
        queue.run_queue_stream(spark, f"{folder}/landing", read_table(spark, source, "clinics"), sink, f"{folder}/checkpoint")
        board = queue.current_board(spark.read.parquet(sink)).orderBy("token_number").collect()
        boards.append([(row.token_id, row.token_number, row.status, row.est_wait_seconds) for row in board])
    assert boards == [[(2, 1, "serving", None)], [(2, 1, "serving", None), (3, 2, "waiting", 300)],
                      [(2, 1, "serving", None), (3, 2, "waiting", 300), (5, 3, "waiting", 600)],
                      [(3, 2, "serving", None), (5, 3, "waiting", 14400)]]
    notices = spark.read.parquet(sink).filter("kind = 'notice'").select("token_id", "trigger_event").collect()
    assert len(notices) == len(set(notices)) == 5


def test_closed_sessions_are_rebuilt_when_commands_still_arrive(spark, tmp_path):
    folder, sink, rebuilt = str(tmp_path), str(tmp_path / "events"), str(tmp_path / "rebuilt")
    rows = [command(1, at(9), "open_session"), command(2, at(9, 1), "add_patient")]
    # The second batch arrives an hour later, which closes the first session.
    late = command(3, at(9, 2), "add_patient") | {"received_at": at(12)}
    for number, new in enumerate([rows, [command(7, at(10), "open_session", clinic_id=2)], [late]]):
        source = write_tables(spark, tmp_path / f"in{number}", commands=new, clinics=[clinic(1), clinic(2)])
        read_table(spark, source, "commands").write.mode("append").parquet(f"{folder}/landing")
        clinics = read_table(spark, source, "clinics")
        queue.run_queue_stream(spark, f"{folder}/landing", clinics, sink, f"{folder}/checkpoint", keep="1 minute")
    for _ in range(2):
        queue.rebuild_closed_sessions(spark, spark.read.parquet(f"{folder}/landing"), clinics, sink, rebuilt)
    events = queue.read_events(spark, sink, rebuilt)
    assert {row.token_id for row in queue.current_board(events).collect()} == {2, 3}
    assert events.filter("kind = 'seen'").count() == 1


def test_clinics_of_a_day_share_a_state_but_close_one_by_one(spark, tmp_path):
    """Clinic 1 closes after a minute without commands, clinic 2 goes on.  Ids are too large for a double."""
    folder, sink, big = str(tmp_path), str(tmp_path / "events"), 2**53
    landed = [[command(big + 1, at(9), "open_session"), command(big + 3, at(9), "open_session", clinic_id=2)],
              [command(big + 5, at(10), "add_patient", clinic_id=2)],
              [command(big + 7, at(9, 2), "add_patient") | {"received_at": at(10)},
               command(big + 9, at(10, 1), "add_patient", clinic_id=2) | {"received_at": at(10)}]]
    for number, rows in enumerate(landed):
        source = write_tables(spark, tmp_path / f"in{number}", commands=rows, clinics=[clinic(1), clinic(2)])
        read_table(spark, source, "commands").write.mode("append").parquet(f"{folder}/landing")
        run = queue.run_queue_stream(spark, f"{folder}/landing", read_table(spark, source, "clinics"), sink,
                                     f"{folder}/checkpoint", keep="1 minute")
    assert run.lastProgress.stateOperators[0].numRowsTotal == 1
    events = spark.read.parquet(sink)
    assert [row.patient_cmd for row in events.filter("kind = 'late'").collect()] == [big + 7]
    assert {(row.clinic_id, row.token_id) for row in queue.current_board(events).collect()} == {(2, big + 5), (2, big + 9)}
