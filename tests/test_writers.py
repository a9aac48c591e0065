"""Publishing jobs: outputs land where asked, reruns add nothing, snapshots never overwrite their input."""

from __future__ import annotations

import json
import os

from frontdesk.plans import command_jobs, history, queue_jobs, registry, sms
from frontdesk.sources.tables import read_table


def test_ingest_rerun_adds_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "lake")
    first = command_jobs.run_ingest(spark, sf0001, out)
    again = command_jobs.run_ingest(spark, sf0001, out)
    assert first["clean_added"] > 0 and again == {"clean_added": 0, "quarantined_added": 0}
    clean = spark.read.parquet(f"{out}/commands_clean")
    assert clean.count() == clean.select("cmd_id").distinct().count() == first["clean_added"]
    assert os.path.isdir(f"{out}/commands_clean") and any(
        name.startswith("session_date=") for name in os.listdir(f"{out}/commands_clean"))


def test_consult_log_append_is_idempotent(spark, sf0001, tmp_path):
    log = str(tmp_path / "consult_log")
    n = history.run_append_consult_log(spark, sf0001, log)
    assert n == history.append_consult_log(spark, sf0001).count()
    assert history.run_append_consult_log(spark, sf0001, log) == 0


def test_outbox_append_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path)
    n = queue_jobs.write_sms_outbox(spark, sf0001, out)
    assert n > 0 and queue_jobs.write_sms_outbox(spark, sf0001, out) == 0


def test_snapshots_are_new_folders(spark, sf0001, tmp_path):
    out = str(tmp_path)
    c1 = registry.write_clinics_snapshot(spark, sf0001, out)
    c2 = registry.write_clinics_snapshot(spark, sf0001, out)
    assert c1 != c2
    created = registry.register_clinics_job(spark, sf0001).filter("created").count()
    assert spark.read.parquet(c1).count() == read_table(spark, sf0001, "clinics").count() + created
    s = sms.write_sms_snapshot(spark, sf0001, out)
    assert spark.read.parquet(s).count() == read_table(spark, sf0001, "sms_notifications").count()
    p = command_jobs.write_patients(spark, sf0001, out)
    assert spark.read.parquet(p).count() == command_jobs.upsert_patients(spark, sf0001).count()
    eod = history.write_end_of_day(spark, sf0001, out)
    sessions = spark.read.parquet(eod["queue_sessions"])
    assert sessions.count() == read_table(spark, sf0001, "queue_sessions").count()
    closed = history.end_of_day_close(spark, sf0001).count()
    assert spark.read.parquet(eod["close_audit"]).count() == closed
