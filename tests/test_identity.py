"""Patients whose phone was typed in several ways become one, and other tables follow."""

from __future__ import annotations

import pytest

from frontdesk.plans import identity
from frontdesk.sources.sinks import latest_version
from frontdesk.sources.tables import read_table
from tests.compare import assert_same, duckdb_frame
from tests.tables import at, command, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Three stored rows of one person, one without a phone, and adds with and without known phones (all made up)."""
    stored = [(10, "Asha", "9000000001", 3), (11, "Asha K", "+919000000001", 1), (12, "A. K", "090000-00001", 2),
              (13, "Walk-in", None, 1), (14, "Short", "12345", 1)]
    patients = [{"id": i, "name": name, "phone": phone, "created_at": at(hour), "updated_at": at(hour)}
                for i, name, phone, hour in stored]
    commands = [command(100, at(9), "add_patient", phone="90000 00001", name="Asha Kumari"),
                command(102, at(11), "add_patient", phone="+91 91000 00002", name="Ben"),
                command(101, at(10), "add_patient", phone="9100000002", name="Benjamin"),
                command(103, at(12), "add_patient", phone=None, name="Nobody"),
                command(104, at(12), "add_patient", phone="9100000003", name=None),
                command(105, at(12), "call_next", phone="9100000004")]
    tokens = [{"id": n, "session_id": 1, "clinic_id": 1, "patient_id": patient, "token_number": n, "status": "done",
               "queue_order": n, "created_at": at(8)} for n, patient in enumerate((10, 11, 12, 13, 99), 1)]
    return write_tables(spark, tmp_path_factory.mktemp("people"), patients=patients, commands=commands, tokens=tokens)


def test_one_patient_per_number_however_typed(spark, folder):
    found = {row.phone: (row.e164, row.patient_id) for row in identity.unify_patients(spark, folder).collect()}
    asha, ben = ("+919000000001", 11), ("+919100000002", 101)
    assert found == {"9000000001": asha, "+919000000001": asha, "090000-00001": asha, "90000 00001": asha,
                     "+91 91000 00002": ben, "9100000002": ben, "12345": (None, 14)}


def test_published_store_has_one_row_per_patient_and_tokens_follow(spark, folder, tmp_path):
    out = str(tmp_path)
    version = identity.write_unified_patients(spark, folder, out)
    patients = {row.id: row for row in read_table(spark, version, "patients").collect()}
    assert sorted(patients) == [11, 13, 14, 101, 103]
    assert (patients[11].name, patients[11].phone) == ("Asha Kumari", "+919000000001")
    assert patients[101].name == "Ben" and patients[13].phone is None
    owners = {row.id: row.patient_id for row in read_table(spark, version, "tokens").collect()}
    assert owners == {1: 11, 2: 11, 3: 11, 4: 13, 5: 99}
    assert latest_version(spark, out) == version
    assert latest_version(spark, out) != identity.write_unified_patients(spark, folder, out) == latest_version(spark, out)


def test_matches_sql(spark, sf001):
    assert_same(identity.unify_patients(spark, sf001), duckdb_frame(sf001, identity.UNIFY_PATIENTS_SQL), ["phone"])
    patients = identity.merged_patients(spark, sf001)
    assert patients.count() == patients.select("id").distinct().count()
