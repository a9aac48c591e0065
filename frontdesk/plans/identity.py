"""One patient behind each phone number, however it was typed.

Desks type the same number as ``98765 43210``, ``+91-98765-43210`` or ``09876543210``, so a person who returns may have
several patient rows.  The jobs here bring numbers into one form, pick the patient id that survives, merge the patient
store and point the other tables at the surviving ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontdesk.operators.commands import dedupe_commands
from frontdesk.sources.sinks import publish_version
from frontdesk.sources.tables import read_table

#: Tables of the operational database that hold patient ids.
REFERRING_TABLES = ("tokens", "sms_notifications")


def e164(phone: str) -> Column:
    """The international form of an Indian number, or null if the text isn't ten digits after an optional prefix."""
    digits = F.regexp_extract(F.regexp_replace(phone, "[^0-9+]", ""), r"\A(?:\+91|91|0)?([0-9]{10})\z", 1)
    return F.when(digits != "", F.concat(F.lit("+91"), digits))


def _named_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    adds = dedupe_commands(read_table(spark, data_dir, "commands").filter("cmd_id is not null"))
    return adds.filter("action = 'add_patient' and name is not null")


def _typed_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per phone as typed: its person, the earliest stored patient and add, and the latest name.

    Rows are combined per phone before the shuffle, so a number that a third of all adds give is one row.
    """
    stored = read_table(spark, data_dir, "patients").select(
        "phone", F.struct("created_at", "id").alias("patient"), F.lit(None).cast("struct<ts:timestamp,cmd_id:bigint>").alias("add"),
        F.struct(F.col("updated_at").alias("at"), "id", "name").alias("named"))
    added = _named_adds(spark, data_dir).select(
        "phone", F.lit(None).cast("struct<created_at:timestamp,id:bigint>").alias("patient"), F.struct("ts", "cmd_id").alias("add"),
        F.struct(F.col("ts").alias("at"), F.col("cmd_id").alias("id"), "name").alias("named"))
    return (stored.unionByName(added).filter("phone is not null").groupBy("phone")
            .agg(F.min("patient").alias("patient"), F.min("add").alias("add"), F.max("named").alias("named"))
            .withColumn("e164", e164("phone")).withColumn("person", F.coalesce("e164", "phone")))


UNIFY_PATIENTS_SQL = r"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at, ts) AS rn FROM commands) WHERE rn = 1),
p AS (
  SELECT phone, created_at, id, NULL::TIMESTAMPTZ AS ts, NULL::BIGINT AS cmd_id FROM patients WHERE phone IS NOT NULL
  UNION ALL
  SELECT phone, NULL, NULL, ts, cmd_id FROM d
  WHERE action = 'add_patient' AND name IS NOT NULL AND phone IS NOT NULL),
n AS (
  SELECT *, nullif(regexp_extract(regexp_replace(phone, '[^0-9+]', '', 'g'), '^(\+91|91|0)?([0-9]{10})$', 2), '') AS ten
  FROM p),
m AS (SELECT *, '+91' || ten AS e164, coalesce('+91' || ten, phone) AS person FROM n),
s AS (
  SELECT person, arg_min(id, (created_at, id)) FILTER (WHERE id IS NOT NULL) AS stored,
         arg_min(cmd_id, (ts, cmd_id)) FILTER (WHERE cmd_id IS NOT NULL) AS added
  FROM m GROUP BY person)
SELECT DISTINCT phone, e164, coalesce(stored, added) AS patient_id FROM m JOIN s USING (person)
"""


def unify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phone as it was typed, its international form, and the id of the patient behind it.

    Phones with the same international form belong to one patient; a phone without one is a patient by itself.
    The earliest stored patient with any of the phones gives the id, else the earliest add.
    """
    person = Window.partitionBy("person")
    return _typed_phones(spark, data_dir).select(
        "phone", "e164", F.coalesce(F.min("patient").over(person)["id"], F.min("add").over(person)["cmd_id"]).alias("patient_id"))


def merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient store with one row per patient, in the shape of ``patients``.

    A merged patient keeps the earliest creation time and takes the latest name and the international number, if there
    is one.  Patients without a phone stay as they are, and each add without a phone is a patient of its own.
    """
    people = _typed_phones(spark, data_dir).groupBy("person").agg(
        F.min("patient").alias("patient"), F.min("add").alias("add"), F.max("named").alias("named"))
    known = people.select(
        F.coalesce("patient.id", "add.cmd_id").alias("id"), "named.name", F.col("person").alias("phone"),
        F.coalesce("patient.created_at", "add.ts").alias("created_at"), F.col("named.at").alias("updated_at"))
    without = read_table(spark, data_dir, "patients").filter("phone is null").select(*known.columns)
    walk_ins = _named_adds(spark, data_dir).filter("phone is null").select(
        F.col("cmd_id").alias("id"), "name", "phone", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return known.unionByName(without).unionByName(walk_ins)


def replaced_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored patients that were merged into another: ``old_id`` and the surviving ``patient_id``."""
    patients = read_table(spark, data_dir, "patients").select("phone", F.col("id").alias("old_id"))
    return patients.join(unify_patients(spark, data_dir), "phone").filter("old_id != patient_id").select("old_id", "patient_id")


def point_to_survivors(rows: DataFrame, replaced: DataFrame, column: str = "patient_id") -> DataFrame:
    """Replace merged patient ids in a column; other ids, and nulls, stay."""
    moved = replaced.select(F.col("old_id").alias("_old"), F.col("patient_id").alias("_new"))
    joined = rows.join(moved, rows[column] == moved["_old"], "left")
    return joined.withColumn(column, F.coalesce("_new", rows[column])).select(*rows.columns)


def write_unified_patients(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish the merged patient store with the tables that refer to it, as one version, and return its folder."""
    replaced = replaced_patients(spark, data_dir)
    tables = {name: point_to_survivors(read_table(spark, data_dir, name), replaced) for name in REFERRING_TABLES}
    return publish_version({"patients": merged_patients(spark, data_dir), **tables}, out_dir)
