"""Clinic registration: screen signups, drop duplicates, build slugs and add new clinics.

The rules that depend on earlier signups ("phone used by an earlier valid
signup", "slug taken") are running counts over windows ordered by
(ts, signup_id) and partitioned by the phone or the slug, so no signup is
compared with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.schema import DEFAULT_AVG_CONSULT_SECS, DEFAULT_TIMEZONE
from frontdesk.sources.tables import read_table

# Digit runs a PIN may not be part of: ascending, ascending from 1, and both reversed.
WEAK_PIN_RUNS = ("0123456789", "1234567890", "9876543210", "0987654321")


def weak_pin(pin: Column) -> Column:
    """One digit repeated, a two-digit pair repeated four times, or part of a straight run of digits."""
    runs = [F.instr(F.lit(r), pin) > 0 for r in WEAK_PIN_RUNS]
    return pin.rlike(r"\A(\d)\1{7}\z") | pin.rlike(r"\A(\d\d)\1{3}\z") | runs[0] | runs[1] | runs[2] | runs[3]


def generated_slug(name: Column, signup_id: Column) -> Column:
    """Lower-case name, each run outside a-z0-9 replaced by '-', then '-' and 1000 + id mod 9000."""
    base = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-")
    return F.concat(base, F.lit("-"), (F.lit(1000) + F.pmod(signup_id, F.lit(9000))).cast("string"))


def first_signups(candidates: DataFrame) -> DataFrame:
    """The signups that come first: none before them, by (ts, signup_id), that comes first has their phone or slug.

    A phone may be free because its earlier signup lost its slug to another, so signups are settled in rounds: the
    first open one of its phone and of its slug wins, and the others with that phone or slug lose.  There are as many
    rounds as the longest chain of signups that decide one another.
    """
    order = F.struct("ts", "signup_id")
    still_open, winners = candidates.checkpoint(), candidates.limit(0)
    while not still_open.isEmpty():
        for key in ("phone", "slug"):
            first = still_open.groupBy(key).agg(F.min(order).alias(f"first_{key}"))
            still_open = still_open.join(first, key)
        settled = still_open.where((F.col("first_phone") == order) & (F.col("first_slug") == order)).select(
            *candidates.columns).checkpoint()
        winners = winners.unionByName(settled)
        still_open = still_open.select(*candidates.columns)
        for key in ("phone", "slug"):
            still_open = still_open.join(settled.select(key), key, "left_anti")
        still_open = still_open.select(*candidates.columns).checkpoint()
    return winners


def screen_signups(signups: DataFrame, clinics: DataFrame) -> DataFrame:
    """Each distinct signup with its first failing rule (``reason``), slug and created flag.

    Rules in order: name_blank, phone_format (not exactly 10 digits),
    pin_format (not exactly 8 digits), pin_weak, address_blank, phone_taken
    (a clinic has it), phone_repeated (an earlier signup that was created has
    it), slug_taken (a clinic, or an earlier signup that was created, has it).  The PIN itself is never part of the output.
    """
    s = signups.dropDuplicates()

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    phone_ok = F.coalesce(F.col("phone").rlike(r"\A[0-9]{10}\z"), F.lit(False))
    pin_ok = F.coalesce(F.col("pin").rlike(r"\A[0-9]{8}\z"), F.lit(False))
    taken_phones = clinics.filter(F.col("phone").isNotNull()).select("phone").distinct().withColumn(
        "phone_taken", F.lit(True))
    taken_slugs = clinics.select("slug").distinct().withColumn("slug_in_registry", F.lit(True))
    s = (s.withColumn("slug", F.coalesce(F.col("slug"), generated_slug(F.col("name"), F.col("signup_id"))))
         .join(taken_phones, "phone", "left").join(taken_slugs, "slug", "left"))
    early = (F.when(blank("name"), "name_blank").when(~phone_ok, "phone_format").when(~pin_ok, "pin_format")
             .when(weak_pin(F.col("pin")), "pin_weak").when(blank("address"), "address_blank")
             .when(F.coalesce(F.col("phone_taken"), F.lit(False)), "phone_taken"))
    s = s.withColumn("early", early)
    valid = first_signups(s.where(F.col("early").isNull() & F.col("slug_in_registry").isNull()))
    order = F.struct("ts", "signup_id")
    phones = valid.groupBy("phone").agg(F.min(order).alias("phone_since"))
    slugs = valid.groupBy("slug").agg(F.min(order).alias("slug_since"))
    s = s.join(phones, "phone", "left").join(slugs, "slug", "left")
    s = s.withColumn("reason", F.when(F.col("early").isNotNull(), F.col("early"))
                     .when(F.col("phone_since") < order, "phone_repeated")
                     .when(F.col("slug_in_registry").isNotNull() | (F.col("slug_since") < order), "slug_taken"))
    created = F.col("reason").isNull()
    return s.select("signup_id", "ts", "name", "phone", "address", "pin", "slug", created.alias("created"),
                    "reason")


def register_clinics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every distinct signup and report (signup_id, created, reason, slug, clinic_id)."""
    s = screen_signups(read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "clinics"))
    return s.select("signup_id", "created", "reason", "slug",
                    F.when(F.col("created"), F.col("signup_id")).alias("clinic_id"))


def new_clinics(screened: DataFrame) -> DataFrame:
    """Registry rows for created signups: id = signup_id, default time zone and seed, active.

    Only a salted SHA-256 hash of the PIN is kept.
    """
    c = screened.filter("created")
    pin_hash = F.sha2(F.concat_ws(":", F.col("signup_id").cast("string"), F.col("pin")), 256)
    return c.select(
        F.col("signup_id").alias("id"), "name", "slug", "phone", "address", pin_hash.alias("pin_hash"),
        F.lit(DEFAULT_TIMEZONE).alias("timezone"), F.lit(DEFAULT_AVG_CONSULT_SECS).alias("default_avg_consult_secs"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def write_clinics_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write a new clinics snapshot: the registry plus the created clinics.  Returns its path."""
    from frontdesk.sources.sinks import write_snapshot

    clinics = read_table(spark, data_dir, "clinics")
    created = new_clinics(screen_signups(read_table(spark, data_dir, "signups"), clinics))
    return write_snapshot(clinics.unionByName(created), out_dir, "clinics")
