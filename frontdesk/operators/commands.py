"""Cleaning the raw front-desk command log.

Desks resend commands, mistype actions and leave out fields.  These
transforms give every later job the same view of the log: one row per
command id (the earliest delivery), the session key filled in, and invalid
rows set aside with a reason instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontdesk.functions.columns import local_date
from frontdesk.schema import ACTIONS

CLEAN_COLUMNS = ("cmd_id", "ts", "clinic_id", "session_date", "action", "name", "phone", "token_number", "seconds")
_PAYLOAD = ("ts", "clinic_id", "session_date", "action", "name", "phone", "token_number", "seconds")


def dedupe_commands(commands: DataFrame) -> DataFrame:
    """One row per cmd_id: the delivery with the earliest received_at, then the earliest ts.

    Shuffles on cmd_id only, which spreads evenly however skewed the clinics
    are; partial aggregation drops local copies before the shuffle.
    """
    first = F.min_by(F.struct(*_PAYLOAD), F.struct("received_at", "ts"))
    return commands.groupBy("cmd_id").agg(first.alias("c"), F.min("received_at").alias("received_at")).select(
        "cmd_id", *[F.col(f"c.{c}").alias(c) for c in _PAYLOAD], "received_at")


def with_clinic(commands: DataFrame, clinics: DataFrame) -> DataFrame:
    """Attach the clinic's time zone and fill a null session_date with the local date of ts.

    Adds ``clinic_known``.  The clinic side is joined by key; Spark broadcasts
    it when its measured size allows and shuffles (splitting a hot clinic)
    when not.
    """
    c = clinics.select(F.col("id").alias("clinic_id"), "timezone", F.lit(True).alias("clinic_known"))
    return (commands.join(c, "clinic_id", "left")
            .withColumn("session_date", F.coalesce(F.col("session_date"), local_date("ts", "timezone")))
            .withColumn("clinic_known", F.coalesce(F.col("clinic_known"), F.lit(False))))


def invalid_reason(action="action", name="name", token_number="token_number", seconds="seconds",
                   clinic_known="clinic_known"):
    """Why a command row is unusable, or null when it is valid."""
    a = F.col(action)
    return (
        F.when(a.isNull() | ~a.isin(*ACTIONS), F.lit("unknown_action"))
        .when(~F.col(clinic_known), F.lit("unknown_clinic"))
        .when((a == "add_patient") & F.col(name).isNull(), F.lit("no_name"))
        .when(a.isin("skip", "no_show", "requeue") & F.col(token_number).isNull(), F.lit("no_token_number"))
        .when((a == "set_avg_time") & F.col(seconds).isNull(), F.lit("no_seconds"))
    )


def judged_commands(commands: DataFrame, clinics: DataFrame) -> DataFrame:
    """One row per cmd_id with its clinic, the filled session date, and the ``reason`` why it is unusable, if it is."""
    return with_clinic(dedupe_commands(commands), clinics).withColumn("reason", invalid_reason())


def clean_commands(commands: DataFrame, clinics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into (clean, quarantine).

    clean: one row per valid cmd_id with the typed columns of the clean log.
    quarantine: one row per invalid cmd_id with its reason and raw fields.
    """
    judged = judged_commands(commands, clinics)
    clean = judged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = judged.filter(F.col("reason").isNotNull()).select(*CLEAN_COLUMNS, "received_at", "reason")
    return clean, quarantine


def first_open_window(df: DataFrame) -> DataFrame:
    """Add ``after_open``: whether the row comes, by (ts, cmd_id), after its session's first open_session.

    The first open per (clinic_id, session_date) is an aggregate (combined
    map-side, so a hot session costs one small row) joined back to the rows;
    rows without a session date never follow one.
    """
    k = ["clinic_id", "session_date"]
    opens = df.filter(F.col("action") == "open_session").groupBy(*k).agg(
        F.min(F.struct("ts", "cmd_id")).alias("first_open"))
    j = df.join(opens, k, "left")
    after = F.col("session_date").isNotNull() & (F.struct("ts", "cmd_id") > F.col("first_open"))
    return j.withColumn("after_open", F.coalesce(after, F.lit(False)))
