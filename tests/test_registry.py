"""Clinic signups: each is created unless a rule, or an earlier created signup, refuses it."""

from __future__ import annotations

import datetime as dt

from frontdesk.plans import registry
from frontdesk.schema import schema_of
from frontdesk.sources.tables import read_table


def one_by_one(screened: list) -> dict[int, str | None]:
    """Reasons that depend on other signups, found by taking the signups in order."""
    phones, slugs, reasons = set(), set(), {}
    for row in sorted(screened, key=lambda row: (row.ts, row.signup_id)):
        reason = row.reason
        if reason in (None, "phone_repeated", "slug_taken"):
            reason = "phone_repeated" if row.phone in phones else "slug_taken" if row.slug in slugs else None
            if reason is None:
                phones.add(row.phone)
                slugs.add(row.slug)
        reasons[row.signup_id] = reason
    return reasons


def test_signups_of_the_test_tables(spark, sf001):
    clinics = read_table(spark, sf001, "clinics")
    known = {row.slug for row in clinics.select("slug").collect()}
    screened = registry.screen_signups(read_table(spark, sf001, "signups"), clinics).collect()
    expected = one_by_one([row for row in screened if row.slug not in known])
    assert {row.signup_id: row.reason for row in screened if row.slug not in known} == expected
    assert all(row.reason for row in screened if row.slug in known)


def test_a_refused_signup_does_not_block_its_phone(spark):
    """Made-up signups: 2 loses its slug to 1, so 3 may have its phone, and 4 then may not have the slug of 3."""
    names = ["signup_id", "ts", "name", "phone", "address", "pin", "slug"]
    rows = [(1, "9000000001", "a"), (2, "9000000002", "a"), (3, "9000000002", "b"), (4, "9000000003", "b"),
            (5, "9000000003", "c"), (6, None, "d")]
    signups = spark.createDataFrame(
        [(n, dt.datetime(2024, 1, 1, n), "Name", phone, "Street", "27182845", slug) for n, phone, slug in rows],
        "signup_id bigint, ts timestamp, name string, phone string, address string, pin string, slug string")
    assert signups.columns == names
    screened = registry.screen_signups(signups, spark.createDataFrame([], schema_of("clinics"))).collect()
    assert {row.signup_id: row.reason for row in screened} == {
        1: None, 2: "slug_taken", 3: None, 4: "slug_taken", 5: None, 6: "phone_format"}
