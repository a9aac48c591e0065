"""Quality checks, registration, receipts, history upkeep and name search compared with DuckDB SQL."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from frontdesk.plans import history as h
from frontdesk.plans import registry as r
from frontdesk.plans import sms as m
from tests.compare import duckdb_frame


def test_session_json_round_trip(spark, sf001):
    got = {row.id: json.loads(row.json) for row in h.export_session_json(spark, sf001).collect()}
    exp = duckdb_frame(sf001, """
        SELECT id, strftime(session_date, '%Y-%m-%d') AS session_date, is_active, epoch_us(opened_at) AS o,
               epoch_us(closed_at) AS c, total_tokens_issued, total_tokens_done, avg_consult_secs
        FROM queue_sessions""")
    assert len(got) == len(exp)
    import datetime as dt

    def micros(v):
        if v is None:
            return None
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))

    for row in exp.itertuples():
        j = got[row.id]
        assert set(j) == {"id", "session_date", "is_active", "opened_at", "closed_at", "total_tokens_issued",
                          "total_tokens_done", "avg_consult_secs"}
        assert j["session_date"] == row.session_date and j["is_active"] == row.is_active
        assert micros(j["opened_at"]) == row.o
        if pd.isna(row.c):
            assert j["closed_at"] is None
        else:
            assert micros(j["closed_at"]) == row.c
        assert j["total_tokens_done"] == row.total_tokens_done


def test_pin_rules(spark):
    from pyspark.sql import functions as F

    # Made-up PINs for the test: five weak ones, then two acceptable ones.
    pins = ["11111111", "12121212", "12345678", "34567890", "09876543", "48213907", "12341234"]
    df = spark.createDataFrame([(p,) for p in pins], "pin string")
    weak = dict(df.select("pin", r.weak_pin(F.col("pin")).alias("w")).collect())
    assert [weak[p] for p in pins] == [True, True, True, True, True, False, False]


def test_generated_slugs(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "Dr. Patel General Clinic"), (9001, "Care!")], "signup_id bigint, name string")
    got = [x.s for x in df.select(r.generated_slug(F.col("name"), F.col("signup_id")).alias("s")).collect()]
    assert got == ["dr-patel-general-clinic-1001", "care--1001"]


def test_requeue_lineage_on_chains_broken_links_and_cycles(spark, tmp_path):
    import datetime as dt

    from frontdesk.schema import schema_of

    t0 = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    links = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}  # 99 is missing; 5 and 6 form a cycle
    rows = [(i, 1, 1, 1, i, "done", i, None, None, parent, t0) for i, parent in links.items()]
    spark.createDataFrame(rows, schema_of("tokens")).write.parquet(str(tmp_path / "tokens.parquet"))
    got = {r.token_id: (r.origin_id, r.depth, r.broken) for r in h.requeue_lineage(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (4, 0, True),
                   5: (None, None, True), 6: (None, None, True), 7: (None, None, True)}
