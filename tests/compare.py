"""Result comparison between a Spark DataFrame and DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "commands", "clinics", "patients", "queue_sessions", "tokens", "consult_time_log", "sms_notifications",
    "receipts", "receptionist_actions", "searches", "signups", "api_requests",
)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    try:
        import datetime as dt

        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, dt.datetime):
            return v
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day)
    except ImportError:
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _eq(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs expected {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=lambda r: _key(r))
        e.sort(key=lambda r: _key(r))
    bad = []
    for x, y in zip(g, e):
        if not all(_eq(a, b) for a, b in zip(x, y)):
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} expected={bad[0][1]} cols={cols}"
