"""Small tables made up for the tests, written as a data folder."""

from __future__ import annotations

import datetime as dt

from frontdesk.schema import DDL, schema_of

DAY = dt.date(2024, 12, 1)


def at(hour: int, minute: int = 0, second: float = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 12, day, hour, minute, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def write_tables(spark, folder, **tables: list[dict]) -> str:
    """Write the given rows, and every other declared table empty; columns that a row lacks are null."""
    for name in DDL:
        schema = schema_of(name)
        rows = [tuple(row.get(column) for column in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def clinic(clinic_id: int = 1, seed: int = 300, timezone: str = "Asia/Kolkata") -> dict:
    return {"id": clinic_id, "name": f"Clinic {clinic_id}", "slug": f"clinic-{clinic_id}", "timezone": timezone,
            "default_avg_consult_secs": seed, "is_active": True, "created_at": at(0), "updated_at": at(0)}


def command(cmd_id: int, ts: dt.datetime, action: str, **fields) -> dict:
    name = f"Patient {cmd_id}" if action == "add_patient" else None
    return {"cmd_id": cmd_id, "ts": ts, "received_at": ts, "clinic_id": 1, "session_date": DAY, "action": action,
            "name": name} | fields
