"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, column: str) -> dt.date | None:
    """The latest value of a date column: one aggregate row back to the driver."""
    return df.agg(F.max(column).alias("d")).first()["d"]


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
