"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from frontdesk.functions.columns import (
    duration_label,
    elapsed_seconds_rounded,
    elapsed_seconds_truncated,
    int_prefix,
    local_date,
    local_hour,
    mean_half_up,
    month_start,
    token_label,
    utc_date,
    utc_midnight,
    utc_month_start,
)

__all__ = [
    "duration_label",
    "elapsed_seconds_rounded",
    "elapsed_seconds_truncated",
    "int_prefix",
    "local_date",
    "local_hour",
    "mean_half_up",
    "month_start",
    "token_label",
    "utc_date",
    "utc_midnight",
    "utc_month_start",
]
