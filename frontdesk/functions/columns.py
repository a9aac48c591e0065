"""Scalar column expressions.

All of them are JVM-side expressions, so they stay inside whole-stage code
generation.  The session time zone is expected to be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _local_micros(ts, tz) -> Column:
    """Microseconds since the epoch of the wall-clock time of an instant in a time zone.

    Whole-day and whole-hour arithmetic on these needs no session time zone,
    so the jobs give the same dates whatever ``spark.sql.session.timeZone`` is.
    """
    return F.unix_micros(F.from_utc_timestamp(_col(ts), _col(tz)))


def _floor_div(m: Column, unit: int) -> Column:
    """Exact floor division of microseconds by a whole unit (the quotient of an exact multiple)."""
    return ((m - F.pmod(m, F.lit(unit))) / unit).cast("bigint")


def local_date(ts, tz) -> Column:
    """Calendar date of an instant in the IANA time zone held by a column."""
    return F.date_from_unix_date(_floor_div(_local_micros(ts, tz), DAY_MICROS).cast("int"))


def local_hour(ts, tz) -> Column:
    """Hour of day (0..23) of an instant in an IANA time zone column."""
    return _floor_div(F.pmod(_local_micros(ts, tz), F.lit(DAY_MICROS)), HOUR_MICROS).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), DAY_MICROS).cast("int"))


def utc_midnight(d) -> Column:
    """The instant at which a calendar date starts in UTC."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * DAY_MICROS)


def elapsed_micros(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def round_micros_to_seconds(micros) -> Column:
    """Microseconds to whole seconds, halves away from zero (0.5 s gives 1, -0.5 s gives -1)."""
    m = _col(micros)
    half = F.lit(MICROS // 2)
    return (
        F.when(m >= 0, F.floor((m + half) / MICROS))
        .otherwise(-F.floor((-m + half) / MICROS))
        .cast("bigint")
    )


def elapsed_seconds_rounded(start, end) -> Column:
    """Seconds from start to end, rounded to the nearest second, halves away from zero."""
    return round_micros_to_seconds(elapsed_micros(start, end))


def elapsed_seconds_truncated(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    m = elapsed_micros(start, end)
    return (F.when(m >= 0, F.floor(m / MICROS)).otherwise(-F.floor(-m / MICROS))).cast("bigint")


def mean_half_up(total, count) -> Column:
    """Integer mean rounded half up, in exact integer arithmetic: floor((2s + n) / 2n)."""
    s, n = _col(total).cast("bigint"), _col(count).cast("bigint")
    return F.when(n > 0, F.floor((2 * s + n) / (2 * n)).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def utc_month_start(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def token_label(n) -> Column:
    """'T-' and the token number zero-padded to at least three digits (T-007, T-1234)."""
    return F.format_string("T-%03d", _col(n))


def duration_label(seconds) -> Column:
    """Whole seconds as '<minutes>m <seconds>s', minutes truncated toward zero (-75 gives '-1m -15s')."""
    s = _col(seconds).cast("bigint")
    minutes = F.when(s >= 0, F.floor(s / 60)).otherwise(-F.floor(-s / 60))
    return F.when(s.isNotNull(), F.format_string("%dm %ds", minutes, s - minutes * 60))


def int_prefix(s) -> Column:
    """The integer at the start of a string after optional white space and sign, else null.

    Like a lenient integer parse: '12x' gives 12, ' -3' gives -3, 'x1' gives null.  A number that no bigint holds
    gives the largest bigint, so a search for it finds nothing instead of everything.
    """
    digits = F.regexp_extract(_col(s), r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", F.coalesce(digits.try_cast("bigint"), F.lit(2**63 - 1)))
