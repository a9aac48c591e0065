"""Console session-list logic: free-text date searches, numeric bounds and the current/past split.

A date search becomes equality keys on (day, month, year) of the session
date, so matching sessions are found with equi-joins on
(clinic_id, the keys the search sets) instead of testing every session of a
clinic against every search.  Month-name searches expand to the month numbers
whose English name matches the pattern.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frontdesk.functions.columns import duration_label, elapsed_seconds_truncated, int_prefix

_MONTHS_MATCHING = (
    "filter(sequence(1, 12), m -> lower(date_format(make_date(2000, m, 1), 'MMMM')) "
    "like lower(concat('%', replace(search, '\\\\', '\\\\\\\\'), '%')))"
)


def search_keys(searches: DataFrame) -> DataFrame:
    """Turn each free-text search into the date parts it fixes: ``d``, ``m``, ``y`` (nullable).

    Rules, first match wins: empty or null matches everything; text with '/'
    gives day/month/year from the integer at the start of parts 1, 2 and 3
    (a two-character year part gets 2000 added); only ASCII digits gives a
    year when exactly four digits long, else a day when 1..31, else
    everything; anything else matches the months whose full English name is
    like '%text%' (case-insensitive, % and _ are wildcards), one row per
    such month.  A search that can match nothing yields no rows.
    """
    s = F.col("search")
    empty = s.isNull() | (s == "")
    slash = s.contains("/")
    parts = F.split(s, "/", -1)
    p3 = F.get(parts, 2)
    y_slash = F.when(F.length(p3) == 2, int_prefix(p3) + 2000).otherwise(int_prefix(p3))
    digits = s.rlike(r"\A[0-9]+\z")
    value = s.try_cast("bigint")
    four = digits & (F.length(s) == 4)
    day_digits = digits & ~four & value.between(1, 31)
    by_name = ~empty & ~slash & ~digits
    k = searches.select(
        "search_id", "clinic_id",
        F.when(~empty & slash, int_prefix(F.get(parts, 0))).when(~empty & day_digits, value).alias("d"),
        F.when(~empty & slash, int_prefix(F.get(parts, 1))).alias("m0"),
        F.when(~empty & slash, y_slash).when(~empty & four, value).alias("y"),
        by_name.alias("by_name"),
        F.when(by_name, F.expr(_MONTHS_MATCHING)).alias("months"),
    )
    named = k.filter("by_name").select("search_id", "clinic_id", "d", F.explode("months").alias("m"), "y")
    named = named.withColumn("m", F.col("m").cast("bigint"))
    dated = k.filter(~F.col("by_name")).select("search_id", "clinic_id", "d", F.col("m0").alias("m"), "y")
    return dated.unionByName(named)


def match_searches(keys: DataFrame, sessions: DataFrame) -> DataFrame:
    """(search_id, session rows) for sessions of the search's clinic whose date has the search's parts.

    One equi-join per combination of set parts; the combinations partition
    the searches, so no pair is produced twice.
    """
    s = (sessions.withColumn("d", F.dayofmonth("session_date").cast("bigint"))
         .withColumn("m", F.month("session_date").cast("bigint"))
         .withColumn("y", F.year("session_date").cast("bigint")))
    out = None
    for used in product((False, True), repeat=3):
        mask = F.lit(True)
        on = ["clinic_id"]
        for flag, col in zip(used, ("d", "m", "y")):
            mask = mask & (F.col(col).isNotNull() if flag else F.col(col).isNull())
            if flag:
                on.append(col)
        part = keys.filter(mask).select("search_id", *on).join(s, on).drop("d", "m", "y")
        out = part if out is None else out.unionByName(part)
    return out


def within_bounds(pairs: DataFrame) -> DataFrame:
    """Keep (search, session) pairs that meet every non-null inclusive bound of the search.

    Bounds are ranges, so they are tested per pair after an equi-join on the
    clinic; a clinic has at most one session per day, which bounds the pairs
    per search.
    """
    done, avg = F.col("total_tokens_done"), F.col("avg_consult_secs")

    def ok(bound, test):
        return F.col(bound).isNull() | test

    return pairs.filter(
        ok("min_patients", done >= F.col("min_patients")) & ok("max_patients", done <= F.col("max_patients"))
        & ok("min_avg_time", avg >= F.col("min_avg_time")) & ok("max_avg_time", avg <= F.col("max_avg_time")))


def split_current_past(pairs: DataFrame) -> DataFrame:
    """Per search: the active session with the latest date (ties: highest id) is 'current',
    every inactive one 'past'; other active sessions are not listed."""
    newest = F.max(F.when(F.col("is_active"), F.struct("session_date", "session_id"))).over(
        Window.partitionBy("search_id"))
    cur = F.col("is_active") & (F.struct("session_date", "session_id") == newest)
    labelled = pairs.withColumn("list", F.when(cur, "current").when(~F.col("is_active"), "past"))
    return labelled.filter(F.col("list").isNotNull()).withColumn(
        "duration_label", duration_label(elapsed_seconds_truncated("opened_at", "closed_at")))
