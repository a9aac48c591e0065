"""How long patients wait: the most who waited at once, and how far the estimates given to them were off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frontdesk.functions.columns import MICROS
from frontdesk.operators.replay import tokens_view
from frontdesk.plans.queue_jobs import replay_effects
from frontdesk.sources.tables import read_table

QUEUE_PEAKS_SQL = """
WITH w AS (SELECT session_id, created_at, coalesce(called_at, done_at) AS ended_at FROM tokens),
e AS (
  SELECT session_id, created_at AS moment, 1 AS change FROM w WHERE ended_at IS NULL OR ended_at > created_at
  UNION ALL
  SELECT session_id, ended_at, -1 FROM w WHERE ended_at > created_at),
m AS (SELECT session_id, moment, sum(change) AS change FROM e GROUP BY session_id, moment),
l AS (SELECT session_id, moment, sum(change) OVER (PARTITION BY session_id ORDER BY moment) AS waiting FROM m),
p AS (SELECT session_id, max(waiting) AS peak, arg_min(moment, (-waiting, moment)) AS peak_at FROM l GROUP BY session_id)
SELECT q.id AS session_id, q.clinic_id, q.session_date, coalesce(p.peak, 0)::INTEGER AS peak_waiting, p.peak_at
FROM queue_sessions q LEFT JOIN p ON p.session_id = q.id
"""


def most_at_once(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """The most intervals of each group that overlap, as ``peak``, and the first moment they do, as ``peak_at``.

    An interval includes its start but not its end, and one that doesn't end after its start is empty.  A null end
    means that it lasts for ever.  Groups with no interval are absent.

    The changes of a group are summed minute by minute in separate tasks, and then the minutes, so a group with many
    intervals needs no task of its own: the last step sees at most one row per minute.
    """
    lasting = intervals.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    changes = lasting.select(group, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("e")).select(group, "e.*").filter("at is not null")
    minute = F.date_trunc("minute", "at").alias("minute")
    moments = changes.groupBy(group, minute, "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy(group, "minute").orderBy("at")
    minutes = (moments.withColumn("level", F.sum("change").over(within)).groupBy(group, "minute")
               .agg(F.sum("change").alias("change"), F.min(F.struct(-F.col("level"), "at")).alias("top")))
    earlier = Window.partitionBy(group).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    tops = minutes.select(group, F.struct((F.col("top.col1") - before).alias("negative"), "top.at").alias("top"))
    return tops.groupBy(group).agg(F.min("top").alias("top")).select(
        group, (-F.col("top.negative")).cast("int").alias("peak"), F.col("top.at").alias("peak_at"))


def queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored session, the most patients waiting at the same time, and when that was first so.

    A patient waits from joining until being called, or until leaving uncalled.  One who leaves at the moment another
    joins isn't counted together with them.  A session in which nobody waits has 0 and null.
    """
    waits = read_table(spark, data_dir, "tokens").select(
        "session_id", "created_at", F.coalesce("called_at", "done_at").alias("ended_at"))
    peaks = most_at_once(waits, "session_id", "created_at", "ended_at")
    sessions = read_table(spark, data_dir, "queue_sessions").select(F.col("id").alias("session_id"), "clinic_id", "session_date")
    return sessions.join(peaks, "session_id", "left").select(
        *sessions.columns, F.coalesce("peak", F.lit(0)).alias("peak_waiting"), "peak_at")


def wait_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and day, the wait that called patients were told when they joined, and the wait that followed.

    The estimate is the number of people ahead at that moment, the one being served included, times the session's
    average at that moment.  It is kept with the token while the queue is replayed.
    """
    called = tokens_view(replay_effects(spark, data_dir)).filter("called_at is not null")
    waited = (F.unix_micros("called_at") - F.unix_micros("created_at")) / MICROS
    estimated = F.col("estimated_wait_secs").cast("double")
    return called.groupBy("clinic_id", "session_date").agg(
        F.count(F.lit(1)).alias("called"), F.avg(estimated).alias("mean_estimate_secs"),
        F.avg(waited).alias("mean_wait_secs"), F.avg(F.abs(estimated - waited)).alias("mean_abs_error_secs"))
