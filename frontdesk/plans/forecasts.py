"""Forecasts of how long a patient will wait, learned from earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.functions.columns import MICROS
from frontdesk.plans.queue_jobs import replay_effects
from frontdesk.spark import scratch_dir

#: Sessions from this day on are forecast, earlier ones are learned from.
FIRST_FORECAST_DAY = dt.date(2024, 12, 25)
#: With fewer waits to learn from, a clinic's line takes what is typical of all clinics.
LEAST_WAITS = 10


def issued_tokens(effects: DataFrame) -> DataFrame:
    """Every token of a replay with the line it joined, the wait it was told, and its actual wait (null if never called)."""
    is_token = F.col("kind") == "token"
    joined = (F.col("kind") == "applied") & F.col("action").isin("add_patient", "requeue")
    line = F.max(F.when(joined, F.col("waiting")))
    waited = F.max(F.when(is_token, F.col("called_us") - F.col("ts_us"))) / MICROS
    return effects.filter(is_token | joined).groupBy("token_id", "clinic_id", "session_date").agg(
        _line_class(line).alias("line"), F.max("estimate").cast("double").alias("estimate_secs"), waited.alias("wait_secs"))


def _line_class(waiting: Column) -> Column:
    """Lines of up to eight people are told apart by length, and longer ones by every half doubling."""
    return F.when(waiting <= 8, waiting).otherwise(8 + F.floor(2 * F.log2(waiting / 8))).cast("int")


def _typical_wait() -> Column:
    """The median wait to the minute, so that a group has few different values however many waits it has."""
    return F.percentile(F.round(F.col("wait_secs") / 60) * 60, 0.5)


def _forecasts(spark: SparkSession, data_dir: str, first_day: dt.date) -> DataFrame:
    """Tokens issued from ``first_day`` on with their forecast, and the median of all learned waits."""
    path = f"{scratch_dir(spark, 'forecast')}/tokens"
    issued_tokens(replay_effects(spark, data_dir)).write.parquet(path)
    tokens = spark.read.parquet(path)
    learned = tokens.filter((F.col("session_date") < F.lit(first_day)) & F.col("wait_secs").isNotNull())
    by_clinic = learned.groupBy("clinic_id", "line").agg(
        _typical_wait().alias("clinic_wait"), F.count("*").alias("waits")).filter(F.col("waits") >= LEAST_WAITS).drop("waits")
    # There are some dozens of line classes, whatever the number of tokens.
    by_line = F.broadcast(learned.groupBy("line").agg(_typical_wait().alias("line_wait")))
    median = F.lit(learned.agg(F.percentile("wait_secs", 0.5)).first()[0]).cast("double")
    return (tokens.filter(F.col("session_date") >= F.lit(first_day)).join(by_clinic, ["clinic_id", "line"], "left")
            .join(by_line, "line", "left").withColumn("median_secs", median)
            .withColumn("predicted_wait_secs", F.coalesce("clinic_wait", "line_wait", "median_secs", "estimate_secs")))


def forecast_waits(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_FORECAST_DAY) -> DataFrame:
    """For every token issued from ``first_day`` on, the seconds until it will be called.

    The forecast is the median wait of earlier patients who joined a line of that length at the same clinic, or at any
    clinic where that one has too few.  Without earlier days it is the estimate that the queue itself gives.
    """
    return _forecasts(spark, data_dir, first_day).select("token_id", "clinic_id", "session_date", "predicted_wait_secs")


def forecast_errors(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_FORECAST_DAY) -> DataFrame:
    """How far forecasts are off on average, in seconds, over the tokens that were called.

    Beside the forecast stand the queue's own estimate and the median of all earlier waits.
    """
    def error(forecast: str) -> Column:
        return F.avg(F.abs(F.col(forecast) - F.col("wait_secs")))

    return _forecasts(spark, data_dir, first_day).filter("wait_secs is not null").agg(
        F.count("*").alias("called"), error("predicted_wait_secs").alias("forecast_error_secs"),
        error("estimate_secs").alias("estimate_error_secs"), error("median_secs").alias("median_error_secs"))
