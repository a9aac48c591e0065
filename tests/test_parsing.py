"""Request bodies and search numbers that only begin well."""

from __future__ import annotations

from pyspark.sql import functions as F

from frontdesk.functions.columns import int_prefix


def test_a_number_beyond_bigint_is_not_a_missing_number(spark):
    texts = ["12x", " -3", "x1", "99999999999999999999/8", None]
    found = spark.createDataFrame([(text,) for text in texts], "s string").select(int_prefix(F.col("s"))).collect()
    assert [row[0] for row in found] == [12, -3, None, 2**63 - 1, None]
