"""Rows made up for the tests, with the odd cases that every text operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASSAGE = " ".join(f"word{n}" for n in range(60))

#: Nulls, an empty text, only white space, a repeated row, an id with two texts, one very long text, and other scripts.
ODD_TEXTS = [
    (1, PASSAGE), (1, PASSAGE), (2, None), (3, ""), (4, " \t\n"), (5, "one"), (None, "text without an id " + PASSAGE),
    (6, "again and " * 30_000), (7, PASSAGE + " and more"), (7, "the same id with another text"), (None, None),
    (8, "Grüße an 東京   é \U0001f600 ok\nline\n\nline\n"),
]


def texts(spark: SparkSession, rows: list[tuple] = ODD_TEXTS) -> DataFrame:
    """Documents with the given ids and texts, and columns whose names operators may also use inside."""
    return spark.createDataFrame([(*row, "en", "x", 0, 1.5) for row in rows],
                                 "doc_id bigint, text string, lang string, hash string, n_chars int, score double")
