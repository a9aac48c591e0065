"""A quality classifier for documents: text statistics scored by an additive model of lookup tables."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.additive_model import AdditiveModel

#: Labelled documents that a model is fitted to, at most.  Which ones is decided by a hash of their ids.
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.7

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_CLASSES = {
    "upper": _UPPER,
    "digits": b"0123456789",
    "sentence_ends": b".!?",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>{}[]\\^~_=+@",
    "letters": _LETTERS,
}
FEATURES = ("words", "word_length", "distinct_words", "repeats_next", "distinct_lines", "line_words", *_CLASSES)


def text_features(text: bytes | None) -> list[float]:
    """Statistics of one whole text, in the order of ``FEATURES``; all zero for a null or empty text."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    return [float(np.log(len(words))), size / len(words), len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words), len(set(lines)) / max(len(lines), 1),
            float(np.log(len(words) / max(len(lines), 1))),
            *(1 - len(text.translate(None, chars)) / size for chars in _CLASSES.values())]


def _matrix(texts) -> np.ndarray:
    return np.array([text_features(text) for text in texts], float).reshape(-1, len(FEATURES))


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit to the ``quality`` (0 or 1) of labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are ignored.  At most ``training_rows``
    labels are used, so the sample fits the driver and its ids can be broadcast at any corpus size.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(training_rows))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts])

    sample = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", features("text").alias("features"))
              .toPandas().sort_values("doc_id", kind="stable"))
    values = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(values, sample["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The score column, from 0 to 1, of a text column.  Null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(texts)))

    return score(F.col(text).cast("binary"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.7) of every row."""
    scored = documents.select("doc_id", quality_score(fit_quality_model(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose score reaches 0.7."""
    return documents.where(quality_score(fit_quality_model(documents, labels)) >= ACCEPTED_SCORE)
