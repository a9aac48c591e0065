"""Removing passages that repeat across documents.

A window is a run of ``length`` consecutive words.  Every word covered by a window that also starts in a document with
a smaller id is removed.  Comparing all windows of a corpus would shuffle a row per word.  Instead, short anchors are
hashed at the positions of a difference cover: for any two positions there is an offset below the period that takes
both into the cover, so two equal windows always share an anchor at the same place inside them.  Only around anchors
that several documents share are whole windows hashed and compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frontdesk.llm.tables import map_rows, python_rows
from frontdesk.llm.window_hashes import WindowHashes

#: Perfect difference sets: every distance modulo the period occurs between two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of a window; short windows use every position."""
    return max(((period, cover) for period, cover in COVERS.items() if length - period + 1 >= 0.4 * length),
               default=(1, (0,)))


def _hash_rows(found: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Batches of (hash, doc_id) from the hashes of each document, each hash once per document."""
    ready, size = [], 0
    for doc_id, hashes in found:
        ready.append((doc_id, np.unique(hashes)))
        size += len(ready[-1][1])
        if size >= 100_000:
            yield _joined(ready)
            ready, size = [], 0
    if size:
        yield _joined(ready)


def _joined(parts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    ids = np.repeat(np.array([doc_id for doc_id, _ in parts], np.int64), [len(hashes) for _, hashes in parts])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([hashes for _, hashes in parts]).view(np.int64)),
                                       pa.array(ids)], ["hash", "doc_id"])


def _with_holders(rows: DataFrame) -> DataFrame:
    """Add the smallest and largest document that has each hash, in one shuffle.

    A hash has one row per document at most, so even a passage that a third of all documents share is a small part of
    all rows.  Its rows spill to disk while they are compared.
    """
    same = Window.partitionBy("hash")
    return rows.select("*", F.min("doc_id").over(same).alias("first_id"), F.max("doc_id").over(same).alias("last_id"))


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``hashes``: the windows of each document that also occur in one with a smaller id."""
    period, cover = cover_for(length)
    anchor = length - period + 1
    schema = "hash bigint, doc_id bigint"

    def anchors_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, WindowHashes]:
        starts = np.arange(len(words) - anchor + 1)
        starts, hashes = starts[np.isin(starts % period, cover)], WindowHashes(words)
        return starts, hashes.at(starts, anchor), hashes

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for doc_id, text in python_rows(batches):
                words = (text or b"").split()
                if doc_id is not None and len(words) >= length:
                    yield doc_id, anchors_of(words)[1]
        return _hash_rows(found())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for doc_id, text, shared in python_rows(batches):
                words = text.split() if shared else []
                if len(words) >= length:
                    starts, keys, hashes = anchors_of(words)
                    starts = starts[np.isin(keys, np.array(shared, np.int64).view(np.uint64))]
                    # A window that holds an anchor begins at most period - 1 words before it.
                    holds = _spans(np.maximum(starts - period + 1, 0), starts + 1, len(words))
                    yield doc_id, hashes.at(np.flatnonzero(holds[:len(words) - length + 1]), length)
        return _hash_rows(found())

    texts = _texts(documents)
    near = (_with_holders(texts.mapInArrow(anchors, schema)).where("first_id < last_id")
            .groupBy("doc_id").agg(F.collect_list("hash").alias("shared")))
    # A left join, like the one that will cut the texts, so both can share one shuffle of them.
    return (_with_holders(texts.join(near, "doc_id", "left").mapInArrow(windows, schema)).where("first_id < doc_id")
            .groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")))


def _spans(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.col("text").cast("binary").alias("text"))


def _uncovered(words: list[bytes], repeated: Sequence[int] | None, length: int, units: list[bytes] | None = None) -> list[bytes]:
    """The words outside all windows whose hashes are ``repeated``, or what ``units`` has in their places."""
    units = words if units is None else units
    if repeated is None or len(words) < length:
        return units
    starts = np.flatnonzero(np.isin(WindowHashes(words).all(length), np.asarray(repeated, np.int64).view(np.uint64)))
    return [units[i] for i in np.flatnonzero(~_spans(starts, starts + length, len(words)))]


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    The first document to hold a passage, by id, keeps it.  Windows are judged on the texts as given, so what one
    removal leaves behind is not judged again.  Kept words are joined by one space; a null or empty text gives an empty
    one.  Rows without an id are kept whole and do not count as earlier documents; rows that repeat an id are one document.
    """
    def removed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, repeated in rows:
            words = (text or b"").split()
            kept = _uncovered(words, repeated, length)
            yield doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")

    found = repeated_windows(documents, length)
    return map_rows(_texts(documents).join(found, "doc_id", "left"), removed,
                    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def without_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """The rows with repeated passages cut from ``text``, and ``n_chars``, where there is one, counted again.

    Everything else stays as it is, line ends included.  A document of which no word is left is dropped.
    """
    found = repeated_windows(documents, length)

    def shortened(text: bytes, repeated: Sequence[int]) -> str:
        # Each word goes with the white space behind it.
        units = re.findall(rb"\S+\s*", text)
        return b"".join(_uncovered(text.split(), repeated, length, units)).decode("utf-8", "replace")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([None if hashes is None else shortened(text, hashes) for text, hashes in zip(texts, repeated)],
                         dtype=object)

    joined = documents.join(found, documents["doc_id"] == found["doc_id"], "left")
    was_cut = found["hashes"].isNotNull()
    text = F.when(was_cut, cut(documents["text"].cast("binary"), found["hashes"])).otherwise(documents["text"])
    row = F.struct(*(text.alias(name) if name == "text" else documents[name] for name in documents.columns))
    # In a struct, the columns of the documents clash with no other.
    result = joined.select(row.alias("row"), was_cut.alias("was_cut")).where("not was_cut or row.text != ''").select("row.*")
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return result
