"""Fingerprints of texts, against the true share of common shingles."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from frontdesk.llm.minhash import BINS, fingerprints, lenders, likeness, text_fingerprint
from tests.llm.odd import texts


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_pairs() -> list[tuple[str, str]]:
    dice, pairs = random.Random(3), []
    for size in (1, 3, 6, 12, 60, 400, 3000):
        for kept in (0, 0.5, 0.75, 0.95):
            words = [f"w{dice.randrange(10**6)}" for _ in range(size)]
            other = words[:int(size * kept)] + [f"w{dice.randrange(10**6)}" for _ in range(size - int(size * kept))]
            pairs.append((" ".join(words), " ".join(other)))
    return pairs


def test_likeness_is_near_the_true_share_at_every_size(spark):
    pairs = made_up_pairs()
    frame = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprints("a"), fingerprints("b")).alias("near"))
    errors = [near - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b, near in frame.collect()]
    assert max(map(abs, errors)) < 0.16 and abs(np.mean(errors)) < 0.02


def test_odd_texts(spark):
    frame = texts(spark).withColumn("print", fingerprints("text"))
    found = {(row.doc_id, row.text): row.print for row in frame.collect()}
    assert found[2, None] == found[3, ""] == found[4, " \t\n"] == ""
    assert all(len(value) == BINS for (_, text), value in found.items() if text and text.strip())
    assert len(set(found[5, "one"])) > 4
    cases = spark.createDataFrame([("", ""), ("", "0" * BINS), (None, "")], "a string, b string")
    assert [row[0] for row in cases.select(likeness("a", "b")).collect()] == [1.0, 0.0, None]


def test_case_and_spaces_do_not_matter():
    assert text_fingerprint(b"One  two\nthree four five SIX") == text_fingerprint(b"one two three four five six")


def test_empty_bins_borrow_from_filled_ones():
    for count in (1, 2, 40, BINS):
        filled = np.zeros(BINS, bool)
        filled[np.random.default_rng(count).permutation(BINS)[:count]] = True
        sources = lenders(filled)
        assert filled[sources].all() and (sources[filled] == filled.nonzero()[0]).all()
        assert len(set(sources.tolist())) == count


def test_fingerprints_of_an_empty_table(spark):
    assert texts(spark, []).select(fingerprints(F.col("text"))).count() == 0
