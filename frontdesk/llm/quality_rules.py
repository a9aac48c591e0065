"""Quality rules whose thresholds come with a guarantee: few good documents are rejected in any language.

Each rule rejects texts whose statistic is above a cutoff.  Labelled documents show how many good ones a cutoff would
reject.  A cutoff is used only where an exact binomial test rules out, for that language, that more than the allowed
share of good documents lies above it.  The cutoffs of a measure are tested from loose to strict up to the first failure,
so together they err no more often than one test.  The error probability is divided by the number of such sequences, so all
guarantees hold together.  Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
#: Largest share of good documents that all rules together may reject in a stratum, and the chance of missing that.
REJECTED_SHARE = 0.02
ERROR_PROBABILITY = 0.05
#: How the measures divide that share.  The one that tells most gets most: with four languages, some 500 good documents of
#: one can prove its cutoffs, and some 2,100 all others.
PARTS = {"symbol_rate": 0.58, "duplicate_line_rate": 0.14, "repeated_word_rate": 0.14, "word_length": 0.14}
MEASURES = {
    "symbol_rate": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_rate": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_rate": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}

#: Tried for each measure, from strict to loose.  They are fixed beforehand.
CUTOFFS = {
    "symbol_rate": [0.01, 0.02, 0.05, 0.1, 0.2],
    "duplicate_line_rate": [0.05, 0.1, 0.2, 0.3, 0.5],
    "repeated_word_rate": [0.02, 0.05, 0.1, 0.15],
    "word_length": [8.0, 10.0, 12.0, 15.0, 20.0],
}


def _split_words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t\n\x0b\f\r]+"))


def text_statistics(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and the counts that the rules use, for every row; a null text counts as an empty one.

    ``n_repeat_words`` counts the words inside windows of five words that occur more than once in the text.  Windows are
    compared by hash.  Only texts with a repeated window are sorted to find where the repeats lie.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(*columns, text.alias("text"), _split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    counted = split.select(
        *columns, F.size("words").cast("long").alias("n_words"), lines.alias("lines"), hashes.alias("hashes"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    windows = F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get("hashes", i + step) for step in range(WINDOW_WORDS)))))
    windowed = counted.select("*", F.size("lines").cast("long").alias("n_lines"),
                              F.size(F.array_distinct("lines")).alias("distinct_lines"),
                              F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows")).drop("lines", "hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform(
        "windows", lambda value, at: F.struct(value.alias("hash"), at.alias("at")))))
    return windowed.select("*", placed.alias("placed")).select(
        *columns, "n_words", "word_chars", "n_symbols",
        (F.col("n_lines") - F.col("distinct_lines")).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words("placed"), F.lit(0)).cast("long").alias("n_repeat_words"), "n_lines")


def _covered_words(placed: str) -> Column:
    """Words covered by repeated windows, from an array of (hash, at) in that order."""
    def neighbour(at: Column) -> Column:
        return F.get(placed, at)["hash"]

    # In hash order a repeated window has an equal neighbour.  The starts, sorted again, give the union of their spans.
    starts = F.filter(F.transform(placed, lambda item, i: F.when(
        F.coalesce(neighbour(i - 1) == item["hash"], F.lit(False))
        | F.coalesce(neighbour(i + 1) == item["hash"], F.lit(False)), item["at"])), lambda at: at.isNotNull())
    return F.aggregate(F.sort_array(starts), F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW_WORDS).alias("last")),
                       lambda seen, at: F.struct((seen["covered"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"]))
                                                 .alias("covered"), at.alias("last")),
                       lambda seen: seen["covered"])


def binomial_tail(rejected: Column, total: Column, share: float) -> Column:
    """The probability of at most ``rejected`` hits in ``total`` draws that each hit with probability ``share``."""
    log_odds = math.log(share / (1 - share))
    none = total * math.log(1 - share)

    def add(sums: Column, hits: Column) -> Column:
        term = sums["term"] + F.log((total - hits + 1) / hits) + log_odds
        higher, lower = F.greatest(term, sums["sum"]), F.least(term, sums["sum"])
        return F.struct(term.alias("term"), (higher + F.log1p(F.exp(lower - higher))).alias("sum"))

    return F.exp(F.aggregate(F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected))
                             .otherwise(F.array().cast("array<bigint>")),
                             F.struct(none.alias("term"), none.alias("sum")), add, lambda sums: sums["sum"]))


def safe_cutoffs(labelled: DataFrame, rejected_share: float = REJECTED_SHARE,
                 error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """The strictest cutoff per ``stratum`` that is proven safe, one column per measure; null where none is.

    ``labelled`` holds the statistics and ``stratum`` of good documents.  Each measure may reject its part of
    ``rejected_share``, and the cutoffs of one measure in one stratum count as one test: a stricter cutoff rejects all that a
    looser one does, so it can pass only after all looser ones have.
    """
    strata = labelled.agg(F.count_distinct("stratum")).first()[0]
    tests = max(strata, 1) * len(MEASURES)
    counts = labelled.groupBy("stratum").agg(F.count("*").alias("total"), *(
        F.array(*(F.count_if(F.expr(MEASURES[name]) > cutoff) for cutoff in cutoffs)).alias(name)
        for name, cutoffs in CUTOFFS.items()))

    def strictest(name: str) -> Column:
        share = rejected_share * PARTS[name]
        tried = F.transform(name, lambda rejected, i: F.when(
            (rejected <= F.col("total") * share)
            & (binomial_tail(rejected, F.col("total"), share) <= error_probability / tests),
            F.get(F.array(*map(F.lit, CUTOFFS[name])), i)))
        return F.array_min(tried).alias(name)

    return counts.select("stratum", *map(strictest, CUTOFFS))


def judge_documents(documents: DataFrame, labels: DataFrame, shortest: int = 10, most_repeated: int = 20) -> DataFrame:
    """The statistics of every document, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``shortest`` words or with over ``most_repeated`` percent of words in repeated windows.
    Other texts are kept unless a measure is above the cutoff proven safe for their language; documents without a
    language form a stratum of their own.  ``labels`` has ``doc_id`` and ``quality``, 1 for good documents.
    """
    counted = text_statistics(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text"),
                              ["doc_id", "stratum"]).checkpoint()
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = safe_cutoffs(counted.join(good, "doc_id"))
    limits = cutoffs.select("stratum", F.struct(*CUTOFFS).alias("limits"))
    above = [F.coalesce(F.expr(MEASURES[name]) > F.col("limits")[name], F.lit(False)) for name in CUTOFFS]
    failed = (F.col("n_words") < shortest) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (counted.join(limits, "stratum", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~reduce(Column.__or__, above)).alias("kept")))
