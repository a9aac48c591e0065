"""Address rules, text statistics and their safe cutoffs, and licence notices."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frontdesk.llm.license_scan import OTHER_NOTICES, common_notices, find_licenses
from frontdesk.llm.quality_rules import PARTS, binomial_tail, judge_documents, safe_cutoffs, text_statistics
from frontdesk.llm.url_filter import judge_pages
from tests.llm.odd import ODD_TEXTS, texts

URLS = {  # made up: address -> host, path, rule
    "http://Example.NET/en/a?q=1": ("example.net", "/en/a", "example.net/en/"),
    "https://www.example.net/de/": ("www.example.net", "/de/", "net/"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None),
    "http://a.example.com/de/x#y": ("a.example.com", "/de/x", "example.com/de/"),
    "http://b.org/fr/": ("b.org", "/fr/", "org/fr/"),
    "http://b.org?u=http://x.net/": ("b.org", "", None),
    "http://x.net": ("x.net", "", None),
    "no address": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://": ("", "", None),
    "//x.net/": ("", "", None),
    "http://ÄB.org/fr/\n": ("Äb.org", "/fr/\n", "org/fr/"),
}


def test_hosts_paths_and_rules(spark):
    rows = list(enumerate(URLS)) + [(0, next(iter(URLS)))]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, host string")
    found = judge_pages(pages).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.host, row.path, row.rule) == URLS[rows[row.page_id][1]]
        assert row.verdict in ("allow", "block")
        if row.rule:
            assert row.verdict == ("block" if row.rule in ("net/", "example.com/de/") else "allow")
    assert judge_pages(pages.limit(0)).count() == 0


def test_model_tells_addresses_apart(spark):
    kinds = [("net/", "casino-bonus"), ("org/fr/", "lecture-notes")]
    rows = [(f"http://site{n}.{rule}{word}/{n}",) for n in range(200) for rule, word in kinds]
    rows += [(f"http://other{n}.com/{word}/{n}",) for n in range(20) for _, word in kinds]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    judged = judge_pages(pages).where("rule is null").collect()
    assert len(judged) == 40
    assert all((row.verdict == "allow") == ("lecture" in row.path) for row in judged)


def _statistics(text):
    text = text or ""
    words = text.encode().split()
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {at for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for at in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(word.decode()) for word in words), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics(spark):
    rows = [*ODD_TEXTS, (20, "a b c d e f a b c d e x a b c d e"), (21, "x x x x x x x"), (22, "# <b> $5\n# <b> $5\n \n"),
            (23, "a\x0bb\x0cc\rd e")]
    counted = text_statistics(texts(spark, rows), ["doc_id"]).collect()
    found = sorted((str(row.doc_id), row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
                   for row in counted)
    assert found == sorted((str(doc_id), *_statistics(text)) for doc_id, text in rows)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 50), (40, 1000), (7, 7)]
    found = spark.createDataFrame(cases, "hits bigint, total bigint").select(
        "hits", "total", binomial_tail(F.col("hits"), F.col("total"), 0.05).alias("tail")).collect()
    for hits, total, tail in found:
        exact = sum(math.comb(total, k) * 0.05 ** k * 0.95 ** (total - k) for k in range(hits + 1))
        assert tail == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_evidence_and_spare_good_documents(spark):
    # 5,000 good documents of which 1 in 1,000 is full of symbols, and a language with too few to prove anything
    labelled = spark.range(5000).select(F.lit("en").alias("stratum"), F.when(F.col("id") % 1000 == 0, 500).otherwise(3)
                                        .alias("n_symbols")).unionAll(spark.range(20).select(F.lit("fr"), F.lit(0)))
    labelled = labelled.select("*", F.lit(1000).alias("word_chars"), F.lit(200).alias("n_words"), F.lit(9).alias("n_lines"),
                               F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    cutoffs = {row.stratum: row for row in safe_cutoffs(labelled).collect()}
    assert cutoffs["en"].symbol_rate == 0.01
    assert list(cutoffs["fr"])[1:] == [None] * 4


def test_rules_without_labels_and_on_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (7, None)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        judged = judge_documents(texts(spark), known).collect()
        assert len(judged) == len(ODD_TEXTS)
        assert all(row.kept != row.base_failed for row in judged)
    assert judge_documents(texts(spark, []), labels).count() == 0


def test_licences(spark):
    apache, grant = OTHER_NOTICES[0][1], OTHER_NOTICES[2][1]
    rows = [(30, f"Title\n{apache}\nText"), (31, grant.upper().replace("SOFTWARE", "Program", 1)), (31, grant),
            (32, "The licence of this software is not known to us."), (33, f"{grant[:80]}\n{grant[80:]}")]
    found = {(row.doc_id, row.license_id) for row in find_licenses(texts(spark, ODD_TEXTS + rows)).collect()}
    assert found == {(30, "Apache-2.0"), (31, "MIT"), (33, "MIT")}
    assert find_licenses(texts(spark, [])).count() == 0


def test_licence_notices_inside_longer_lines(spark):
    apache, short = OTHER_NOTICES[0][1], "Licensed under CC BY 4.0."
    filler = "nothing but ordinary words here "
    rows = [(1, f"{filler}{apache} {filler}"), (2, f"{filler * 30}{short} {filler}{short}"),
            (3, f"{filler}Licensed under the\nApache License, Version 2.0. {filler}"), (4, filler * 30)]
    found = {(row.doc_id, row.license_id, row.dice, row.n_passages) for row in find_licenses(texts(spark, rows)).collect()}
    assert found == {(1, "Apache-2.0", 1, 1), (2, "CC-BY-4.0", 1, 2), (3, "Apache-2.0", 1, 1)}


def test_every_notice_is_its_own_licence_and_relatives_are_told_apart(spark):
    notices = common_notices()
    cases = [("... under the GNU General Public License, version 2.", {"GPL-2.0"}),
             ("GNU Lesser General Public License, version 2 or later", {"LGPL-2.0-or-later"}),
             ("This project is licensed under the ISC License.", {"ISC"}),
             ("This project is licensed under the BSD License.", set()),
             ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.", {"CC-BY-4.0", "CC-BY-SA-4.0"})]
    rows = [(n, notice) for n, (_, notice, *_) in enumerate(notices)] + [(1000 + n, text) for n, (text, _) in enumerate(cases)]
    found: dict[int, dict[str, float]] = {}
    for row in find_licenses(texts(spark, rows)).collect():
        found.setdefault(row.doc_id, {})[row.license_id] = row.dice
    assert all(found[n] == {licence: 1.0} for n, (licence, *_) in enumerate(notices))
    assert [set(found.get(1000 + n, {})) for n in range(len(cases))] == [expected for _, expected in cases]


def _most_similar_run(text: str, notice: str) -> float:
    """Compare every run of words with the notice; a pair of the notice that repeats in a run counts once."""
    pairs, known = ([*zip(words, words[1:])] for words in (text.split(), notice.split()))
    wanted, best = set(known), 0.0
    for start in range(len(pairs)):
        for end in range(start + 1, len(pairs) + 1):
            hits = [pair for pair in pairs[start:end] if pair in wanted]
            shared = len(set(hits))
            best = max(best, 2 * shared / (end - start - len(hits) + shared + len(wanted)))
    return best


def test_similarity_equals_that_of_trying_every_run(spark):
    dice = random.Random(8)
    notice = "a b c d a b e f g h"
    rows = [(n, " ".join(dice.choice((word, word, word, word, "x", "a b")) for word in f"y {notice} z {notice[:9]}".split()))
            for n in range(60)]
    found = {row.doc_id: row.dice for row in find_licenses(texts(spark, rows), [("L", notice)]).collect()}
    expected = {n: best for n, text in rows if (best := _most_similar_run(text, notice)) >= 0.8}
    assert len(expected) > 9 and found == pytest.approx(expected)


def test_a_few_hundred_good_documents_prove_a_symbol_cutoff(spark):
    languages = F.explode(F.array(*map(F.lit, ["de", "en", "fr", "es"])))
    labelled = spark.range(520).select(languages.alias("stratum")).select(
        "stratum", F.lit(0).alias("n_symbols"), F.lit(1000).alias("word_chars"), F.lit(200).alias("n_words"),
        F.lit(9).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    found = safe_cutoffs(labelled).collect()
    assert [(row.symbol_rate, row.word_length) for row in found] == [(0.01, None)] * 4
    assert math.isclose(sum(PARTS.values()), 1)
