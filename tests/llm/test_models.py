"""The trained models on documents that they did not learn from."""

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from frontdesk.llm import language_model
from frontdesk.llm.additive_model import AdditiveModel
from frontdesk.llm.language_model import score_texts, train
from frontdesk.llm.quality_classifier import keep_good_documents, score_quality
from frontdesk.llm.queries import id_remainder, quality_scores
from frontdesk.llm.tables import read_table
from tests.llm.odd import ODD_TEXTS, texts


def test_additive_model_learns_an_interaction():
    random = np.random.default_rng(1)
    features = random.uniform(-1, 1, (4000, 3))
    labels = ((features[:, 0] > 0) ^ (features[:, 1] > 0)).astype(float)
    model = AdditiveModel.fit(features[:3000], labels[:3000])
    assert np.mean((model.score(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_quality_scores_of_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    rows = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([row.score for row in rows if row.quality == kind] for kind in (1, 0))
    ranked = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert ranked > 0.9
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (5, None), (99, 1)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        scored = score_quality(texts(spark), known).collect()
        assert len(scored) == len(ODD_TEXTS)
        assert all(0 <= row.score <= 1 for row in scored)
        assert keep_good_documents(texts(spark), known).columns == texts(spark, []).columns
        assert score_quality(texts(spark, []), known).count() == 0


def _tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def test_word_counts_of_odd_rows(spark):
    found = score_texts(texts(spark), F.col("doc_id") == 7).collect()
    counts = Counter(token for doc_id, text in ODD_TEXTS if doc_id != 7 for token in _tokens(text))
    total = counts.total()
    expected = sorted((str(doc_id), len(_tokens(text)), sum(token in counts for token in _tokens(text)), total,
                       round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in _tokens(text)), 4))
                      for doc_id, text in ODD_TEXTS)
    assert sorted((str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 4))
                  for row in found) == expected
    assert all(row.score < 0 for row in found)
    assert score_texts(texts(spark, []), F.lit(True)).count() == 0
    assert score_texts(texts(spark), F.lit(True)).count() == len(ODD_TEXTS)


def test_model_predicts_held_out_texts_better_than_counts(spark, sf001):
    scored = score_texts(read_table(spark, sf001, "documents"), id_remainder(7) == 2).where("held_out")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert base < score < 0


def test_held_out_copies_of_a_passage_score_far_above_the_same_words_in_another_order(spark):
    words = [f"w{n}" for n in range(50)]
    orders = [words, words[::-1]]
    rows = [(n, " ".join(words)) for n in range(20)] + [(100 + n, " ".join(order)) for n, order in enumerate(orders)]
    scored = {row.doc_id: row.score for row in score_texts(texts(spark, rows), F.col("doc_id") >= 100).collect()}
    assert scored[100] > scored[101] / 5


def test_probabilities_after_a_word_add_up_to_one(spark):
    trained = ["a b a c", "a b b", "c a b", "a a"]
    model = train(texts(spark, list(enumerate(trained))).selectExpr("cast(text as binary) text"))
    after = {}
    for row in model.table().collect():
        after.setdefault(row.context, {})[row.word] = 10 ** row.chance
    parents = after.pop(0)
    assert math.isclose(sum(parents.values()) + model.unseen, 1)
    for chances in after.values():
        share = chances.pop(0)
        seen = sum(chances.values())
        assert math.isclose(seen + share * (1 - sum(parents[word] for word in chances)), 1)


def test_words_spread_over_many_bins_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_COMMON_WORDS", 4)
    rows = [(n, f"the w{n % 7} of the w{n % 3} and v{n}") for n in range(60)]

    def scored():
        return sorted(tuple(row)[:5] + (round(row.base_score, 6),) for row in
                      score_texts(texts(spark, rows), F.col("doc_id") % 5 == 0).collect())

    in_one_bin = scored()
    monkeypatch.setattr(language_model, "BIN_BYTES", 300)
    assert scored() == in_one_bin
    model = train(texts(spark, rows).selectExpr("cast(text as binary) text"))
    assert model.n_bins > 3
    found = {(row.context, row.word): 10 ** row.chance for row in model.table().collect()}
    parents = {word: chance for (context, word), chance in found.items() if context == 0}
    assert math.isclose(sum(parents.values()) + model.unseen, 1)
    for context in {context for context, _ in found} - {0}:
        after = {word: chance for (before, word), chance in found.items() if before == context and word}
        left = found[context, 0] * (1 - sum(parents[word] for word in after))
        assert math.isclose(sum(after.values()) + left, 1)


def test_language_model_leaves_no_tables_behind(spark):
    def stored():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}

    before = stored()
    assert score_texts(texts(spark), F.col("doc_id") == 7).count() == len(ODD_TEXTS)
    assert stored() == before
