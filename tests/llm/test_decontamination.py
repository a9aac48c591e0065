"""Benchmark items in documents, against a comparison of every window with every item."""

import random
import tracemalloc
from collections import Counter

from frontdesk.llm import decontamination
from frontdesk.llm.decontamination import BenchmarkIndex, drop_contaminated, find_benchmark_items, find_items
from tests.llm.odd import texts


def _bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _best(text, item):
    """The highest similarity of an item-sized window of the text."""
    words, wanted = (text or "").lower().split(), (item or "").lower().split()
    bag, best = _bag(wanted), 0.0
    for i in range(max(1, len(words) - len(wanted) + 1)):
        window = _bag(words[i:i + len(wanted)])
        shared = (window & bag).total()
        best = max(best, shared / max(window.total() + bag.total() - shared, 1))
    return best


def _built():
    random.seed(11)
    names = [f"w{n}" for n in range(500)]
    items = [(n, " ".join(random.choices(names, k=random.randrange(8, 70)))) for n in range(40)]
    rows = []
    for doc_id in range(120):
        words = items[doc_id % 40][1].split()
        for _ in range(doc_id // 40):  # unchanged, then one and two words replaced
            words[random.randrange(len(words))] = "changed"
        rows.append((doc_id, " ".join(random.choices(names, k=30) + words + random.choices(names, k=doc_id % 7))))
    return rows, items


def _expected(rows, items):
    return {(doc_id, item_id) for doc_id, text in rows for item_id, item in items if _best(text, item) >= 0.8}


def test_items_are_found_as_brute_force_does(spark):
    rows, items = _built()
    found = find_benchmark_items(texts(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == _expected(rows, items)


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 12)
    rows, items = _built()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_items(texts(spark, rows), benchmark)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == _expected(rows, items)
    clean = {doc_id for doc_id, _ in rows} - {doc_id for doc_id, _ in _expected(rows, items)}
    assert {row.doc_id for row in drop_contaminated(texts(spark, rows), benchmark).collect()} == clean


def test_long_texts_are_searched_in_slices(monkeypatch):
    rows, items = _built()
    index = BenchmarkIndex.build(items)
    text = " ".join(text for _, text in rows).encode()
    whole = find_items(index, text)
    assert {match[0] for match in whole} == {item_id for item_id, _ in items}
    monkeypatch.setattr(decontamination, "STARTS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 70)
    assert find_items(index, text) == whole


def test_a_text_made_of_items_takes_bounded_memory():
    _, items = _built()
    index = BenchmarkIndex.build(items)
    text = " ".join(item for _, item in items * 60).encode()
    tracemalloc.start()
    try:
        assert len(find_items(index, text)) == len(items)
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_odd_rows_and_items(spark):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "one"), (3, "one"), (3, "one")], "item_id bigint, text string")
    assert [(row.doc_id, row.item_id) for row in find_benchmark_items(texts(spark), items).collect()] == [(5, 3)]
    assert drop_contaminated(texts(spark), items).count() == texts(spark).count() - 1
    assert drop_contaminated(texts(spark), items.limit(0)).count() == texts(spark).count()
    assert find_benchmark_items(texts(spark), items.limit(0)).count() == 0
    assert find_benchmark_items(texts(spark, []), items).count() == 0
