"""Near duplicates, connected components and repeated passages against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from frontdesk.llm.components import connected_components
from frontdesk.llm.near_duplicates import block_masks, close_pairs, keep_one_of_each_group, near_duplicates
from frontdesk.llm.substring_dedup import COVERS, remove_repeated_passages, without_repeated_passages
from tests.llm.odd import ODD_TEXTS, PASSAGE, texts


def _groups(links):
    """Smallest reachable member of every linked node, by repeated merging."""
    least = {node: node for link in links for node in link}
    while True:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
        if not changed:
            return least


def test_components_of_chains_stars_and_loops(spark):
    random.seed(3)
    links = ([(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
             + [(random.randrange(300, 400), random.randrange(300, 400)) for _ in range(60)])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    linked = [link for link in links if link[0] != link[1]]
    expected = {node: least for node, least in _groups(linked).items() if node != least}
    assert {row.node: row.component for row in found.collect()} == expected


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("paired_group", [1000, 2])
def test_close_fingerprints_are_linked_also_in_crowded_groups(spark, paired_group):
    random.seed(5)
    prints = set()
    for _ in range(25):
        base = random.getrandbits(64)
        prints |= {base ^ sum(1 << bit for bit in random.sample(range(64), random.randrange(6))) for _ in range(8)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    pairs = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4, paired_group)
    found = [tuple(row) for row in pairs.collect()]
    assert _groups(found) == _groups(expected)
    if paired_group == 1000:
        assert sorted(found) == sorted((min(pair), max(pair)) for pair in expected)


@pytest.mark.parametrize("count", [10, 10 ** 6, 10 ** 9])
def test_close_fingerprints_always_share_a_block(count):
    masks = block_masks(4, count)
    random.seed(count)
    for _ in range(500):
        differing = sum(1 << bit for bit in random.sample(range(64), 4))
        assert any(differing & mask == 0 for mask in masks)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates(texts(spark)).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert (sorted((str(row.doc_id), row.fingerprint) for row in rows)
            == sorted((str(doc_id), f"{_fingerprint(text):016x}") for doc_id, text in ODD_TEXTS))
    assert {row.component_id for row in rows if row.doc_id in (2, 3, 4)} == {2}
    assert near_duplicates(texts(spark, [])).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(spark):
    copies = [(9, PASSAGE), (4, PASSAGE.upper()), (4, PASSAGE.upper()), (6, "something else entirely, in other words")]
    kept = keep_one_of_each_group(texts(spark, copies))
    assert sorted(row.doc_id for row in kept.collect()) == [4, 6]
    assert kept.columns == texts(spark, []).columns


def test_no_unique_text_is_lost_for_want_of_an_id_of_its_own(spark):
    rows = [(None, "no id"), (None, "no id"), (None, "none here either"), (3, "one text of an id"), (3, "and quite another one")]
    assert sorted(row.text for row in keep_one_of_each_group(texts(spark, rows)).collect()) == sorted({text for _, text in rows})


def _without_repeats(rows, length):
    first = {}
    words = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - length + 1):
            first.setdefault(tuple(words[doc_id][i:i + length]), doc_id)
    result = {}
    for doc_id, given in words.items():
        covered = {at for i in range(len(given) - length + 1) if first[tuple(given[i:i + length])] < doc_id
                   for at in range(i, i + length)}
        result[doc_id] = len(given), len(covered), b" ".join(w for i, w in enumerate(given) if i not in covered).decode()
    return result


@pytest.mark.parametrize("length", [3, 12, 50])
def test_repeated_passages_are_removed_as_brute_force_does(spark, length):
    random.seed(length)
    source = [random.choice("abcdefgh") * random.randrange(1, 4) for _ in range(400)]
    rows = [(0, "a " * 300), (1, "a " * 80 + "b " + "a " * 49), (2, None), (3, "")]
    for doc_id in range(4, 60):
        parts = []
        for _ in range(3):
            start = random.randrange(330)
            parts += source[start:start + random.randrange(length - 2, length + 20)] + [f"only{doc_id}"]
        rows.append((doc_id, random.choice([" ", "\n", " \t"]).join(parts)))
    found = remove_repeated_passages(texts(spark, rows), length)
    assert {row.doc_id: tuple(row)[1:] for row in found.collect()} == _without_repeats(rows, length)


def test_covers_bring_any_two_positions_into_step():
    for period, cover in COVERS.items():
        for distance in range(period):
            assert any((at + distance) % period in cover for at in cover)


def test_repeated_passages_of_odd_rows(spark):
    rows = remove_repeated_passages(texts(spark)).collect()
    assert len(rows) == len(ODD_TEXTS)
    removed = sorted((row.doc_id, row.n_words, row.n_removed) for row in rows if row.doc_id in (1, 7))
    assert removed == [(1, 60, 0), (1, 60, 0), (7, 6, 0), (7, 62, 60)]
    assert [row.n_removed for row in rows if row.doc_id is None] == [0, 0]
    assert remove_repeated_passages(texts(spark, [])).count() == 0


def test_cut_documents_keep_their_columns_and_untouched_ones_their_line_ends(spark):
    rows = [(1, "first\n" + PASSAGE), (2, PASSAGE), (3, PASSAGE + " tail"), (4, "other\ntext"), (5, None),
            (6, f"a\nb  c\n{PASSAGE}\nd\te\n")]
    kept = without_repeated_passages(texts(spark, rows))
    assert kept.columns == texts(spark, []).columns
    assert {row.doc_id: (row.text, row.n_chars) for row in kept.collect()} == {
        1: (rows[0][1], len(rows[0][1])), 3: ("tail", 4), 4: ("other\ntext", 10), 5: (None, None), 6: ("a\nb  c\nd\te\n", 11)}
