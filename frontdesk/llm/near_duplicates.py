"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked, and links form groups.

Close fingerprints are found by pigeonhole blocks.  The 64 bits are cut into more blocks than bits may differ, so two
close fingerprints agree in several whole blocks.  Every choice of that many blocks is one join key, and the pairs
that a key brings together are verified by their real distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.components import connected_components
from frontdesk.llm.simhash import fingerprint, shingle_hashes
from frontdesk.llm.tables import map_rows

BITS = 64
#: Expected fingerprints per join key; more blocks are used as the corpus grows, which keeps groups this small.
GROUP_TARGET = 16
#: Groups beyond this are linked through shared neighbours, in time linear in the group.
PAIRED_GROUP = 1000


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(radius: int, count: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree on all bits of one mask at least.

    With m blocks, at least m - radius of them agree.  m is the smallest number whose keys are long enough
    to spread ``count`` fingerprints thinly.
    """
    blocks = radius + 1
    while blocks < radius + 5 and count > GROUP_TARGET << (BITS * (blocks - radius) // blocks):
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def document_fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed bigint) of every row, from lower-cased runs of ``width`` words."""

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in texts:
            yield doc_id, fingerprint(shingle_hashes((text or b"").lower().split(), width))

    return map_rows(documents.select("doc_id", F.col("text").cast("binary")), rows, "doc_id bigint, fingerprint bigint")


def _neighbour_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints that crowd into one block key, without pairing them.

    Two fingerprints within the radius share a centre within half of it.  All that meet at a centre are linked to the
    least one there that is near enough to all others.
    """
    near, far = radius // 2, (radius + 1) // 2
    flips = [_signed(sum(1 << bit for bit in chosen)) for n in range(far + 1) for chosen in combinations(range(BITS), n)]
    spread = (fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"),
                      F.bit_count("flip").alias("distance")))
    hubs = (spread.groupBy("centre").agg(F.count("*").alias("members"),
                                         F.min(F.when(F.col("distance") <= near, F.col("fingerprint"))).alias("hub"))
            .where("members > 1 and hub is not null"))
    return spread.join(hubs, "centre").where("hub != fingerprint").select(F.col("hub").alias("a"),
                                                                          F.col("fingerprint").alias("b"))


def close_pairs(fingerprints: DataFrame, radius: int, paired_group: int = PAIRED_GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``radius`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``.  A pair that shares several keys is found once, at its
    first key.  Fingerprints in a group of over ``paired_group`` are linked through their neighbourhood instead.
    """
    masks = block_masks(radius, fingerprints.count())
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask))
                                                                    for mask in masks))).alias("key", "block"))
    crowded = keyed.groupBy("key", "block").count().where(F.col("count") > paired_group).select("key", "block")
    crowded = crowded.checkpoint()
    links = None
    if not crowded.isEmpty():
        links = _neighbour_links(keyed.join(crowded, ["key", "block"], "left_semi").select("fingerprint").distinct(),
                                 radius)
        keyed = keyed.join(crowded, ["key", "block"], "left_anti")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (left.join(right, ["key", "block"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= radius)
                    & (F.col("key") == _first_shared_key(differing, masks)))
             .select("a", "b"))
    return pairs if links is None else pairs.unionByName(links)


def _first_shared_key(differing: Column, masks: list[int]) -> Column:
    agreed = F.when(differing.bitwiseAND(F.lit(masks[0])) == 0, 0)
    for number, mask in enumerate(masks[1:], 1):
        agreed = agreed.when(differing.bitwiseAND(F.lit(mask)) == 0, number)
    return agreed


def near_duplicates(documents: DataFrame, width: int = 4, radius: int = 4,
                    paired_group: int = PAIRED_GROUP) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` as 16 hex digits, and ``component_id``.

    The component is the smallest ``doc_id`` that links can reach.  Texts without words, and null texts, have
    fingerprint zero and are linked like any other.  Repeated rows are kept; rows without an id get a component but
    never name one.  Equal fingerprints are merged before any join, so a large group of copies counts once.
    """
    marked = document_fingerprints(documents, width).checkpoint()
    texts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_pairs(texts.select("fingerprint"), radius, paired_group))
    labelled = texts.join(groups, texts.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The rows, with all their columns, of the smallest ``doc_id`` in each group of near duplicates.

    Repeated rows stay once.  Different texts that share an id stay together.  Rows without an id can't be named by a
    group, so only equal texts among them are merged.
    """
    groups = near_duplicates(documents, width, radius)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    # In a struct, the columns of the documents clash with no other.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text"))
    # The first part is dealt by id already, which serves the merging of repeated rows, too.
    parts = rows.join(kept, "doc_id", "left_semi"), rows.where("doc_id is null")
    named, nameless = (part.dropDuplicates(["doc_id", "text"]).select("row.*") for part in parts)
    return named.unionByName(nameless)
