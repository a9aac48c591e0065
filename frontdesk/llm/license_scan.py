"""Finding licence notices in documents by comparing runs of words with licence templates.

A run of words and a template are compared by the Dice coefficient of their word pairs, where a repeated pair counts once.
Line ends and punctuation do not count, so a notice is found wherever it stands.  The best run starts and ends with a pair of
the template, and the coefficient bounds its length, so runs are only laid where enough pairs of a template are close
together.  Everything runs in built-in DataFrame functions.

Notices of related licences differ in a word or two.  A run must have the pairs that tell a licence from its relatives, and
where runs of several licences overlap, only the most similar one counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DICE = 0.8
#: Licences by SPDX identifier that are commonly granted in a sentence with their name.
NAMED = {"MIT": "MIT", "ISC": "ISC", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "Zlib": "zlib",
         "BSL-1.0": "Boost Software", "WTFPL": "WTFPL"}
#: The families and versions of GNU licences, and the parts of Creative Commons licences.
GNU = {"GPL": ("General", ("2.0", "3.0")), "LGPL": ("Lesser General", ("2.0", "2.1", "3.0")),
       "AGPL": ("Affero General", ("3.0",))}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices with a text of their own.
OTHER_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "the apache"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at", "the apache"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def common_notices() -> list[tuple[str, ...]]:
    """Licence, notice, and the word pairs that tell it from the notices of related licences."""
    notices = list(OTHER_NOTICES)
    for licence, name in NAMED.items():
        telling = " ".join(("the " + name.lower().replace("-", " ")).split()[:2]), name.lower().split("-")[-1].split()[-1] + " license"
        notices += [(licence, f"{start} under the {name} License.", *telling)
                    for start in ("Released", "This project is licensed")]
    for family, (name, versions) in GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            telling = f"gnu {name.split()[0].lower()}", f"version {number[0]}"
            licence, grant = f"{family}-{version}", f"Licensed under the GNU {name} Public License, version {number}"
            notices += [(licence, f"{grant}.", *telling), (f"{licence}-or-later", f"{grant} or later.", *telling, "or later"),
                        (f"{licence}-or-later", "This program is free software: you can redistribute it and/or modify it "
                         f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, "
                         f"either version {number} of the License, or (at your option) any later version.", *telling)]
    for code, name in CREATIVE_COMMONS.items():
        last, short = name.split("-")[-1].lower(), code.split("-")[-1].lower()
        notices += [(f"CC-{code}-4.0", f"Licensed under a Creative Commons {name} 4.0 International License.",
                     "commons attribution", f"{last} 4"),
                    (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", "cc by", f"{short} 4")]
    return notices


def _notice_pairs(notice: str) -> list[str]:
    """The word pairs of a notice, in order."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    return [" ".join(pair) for pair in zip(words, words[1:])]


def _hits(words: str, pairs: set[str]) -> Column:
    """Where a text has pairs that occur in some notice: structs of ``at`` and ``pair``."""
    def pair(at: Column) -> Column:
        return F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))

    firsts = {pair.split(" ")[0] for pair in pairs}
    # Most words start no pair of a notice, which is cheaper to tell than to build the pair.
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 2),
                      lambda at: F.get(words, at).isin(sorted(firsts)) & pair(at).isin(sorted(pairs)))
    return F.transform(places, lambda at: F.struct(at.alias("at"), pair(at).alias("pair")))


def _runs(threshold: float) -> Column:
    """For each hit that starts a run similar to the notice: ``dice``, ``start`` and ``end`` of the most similar such run."""
    def from_hit(first: Column) -> Column:
        start = F.get("hits", first)["at"]

        def length(last: Column) -> Column:
            return F.get("hits", last)["at"] - start + 1

        def similar(last: Column) -> Column:
            met = F.slice("hits", first + 1, last - first + 1)["pair"]
            shared = F.size(F.array_intersect(met, F.col("notice")))
            return F.struct((2 * shared / (length(last) - F.size(met) + shared + F.col("notice_size"))).alias("dice"),
                            (-F.get("hits", last)["at"]).alias("minus_end"),
                            (F.size(F.array_intersect(met, F.col("telling"))) == F.size("telling")).alias("told"))

        def possible(last: Column) -> Column:
            # No more different pairs can be shared than there are hits, or pairs in the notice.
            hits = last - first + 1
            return (F.least(hits, F.col("notice_size")) * (2 - threshold)
                    >= threshold * (length(last) - hits + F.col("notice_size")) - 1e-9)

        lasts = F.filter(F.sequence(first + F.col("least") - 1, F.least(first + F.col("most"), F.size("hits")) - 1), possible)
        best = F.array_max(F.filter(F.transform(lasts, similar), lambda run: run["told"] & (run["dice"] >= threshold)))
        return F.struct(best["dice"].alias("dice"), start.alias("start"), (-best["minus_end"]).alias("end"))

    return F.filter(F.transform(F.sequence(F.lit(0), F.size("hits") - F.col("least")), from_hit),
                    lambda run: run["end"].isNotNull())


def _separate(runs: Column) -> Column:
    """How many runs there are that do not overlap."""
    none = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("count"))
    return F.aggregate(F.array_sort(runs), none, lambda so_far, run: F.when(
        run["start"] > so_far["end"], F.struct(run["end"].alias("end"), (so_far["count"] + 1).alias("count"))).otherwise(so_far),
        lambda so_far: so_far["count"])


def _most_similar(runs: DataFrame) -> DataFrame:
    """Leave out runs that overlap a more similar run of another licence: one must be the best at each of its places."""
    place = F.explode(F.sequence("start", "end")).alias("place")
    here = Window.partitionBy("row", "place")
    rank = F.struct("dice", "notice_size", "license_id")
    return (runs.select("*", place).withColumn("best", F.max(rank).over(here)["license_id"] == F.col("license_id"))
            .groupBy("doc_id", "row", "license_id", "start", "end", "dice").agg(F.min("best").alias("best")).where("best"))


def find_licenses(documents: DataFrame, templates: list[tuple[str, ...]] | None = None,
                  threshold: float = DICE) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license_id``, ``dice`` of the best passage, ``n_passages``.

    ``templates`` are tuples of a licence, a notice and any word pairs of the notice that a passage must have; they are
    part of the query, so they are small enough to broadcast.  Passages or notices of fewer than two words match nothing,
    and neither do null and empty texts.  ``n_passages`` counts the separate places where the licence is named.
    """
    notices = [(name, len(pairs), sorted(set(pairs)), telling) for name, notice, *telling in templates or common_notices()
               if (pairs := _notice_pairs(notice))]
    known = documents.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("license_id"), F.lit(length).alias("length"), F.array(*map(F.lit, pairs)).alias("notice"),
                 F.array(*map(F.lit, telling)).cast("array<string>").alias("telling"))
        for name, length, pairs, telling in notices))))
    # Similar runs share at least the least number of pairs, and have at most the most.
    spread = threshold / (2 - threshold)
    size = F.size("notice")
    known = known.select("license_id", "notice", "telling", size.alias("notice_size"),
                         F.ceil(size * spread - 1e-9).cast("int").alias("least"),
                         F.floor(F.col("length") / spread + 1e-9).cast("int").alias("most"))
    words = F.split(F.btrim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    # The row number also keeps Spark from splitting the text anew for every word, as it would to filter early.
    texts = documents.select("doc_id", words.alias("words")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.when(F.size("words") > 1, _hits("words", {pair for _, _, pairs, _ in notices for pair in pairs})).alias("all_hits"))
    met = (texts.where(F.size("all_hits") > 0).crossJoin(F.broadcast(known)).where(F.size("all_hits") >= F.col("least"))
           .withColumn("hits", F.filter("all_hits", lambda hit: F.array_contains("notice", hit["pair"])))
           .where(F.size("hits") >= F.col("least"))
           .select("doc_id", "row", "license_id", "notice_size", F.inline(_runs(threshold))))
    return (_most_similar(met).groupBy("doc_id", "row", "license_id")
            .agg(F.max("dice").alias("dice"), _separate(F.collect_list(F.struct("end", "start"))).alias("n_passages"))
            .groupBy("doc_id", "license_id").agg(F.max("dice").alias("dice"), F.sum("n_passages").alias("n_passages")))
