"""Judging web addresses: explicit rules first, and a character language model for addresses that no rule covers.

Two variable-order Markov models, one of accepted and one of rejected addresses, give each character a probability after
the characters before it.  An address is accepted if the mean log ratio of the two is above a threshold calibrated on
addresses that the models have not seen.  Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Host and path to what happens to addresses below them; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER = 3
#: Letters, one sign for all digits, four separators, one sign for anything else, and the start.
ALPHABET = 26 + 1 + 4 + 2
_PRIOR_WEIGHT = 4.0
_HELD_OUT = 5


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host, and path without query; both empty for null and for text without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule whose host is the address's or a parent of it, and whose path its path starts with."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _characters(url: Column) -> Column:
    """The address in a small alphabet, with a start mark for every character of context."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(url), "^[^:]*://", ""), "[0-9]", "0")
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(plain, "[^a-z0./=-]", "_"))


def _grams(addresses: DataFrame) -> DataFrame:
    """Every character of every address with the ``ORDER`` characters before it."""
    text = addresses.withColumn("text", _characters(F.col("url"))).where(F.length("text") > ORDER)
    return text.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text") - ORDER))).withColumn(
        "gram", F.substring("text", F.col("at"), F.lit(ORDER + 1))).drop("text", "at")


def gram_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and the log ratio of its last character's probability after accepted and rejected contexts.

    ``grams`` has ``gram`` and ``accepted``: true, false, or null for addresses that only will be scored.  Each order's
    estimate is smoothed towards the next shorter context, so an unseen context falls back to what is known.
    """
    counted = grams.groupBy("gram").agg(F.count_if("accepted").cast("double").alias("good"),
                                        F.count_if(~F.col("accepted")).cast("double").alias("bad"))
    chances = {label: F.lit(1 / ALPHABET) for label in ("good", "bad")}
    for order in range(1, ORDER + 1):
        known = F.substring("gram", ORDER + 1 - order, order)
        context, both = Window.partitionBy(known), Window.partitionBy(F.substring("gram", ORDER + 1 - order, order + 1))
        for label, lower in chances.items():
            counted = counted.withColumn(f"{label}_{order}", (F.sum(label).over(both) + _PRIOR_WEIGHT * lower)
                                         / (F.sum(label).over(context) + _PRIOR_WEIGHT))
            chances[label] = F.col(f"{label}_{order}")
    return counted.select("gram", F.log(chances["good"] / chances["bad"]).alias("ratio"))


def address_scores(addresses: DataFrame) -> DataFrame:
    """``url``, ``accepted`` and ``score``, the mean log ratio, of distinct addresses; one without characters scores 0.

    A fifth of the labelled addresses, chosen by hash, does not take part in learning.
    """
    learning = F.when(F.pmod(F.xxhash64("url"), F.lit(_HELD_OUT)) != 0, F.col("accepted"))
    grams = _grams(addresses.select("url", "accepted"))
    ratios = gram_ratios(grams.withColumn("accepted", learning))
    # There are at most ALPHABET ** (ORDER + 1) grams, about 1.2 million, however many addresses there are.
    return (grams.join(F.broadcast(ratios), "gram").groupBy("url", "accepted")
            .agg(F.round(F.avg("ratio"), 9).alias("score")))


def calibrated_threshold(scores: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected addresses, midway between the nearest of them.

    It is 0 if either kind is missing.
    """
    unseen = scores.where((F.pmod(F.xxhash64("url"), F.lit(_HELD_OUT)) == 0) & F.col("accepted").isNotNull())
    # Scores are counted in steps of 0.01 between -10 and 10, so the table below has 2,001 rows at most.
    steps = (unseen.groupBy(F.round(100 * F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0))).alias("step"))
             .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rates = [F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(every),
             1 - F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(every)]
    totals = steps.agg(F.sum("good"), F.sum("bad")).first()
    if not all(totals):
        return 0.0
    lower = F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step") - 1)
    middle = ((F.col("step") + lower) / 200).alias("middle")
    return steps.select("step", middle, reduce(Column.__add__, rates).alias("rate")).orderBy(F.desc("rate"), "step").first()[1]


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) of every page.

    Addresses that a rule covers teach the model which kinds are accepted and rejected.  A null address, or one without
    a character to judge, scores 0 like one that tells nothing.
    """
    host, path = host_and_path()
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    actions = reduce(lambda column, rule: column.when(F.col("rule") == rule, rules[rule]), rules, F)
    ruled = ruled.withColumn("action", actions if rules else F.lit(None).cast("string"))
    addresses = ruled.where("url is not null").select("url", (F.col("action") == "allow").alias("accepted")).distinct()
    scores = address_scores(addresses).checkpoint()
    accepted = F.coalesce("score", F.lit(0.0)) >= calibrated_threshold(scores)
    return ruled.join(scores.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("action", F.when(accepted, "allow").otherwise("block")).alias("verdict"))
