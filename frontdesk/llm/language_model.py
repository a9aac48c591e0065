"""A hierarchical Pitman-Yor language model, trained and applied to a whole corpus.

Each word has a restaurant for the words that follow it, and all restaurants share a parent that knows no context.  A
pair's customers sit at tables, and every table is a customer of the parent, so a word that was rarely or never seen after
another borrows from how many words it follows.  Gibbs sampling seats the customers of a pair again and again, given
everybody else's tables, and the tables are averaged over the last samples.

Words are known by 64-bit hashes.  The texts are read once: their word pairs are dealt to bins by word, packed, and stay
where that shuffle put them.  Every pass reads the bins again, so that only sums per context travel between passes.  A pair
that occurs once always has one table, so only repeated pairs are sampled.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontdesk.llm.tables import ROWS_AT_ONCE

#: Ends a text, and stands before its first word.  No word contains white space.
END = b"\n"
STRENGTH = 1.0
#: Bytes of text whose tokens share a bin.
BIN_BYTES = 16 << 20
_TOKENS_AT_ONCE = 1_000_000
_BURN_IN_PASSES = 2
_SAMPLES = 3
_PASSES = _BURN_IN_PASSES + 1
#: Words so common that their pairs are dealt to all bins are looked for in the beginnings of so many texts.
_TEXTS_LOOKED_AT, _CHARS_LOOKED_AT, _COMMON_WORDS = 500, 2000, 100
#: Numbers that all bins add up, beside those of contexts and common words.
_SUMS = 4
#: Stands for "any word" in the model's table, whose rows are pairs, words without context, and contexts.
_ANY = 0


def text_tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def _hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token in some texts, and how many tokens each text has."""
    tokens = list(map(text_tokens, texts))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(tokens)), np.uint64, sizes.sum()), sizes


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as they need."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _pack(*parts) -> tuple[int, bytes]:
    data = pickle.dumps(parts, 5)
    return len(data), pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: tuple[int, bytes]) -> tuple:
    return pickle.loads(pa.decompress(packed[1], packed[0], "zstd", asbytes=True))


def _deal(texts: DataFrame, n_bins: int, common: np.ndarray) -> RDD:
    """The word pairs of all texts by bin, each with the rows of the texts that have it, and what is known of those rows."""
    def packed(number: int, words: np.ndarray, sizes: np.ndarray, doc_ids: list, held_out: np.ndarray) -> Iterator[tuple]:
        yield number % n_bins, *_pack("texts", number, doc_ids, held_out, sizes)
        names, word = np.unique(words, return_inverse=True)
        # The end of one text is what stands before the next.
        context = np.roll(word, 1)
        to = (names % np.uint64(n_bins)).astype(np.int64)[word]
        spread = np.isin(names, common)[word]
        to[spread] = ((names[context[spread]] >> np.uint64(20)) % np.uint64(n_bins)).astype(np.int64)
        pair = (to * len(names) + word) * len(names) + context
        order = np.argsort(pair)
        pair, rows = pair[order], _small(np.repeat(np.arange(len(sizes)), sizes))[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        first, times = order[starts], np.diff(starts, append=len(pair))
        ends = np.searchsorted(to[first], np.arange(n_bins + 1))
        for at in np.flatnonzero(np.diff(ends)).tolist():
            part = slice(ends[at], ends[at + 1])
            known, which = np.unique(word[first[part]], return_inverse=True)
            before, where = np.unique(context[first[part]], return_inverse=True)
            start = starts[ends[at]]
            yield at, *_pack("pairs", number, held_out, names[known], _small(which), names[before], _small(where),
                             _small(times[part]), rows[start:start + times[part].sum()])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple]:
            number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    text, doc_ids, held_out = batch.slice(start, ROWS_AT_ONCE).columns
                    words, sizes = _hashes(text.to_pylist())
                    waiting.append((words, sizes, doc_ids.to_pylist(), held_out.to_numpy(zero_copy_only=False)))
                    size += len(words)
                    if size >= _TOKENS_AT_ONCE:
                        yield from packed(number, *joined(waiting))
                        number, waiting, size = number + 1, [], 0
            if waiting:
                yield from packed(number, *joined(waiting))

        for at, size, data in blocks():
            yield pa.RecordBatch.from_pydict({"bin": pa.array([at], pa.int32()), "size": [size], "data": [data]})

    def joined(waiting: list[tuple]) -> tuple:
        words, sizes, doc_ids, held_out = zip(*waiting)
        return np.concatenate(words), np.concatenate(sizes), list(chain.from_iterable(doc_ids)), np.concatenate(held_out)

    dealt = texts.select("text", "doc_id", "held_out").mapInArrow(deal, "bin int, size bigint, data binary")
    return dealt.rdd.map(lambda row: (row[0], (row[1], bytes(row[2])))).partitionBy(n_bins)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """How many tables the customers of each word take when they sit down one after another.

    ``pull`` is the weight of a new table.  The first customers are seated singly and later ones in blocks of an eighth of
    those seated before, in which the chance of a new table hardly changes.
    """
    tables = (customers > 0).astype(float)
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        block = max(1, seated // 8)
        chance = pull[waiting] / (pull[waiting] + seated - discount * tables[waiting])
        tables[waiting] += random.binomial(np.minimum(customers[waiting] - seated, block), chance)
        seated += block
        waiting = waiting[customers[waiting] > seated]
    return tables


def _seated(customers: np.ndarray, pull: np.ndarray, discount: float, samples: int, seed: list[int]) -> np.ndarray:
    """The tables that ``customers`` take, added up over some samples."""
    random = np.random.default_rng(seed)
    return sum(seat(customers, pull, discount, random) for _ in range(samples))


def _discount(once: int, twice: int) -> float:
    """The usual estimate, from how many words occur once and twice."""
    return min(max((once + 1) / (once + 2 * twice + 2), 0.1), 0.95)


class _Bin:
    """The pairs of one bin, and what is known of their words and contexts after some passes.

    Pairs that only held-out texts have are here as well, with a count of 0.
    """

    def __init__(self, at: int, blocks: list[tuple], common: np.ndarray):
        self.at, self.common = at, common
        pairs, counts = [], []
        names = np.unique(np.concatenate([block[3] for block in blocks] or [common[:0]]))
        contexts = np.unique(np.concatenate([block[5] for block in blocks] or [common[:0]]))
        for _, _, held_out, known, which, before, where, times, rows in blocks:
            pairs.append(np.searchsorted(names, known)[which] * len(contexts) + np.searchsorted(contexts, before)[where])
            trained = np.concatenate([[0], np.cumsum(~held_out[rows])])
            ends = np.cumsum(times, dtype=np.int64)
            counts.append(trained[ends] - trained[ends - times])
        self.words, self.contexts = names, contexts
        pairs, self.places = np.unique(np.concatenate(pairs or [np.zeros(0, np.int64)]), return_inverse=True)
        self.word, self.context = np.divmod(pairs, max(len(contexts), 1))
        self.count = np.bincount(self.places, np.concatenate(counts or [np.zeros(0)]), len(pairs)).astype(np.int64)
        self.is_common = np.isin(names, common)
        self.place = np.searchsorted(common, names[self.is_common])

    def keys(self) -> np.ndarray:
        """What this bin needs the sums of: contexts, common words, and the corpus."""
        return np.concatenate([self.contexts, ~self.common, np.arange(_SUMS, dtype=np.uint64)])

    def _numbers(self, of_pairs: np.ndarray, of_words: np.ndarray, sums: list[int]) -> np.ndarray:
        """This bin's share of the sums, in the order of the keys."""
        common = np.zeros(len(self.common))
        common[self.place] = of_words[self.is_common]
        return np.concatenate([np.bincount(self.context, of_pairs, len(self.contexts)), common,
                               sums + [0] * (_SUMS - len(sums))]).round().astype(np.int64)

    def _split(self, sums: np.ndarray) -> list[np.ndarray]:
        return np.split(sums, [len(self.contexts), len(self.contexts) + len(self.common)])

    def run(self, answers: list[np.ndarray]) -> np.ndarray | None:
        """Repeat the passes whose sums are known.  Returns this bin's share of the next ones, None after the last pass."""
        is_pair = (self.count > 0).astype(float)
        total, follows = (np.bincount(self.word, n, len(self.words)) for n in (self.count, is_pair))
        own = ~self.is_common
        if not answers:
            return np.stack([
                self._numbers(self.count, total, [self.count.sum(), (self.count == 1).sum(), (follows[own] == 1).sum(),
                                                  (total[own] > 0).sum()]),
                self._numbers(is_pair, follows, [is_pair.sum(), (self.count == 2).sum(), (follows[own] == 2).sum()])])
        (self.customers, common_total, sums), (tables, common_served, more) = map(self._split, answers[0])
        self.train_tokens, self.n_words = int(sums[0]), int(sums[3] + (common_total > 0).sum())
        self.discount = _discount(sums[1], more[1])
        parent_discount = _discount(sums[2] + (common_served == 1).sum(), more[2] + (common_served == 2).sum())
        total[self.is_common], follows[self.is_common] = common_total[self.place], common_served[self.place]
        self.total, self.seats = total, is_pair
        served, served_tables, all_served, all_tables = follows, (follows > 0).astype(float), more[0], self.n_words
        repeated = np.flatnonzero(self.count > 1)
        for number in range(1, _PASSES + 2):
            self.pull = STRENGTH + self.discount * tables
            new = (STRENGTH + parent_discount * all_tables) / (self.n_words + 1)
            self.unseen = new / (STRENGTH + all_served)
            self.parent = (served - parent_discount * served_tables) / (STRENGTH + all_served) + self.unseen
            if number > _PASSES:
                return None
            samples = _SAMPLES if number > _BURN_IN_PASSES else 1
            seats = is_pair * samples
            seats[repeated] = _seated(self.count[repeated], (self.pull[self.context] * self.parent[self.word])[repeated],
                                      self.discount, samples, [number, self.at])
            served = np.bincount(self.word, seats, len(self.words))
            served_tables = np.zeros(len(served))
            served_tables[own] = _seated(np.rint(served[own] / samples).astype(np.int64), np.full(own.sum(), new),
                                         parent_discount, samples, [number, self.at, 1])
            if number == len(answers):
                return self._numbers(seats, served, [seats.sum(), served_tables.sum()])[None]
            tables, common_served, sums = (part / samples for part in self._split(answers[number][0]))
            # Every bin seats the customers of common words, in the same way.
            common_tables = _seated(np.rint(common_served).astype(np.int64), np.full(len(common_served), new),
                                    parent_discount, samples, [number]) / samples
            self.seats, served, served_tables = seats / samples, served / samples, served_tables / samples
            served[self.is_common], served_tables[self.is_common] = common_served[self.place], common_tables[self.place]
            all_served, all_tables = sums[0], sums[1] + common_tables.sum()

    def chances(self) -> np.ndarray:
        """The log10 probability of each pair's word after its context."""
        return np.log10((self.count - self.discount * self.seats + self.pull[self.context] * self.parent[self.word])
                        / (STRENGTH + self.customers[self.context]))


@dataclass
class Model:
    """A trained model: the dealt texts, and for every pass the sums that each bin needs of all others."""

    dealt: RDD
    answers: list[RDD]
    n_bins: int
    common: np.ndarray

    def bins(self, use) -> RDD:
        """Apply ``use`` to each bin, as far as it is trained, with its blocks of pairs and what is known of texts."""
        n_bins, common, n_answers = self.n_bins, self.common, len(self.answers)

        def run(at: int, messages: Iterator[tuple]) -> Iterator:
            if at >= n_bins:
                return
            found = defaultdict(list)
            for _, packed in messages:
                message = _unpack(packed)
                found[message[0]].append(message)
            here = _Bin(at, found["pairs"], common)
            _, order, _ = _dealt_keys(here.keys(), n_bins)
            answers = []
            for number in range(n_answers):
                parts = [part for _, _, part in sorted(found[number], key=lambda message: message[1])]
                sums = np.concatenate(parts, axis=1).astype(np.int64)
                answers.append(np.empty_like(sums))
                answers[-1][:, order] = sums
            yield from use(here, here.run(answers), found["pairs"], found["texts"])

        together = self.dealt
        for answer in self.answers:
            together = together.union(answer)
        return together.mapPartitionsWithIndex(run)

    def table(self) -> DataFrame:
        """``context``, ``word`` and ``chance`` (log10) of all pairs, of words without context, and of the share that each
        context leaves to its parent."""
        def rows(here: _Bin, *_) -> Iterator[tuple]:
            pairs, words, contexts = here.count > 0, here.total > 0, here.customers > 0
            names, before = here.words.view(np.int64), here.contexts.view(np.int64)
            shares = np.log10(here.pull / (STRENGTH + here.customers))
            for columns in ((before[here.context[pairs]], names[here.word[pairs]], here.chances()[pairs]),
                            (np.full(words.sum(), _ANY), names[words], np.log10(here.parent[words])),
                            (before[contexts], np.full(contexts.sum(), _ANY), shares[contexts])):
                yield from zip(*(column.tolist() for column in columns))

        return self.bins(rows).toDF("context bigint, word bigint, chance double").distinct()

    @property
    def unseen(self) -> float:
        """The probability of a word that was never seen."""
        return self.bins(lambda here, *_: [float(here.unseen)]).first()


def _dealt_keys(keys: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in the order of the bins that add them up, that order, and where each bin's keys end."""
    to = keys % np.uint64(n_bins)
    order = np.argsort(to, kind="stable")
    return keys[order], order, np.searchsorted(to[order], np.arange(1, n_bins, dtype=np.uint64))


def train(texts: DataFrame) -> Model:
    """Deal out the word pairs of some texts, and sample seatings until the totals of the restaurants have settled.

    Rows whose ``held_out`` is true are dealt out but teach nothing; ``held_out`` and ``doc_id`` may be missing.
    """
    for name, value in (("doc_id", F.lit(None).cast("long")), ("held_out", F.lit(False))):
        texts = texts if name in texts.columns else texts.withColumn(name, value)
    n_bins = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BIN_BYTES
    common = np.zeros(0, np.uint64)
    if n_bins > 1:
        # Which words are spread over the bins makes no difference to what is counted.
        some = texts.select(F.substring("text", 1, _CHARS_LOOKED_AT)).limit(_TEXTS_LOOKED_AT).collect()
        words, times = np.unique(_hashes([bytes(row[0] or b"") for row in some])[0], return_counts=True)
        common = np.sort(words[np.argsort(-times, kind="stable")[:_COMMON_WORDS]])
    model = Model(_deal(texts, n_bins, common), [], n_bins, common)
    asked = None
    for number in range(_PASSES + 1):
        def ask(here: _Bin, numbers: np.ndarray, *_, number=number) -> Iterator[tuple]:
            keys, order, ends = _dealt_keys(here.keys(), n_bins)
            for to, (part, values) in enumerate(zip(np.split(keys, ends), np.split(numbers[:, order], ends, axis=1))):
                yield to, _pack(number, here.at, None if number else part, _small(values))

        def answer(messages: Iterator[tuple], number=number) -> Iterator[tuple]:
            keys, values = {}, {}
            at = None
            for at, packed in messages:
                sent, origin, part, numbers = _unpack(packed)
                if part is not None:
                    keys[origin] = part
                if sent == number:
                    values[origin] = numbers
            if at is None:
                return
            origins = sorted(keys)
            _, places = np.unique(np.concatenate([keys[origin] for origin in origins]), return_inverse=True)
            sums = np.stack([np.bincount(places, row)[places] for row in
                             np.concatenate([values[origin] for origin in origins], axis=1)]).astype(np.int64)
            for origin, part in zip(origins, np.split(sums, np.cumsum([len(keys[o]) for o in origins])[:-1], axis=1)):
                yield origin, _pack(number, at, _small(part))

        asking = model.bins(ask).partitionBy(n_bins)
        asked = asked or asking
        both = asked.union(asking) if number else asked
        model.answers.append(both.mapPartitions(answer).partitionBy(n_bins))
    return model


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one counts) and ``score`` (log10 probability by the model).  The end of a text is a token, so
    a null or empty text has one.  Repeated rows are trained on and scored one by one.
    """
    model = train(documents.select(
        F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out")))
    n_bins = model.n_bins

    def score(here: _Bin, _, blocks: list[tuple], texts: list[tuple]) -> Iterator[tuple]:
        for _, number, *known in texts:
            yield here.at, _pack(number, None, *known, here.train_tokens, here.n_words)
        figures = np.stack([here.total > 0, np.log10(here.total + 1)])[:, here.word]
        figures, start = np.vstack([figures, here.chances()]), 0
        for _, number, held, *_, times, rows in blocks:
            of_tokens = np.repeat(figures[:, here.places[start:start + len(times)]], times, axis=1)
            start += len(times)
            found = np.flatnonzero(np.bincount(rows, minlength=len(held)))
            known, base, chance = (np.bincount(rows, figure, len(held))[found] for figure in of_tokens)
            yield number % n_bins, _pack(number, _small(found), _small(known), base, chance)

    def add_up(messages: Iterator[tuple]) -> Iterator[tuple]:
        parts = defaultdict(list)
        for _, packed in messages:
            number, *part = _unpack(packed)
            parts[number].append(part)
        for some in parts.values():
            _, doc_ids, held, sizes, train_tokens, n_words = next(part for part in some if part[0] is None)
            sums = np.zeros((3, len(sizes)))
            for rows, *figures in some:
                if rows is not None:
                    sums[:, rows] += figures
            base = sums[1] - sizes * math.log10(train_tokens + n_words + 1)
            yield from zip(doc_ids, held.tolist(), sizes.tolist(), sums[0].astype(np.int64).tolist(),
                           [train_tokens] * len(sizes), base.tolist(), sums[2].tolist())

    return model.bins(score).partitionBy(n_bins).mapPartitions(add_up).toDF(
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double")
