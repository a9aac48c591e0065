"""Exact SentencePiece byte-pair encoding by backtracking, and decoding.

Merging pairs in order of their score, as byte-pair encoding is defined, need not be replayed over a text.  A sequence of pieces is
the encoding exactly when every two neighbours are: when merging their joined text gives the same two pieces.  So the
encoder takes the longest piece at each position that fits its predecessor, falls back to shorter ones, and notes in a
bit field from which positions no continuation exists.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from frontdesk.llm.tables import ROWS_AT_ONCE

SPACE = "▁"
#: Remembered encodings per task, and as many checks per Python worker.  Beyond it, new ones are found each time.
REMEMBERED = 300_000
#: Longer words are encoded each time, so that a few huge ones do not fill the memory.
REMEMBERED_LENGTH = 100
_NEVER = float("-inf")
_LETTERS = re.compile(r"[^\W\d_]+")


class _Remembered(dict):
    """A dictionary that computes missing values, and keeps the first ones: common words come early."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < REMEMBERED and len(key) <= REMEMBERED_LENGTH:
            self[key] = value
        return value


class PieceEncoder:
    """Encodes text with a byte-pair model that has byte fallback, a dummy prefix and no other normalisation."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        special = {i for i in range(count) if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i) or self.library.is_unused(i)}
        pieces = {self.library.id_to_piece(i): i for i in range(count) if i not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that span words are not supported")
        self.ids = pieces
        self.scores = {piece: self.library.get_score(i) for piece, i in pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        #: Characters that follow each other inside some piece.  No merge crosses any other place.
        self.adjacent = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.fits = _Remembered(lambda pair: self.merged(pair[0] + pair[1]) == list(pair))
        self.parts = _Remembered(self.encode_stretches)
        self.words = _Remembered(self.encode_word)
        self.matches = ahocorasick.Automaton()
        whole = {piece for piece in pieces if self.merged(piece) == [piece]}
        for piece in whole:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        #: The next shorter piece that a piece starts with.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in whole), None)
                        for piece in whole}

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding as defined: join the neighbours of the highest score, leftmost first, until none can be."""
        parts = list(text)
        score = self.scores.get
        joins = [score(left + right, _NEVER) for left, right in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > _NEVER:
            at = joins.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(joins):
                joins[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word with its escaped space, put together from stretches that no merge joins."""
        if word.isalpha():
            return self.backtrack(SPACE + word)
        # Often a word that also stands alone, with punctuation behind it.
        letters = _LETTERS.match(word)
        if letters and word[(end := letters.end()) - 1:end + 1] not in self.adjacent:
            return self.words[letters[0]] + self.parts[word[end:]]
        return self.encode_stretches(SPACE + word)

    def encode_stretches(self, text: str) -> tuple[int, ...]:
        """The ids of a text in which white space is already escaped."""
        cuts = [0, *(i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.adjacent), len(text)]
        return tuple(chain.from_iterable(map(self.backtrack, (text[i:j] for i, j in zip(cuts, cuts[1:])))))

    def backtrack(self, text: str) -> tuple[int, ...]:
        """The ids of one stretch."""
        # The longest pieces one after another are the first path to try, and often the right one.
        chosen = [piece for _, (_, piece) in self.matches.iter_long(text)]
        fitting = list(map(self.fits.__getitem__, zip(chosen, chosen[1:])))
        if "".join(chosen) != text:
            chosen = self._search(text, [], None)
        elif False in fitting:
            at = fitting.index(False) + 1
            chosen = self._search(text, chosen[:at], self.shorter[chosen[at]])
        try:
            return tuple(map(self.ids.__getitem__, chosen))
        except KeyError:
            return tuple(chain.from_iterable((self.ids[piece],) if piece in self.ids else
                                             (self.bytes[byte] for byte in piece.encode("utf-8", "replace"))
                                             for piece in chosen))

    def _search(self, text: str, chosen: list[str], piece: str | None) -> list[str]:
        """Go on from pieces that fit each other, with ``piece`` or a shorter one next; without any, start anew."""
        # Matches come by their end, so the longest from each start is the last to be kept.
        longest = {end - more: found for end, (more, found) in self.matches.iter(text)}
        fits, shorter, size = self.fits, self.shorter, len(text)
        failed = bytearray(size // 8 + 1)
        if chosen:
            last, at = chosen[-1], sum(map(len, chosen))
        else:
            last, at, piece = None, 0, longest.get(0, text[0])
        while at < size:
            while piece:
                end = at + len(piece)
                # An unknown character takes part in no merge, so it fits everything.
                if not failed[end >> 3] >> (end & 7) & 1 and (last is None or fits[last, piece]):
                    break
                piece = shorter.get(piece)
            if piece:
                chosen.append(piece)
                last, at = piece, end
                piece = longest.get(at) or text[at:at + 1]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter.get(chosen.pop())
                at -= len(last)
                last = chosen[-1] if chosen else None
        return chosen

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without begin or end ids.  No piece spans two words, so words are encoded one by one."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:
            # A run of spaces belongs to the word behind it.
            joined, run = [], ""
            for word in words[:-1]:
                if word:
                    joined.append(run + word)
                    run = ""
                else:
                    run += SPACE
            words = [*joined, run + words[-1]]
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def forget(self) -> None:
        """Give back the memory of remembered encodings.  Which pieces fit each other stays known: it takes some 20 MB."""
        self.parts.clear()
        self.words.clear()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, which its tasks share."""
    encoder = PieceEncoder(model)
    # The encoder lives as long as its worker, so the garbage collector need not look through it again and again.
    gc.freeze()
    return encoder


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded_text`` of every row; a null or empty text has no ids and decodes to an empty one.

    The model file is read once, on the machine that plans the job, and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE // 5):
                part = batch.slice(start, ROWS_AT_ONCE // 5)
                found = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                     pa.array([encoder.decode(ids) for ids in found], pa.string())], ["doc_id", "ids", "decoded_text"])
        # Python workers outlive their tasks, and what they remember would be missing in later stages.
        encoder.forget()

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>, decoded_text string")
