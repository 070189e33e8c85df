"""Token counts of whole texts under a byte-pair vocabulary.

The distinct pre-tokens of a batch are held as ragged numpy arrays of symbols.  In each
round every pre-token merges its best-ranked pair, all pre-tokens at once, until none has
a pair left; the symbols that survive are its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import packed, unpacked
from .words import slices

BLANK = "▁"
_NONE = np.iinfo(np.int64).max
# Characters of the pre-tokens whose counts a worker remembers, with some for each entry itself.
_REMEMBERED = 50_000_000
_ENTRY = 40


class Vocabulary:
    """Merge ranks of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(self.model.vocab_size()) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        pieces = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids}
        symbols = dict.fromkeys([*pieces, *sorted({c for p in pieces for c in p})])
        self.symbols = {s: i for i, s in enumerate(symbols)}
        ranks = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        merges = sorted((self.symbols[p[:k]] * len(symbols) + self.symbols[p[k:]], ranks[score], self.symbols[p])
                        for p, score in pieces.items() for k in range(1, len(p))
                        if p[:k] in self.symbols and p[k:] in self.symbols)
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        # Symbol of each character, and the tokens it takes beyond one where it is no piece
        # itself and so is spelled in bytes.
        self.letters = np.full(0x110000, -1, np.int64)
        self.spelling = np.repeat([0, 1, 2, 3], [0x80, 0x780, 0xF800, 0x100000])
        for c, i in self.symbols.items():
            if len(c) == 1:
                self.letters[ord(c)] = i
                if c in pieces:
                    self.spelling[ord(c)] = 0
        crossing = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces)
        self.pre_token = re.compile(".+" if crossing else f"{BLANK}*[^{BLANK}]+|{BLANK}+", re.DOTALL)
        self.known: dict[str, int] = {}
        self.held = 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; pairs that cannot merge rank last."""
        key = np.where((left < 0) | (right < 0), -1, left * len(self.symbols) + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], _NONE), np.where(found, self.merged[at], -1)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added tokens."""
        split = [self.pre_token.findall(t) for t in self.model.normalize(texts)] if texts else []
        new = list({w for words in split for w in words if w not in self.known})
        self.held += sum(map(len, new)) + _ENTRY * len(new)
        if self.held > _REMEMBERED:
            self.known.clear()
            new = list({w for words in split for w in words})
            self.held = sum(map(len, new)) + _ENTRY * len(new)
        self.known.update(zip(new, self._merge(new).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def _merge(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word when no pair can merge."""
        if not words:
            return np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.letters[codes]
        extra = np.bincount(owner, self.spelling[codes], len(words)).astype(np.int64)
        counts = np.zeros(len(words), np.int64)
        rank, result = self._ranks(symbol, owner)
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbol)])
            best = np.minimum.reduceat(rank, starts)
            over = best == _NONE
            if over.any():
                counts[owner[starts[over]]] = lengths[over]
                stay = np.repeat(~over, lengths)
                symbol, owner, rank, result = symbol[stay], owner[stay], rank[stay], result[stay]
                continue
            place = np.flatnonzero(rank == np.repeat(best, lengths))
            # Of overlapping pairs (as in "aaa") the first, third, ... merge.
            run = np.flatnonzero(np.r_[True, np.diff(place) != 1])
            within = np.arange(len(place)) - np.repeat(run, np.diff(np.r_[run, len(place)]))
            place = place[within % 2 == 0]
            place = self._in_order(place, symbol, owner, rank, result)
            symbol[place] = result[place]
            stay = np.ones(len(symbol), bool)
            stay[place + 1] = False
            touched = np.zeros(len(symbol), bool)
            touched[place] = True
            symbol, owner, touched = symbol[stay], owner[stay], touched[stay]
            rank, result = rank[stay], result[stay]
            at = np.flatnonzero(touched | np.r_[touched[1:], False])
            rank[at], result[at] = self._ranks(symbol, owner, at)
        return counts + extra

    def _ranks(self, symbol: np.ndarray, owner: np.ndarray,
               at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pair that starts at each place."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        joined = (after > at) & (owner[after] == owner[at])
        return self.pairs(symbol[at], np.where(joined, symbol[after], -1))

    def _in_order(self, place: np.ndarray, symbol: np.ndarray, owner: np.ndarray, rank: np.ndarray,
                  result: np.ndarray) -> np.ndarray:
        """Equal pairs of a word merge together unless one merge makes a better pair,
        which would have come before the next of them; then only the first one merges."""
        first = np.r_[True, owner[place[1:]] != owner[place[:-1]]]
        if first.all():
            return place
        last = len(symbol) - 1
        merged, now = result[place], rank[place]
        right = np.minimum(place + 2, last)
        right_symbol = np.where((place + 2 <= last) & (owner[right] == owner[place]), symbol[right], -1)
        left = np.maximum(place - 1, 0)
        left_symbol = np.where((place > 0) & (owner[left] == owner[place]), symbol[left], -1)
        follows = np.r_[False, place[1:] - place[:-1] == 2] & ~first
        left_symbol = np.where(follows, np.r_[-1, merged[:-1]], left_symbol)
        better = (self.pairs(merged, right_symbol)[0] < now) | (self.pairs(left_symbol, merged)[0] < now)
        if not better.any():
            return place
        return place[first | ~np.isin(owner[place], owner[place[better]])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """The input rows with ``n_tokens`` of the whole text; a NULL text has none.

    ``model_path`` is a file that every executor has, as a tokenizer is installed.
    """
    rows = packed(docs)
    rows = rows.withColumn("text", F.coalesce(F.col("row").getField(text), F.lit("")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_path)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(words.count(part.column("text").to_pylist()), pa.int64())],
                    ["row", "n_tokens"])

    out = rows.mapInArrow(counted, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens bigint")
    return unpacked(out, n_tokens=F.col("n_tokens"))
