"""Find stretches of text that repeat themselves word for word, and cut them to one period.

A run is a stretch with a smallest period q (words q apart are equal) that no neighbouring
word extends.  Runs come from an enhanced suffix array: in every interval of suffixes that
share their first d words, a suffix whose neighbour d words away lies in the interval too,
but under another child, starts a square that can't move right.  Only the suffixes of
smaller children are tested.  Each square is rotated left as far as it goes, and squares
that cover the same words are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .columns import packed, unpacked
from .words import mixed, slices, span_hashes

MIN_WORDS = 24
MIN_PERIODS = 3
_RESULT = "_words bigint, _runs array<struct<start:bigint,length:bigint,period:bigint>>, _collapsed string"
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4 and more words from each place on: a rank that equal texts share, until all
    differ.  The last ranks order the suffixes."""
    ranks, step, n = [np.unique(words, return_inverse=True)[1]], 1, len(words)
    while ranks[-1].max(initial=0) < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        step *= 2
    return ranks


def _equal_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Equal words from places a and b on, or before them.  a is below b."""
    n, last = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for level in reversed(range(len(ranks))):
        size = 1 << level
        x, y = (a - n - size, b - n - size) if back else (a + n, b + n)
        same = (np.minimum(x, y) >= 0) & (np.maximum(x, y) <= last)
        same[same] = ranks[level][x[same]] == ranks[level][y[same]]
        n += same * size
    return n


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """The next place with a smaller value; the length where there is none."""
    least, n = [values], len(values)
    while 2 << (len(least) - 1) <= n:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    at = np.arange(n) + 1
    for level in reversed(range(len(least))):
        fits = at + (1 << level) <= n
        fits[fits] = least[level][at[fits]] >= values[fits]
        at += fits << level
    return at


def _expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and the range of each."""
    of = np.repeat(np.arange(len(first)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + first[of], of


def _squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of all squares whose next word breaks the period."""
    inverse = ranks[-1]
    order = np.argsort(inverse)
    shared = np.zeros(len(order), np.int64)
    low, high = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])
    shared[1:] = _equal_words(ranks, low, high)
    # An interval reaches from the last smaller value to the next; its own value marks where
    # a child begins.
    stop = _next_smaller(shared)
    start = len(shared) - 1 - _next_smaller(shared[::-1])[::-1]
    cuts = np.flatnonzero(shared)
    cuts = cuts[np.argsort(start[cuts] * len(shared) + cuts, kind="stable")]
    cuts = cuts[np.argsort(start[cuts] * (len(shared) + 1) + stop[cuts], kind="stable")]
    if not len(cuts):
        return cuts, cuts
    head = np.ones(len(cuts), bool)
    head[1:] = (start[cuts[1:]] != start[cuts[:-1]]) | (stop[cuts[1:]] != stop[cuts[:-1]])
    tail = np.append(head[1:], True)
    # Children: one before the first cut of an interval, and one from each cut on.
    until = np.where(tail, stop[cuts], np.append(cuts[1:], 0))
    interval = np.cumsum(head) - 1
    first = np.concatenate([start[cuts[head]], cuts])
    end = np.concatenate([cuts[head], until])
    of = np.concatenate([interval[head], interval])
    by_size = np.lexsort((end - first, of))
    largest = by_size[np.append(of[by_size][1:] != of[by_size][:-1], True)]
    small = np.ones(len(first), bool)
    small[largest] = False
    first, end, of = first[small], end[small], of[small]
    place, child = _expand(first, end - first)
    left, right, depth = (x[cuts[head]][of[child]] for x in (start, stop, shared))
    found = []
    for sign in (1, -1):
        other = order[place] + sign * depth
        inside = (other >= 0) & (other < len(order))
        where = inverse[np.where(inside, other, 0)]
        inside &= (where >= left) & (where < right) & ((where < first[child]) | (where >= end[child]))
        found.append((np.minimum(order[place], other)[inside], depth[inside]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Start, length and period of all runs, a row each, ordered by start, then period."""
    ranks = _prefix_ranks(words)
    at, period = _squares(ranks)
    back = _equal_words(ranks, at, at + period, back=True)
    runs = np.stack([at - back, 2 * period + back, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Squares of several periods cover the same words as the run with the smallest one.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a stretch of ``size`` words that its text holds twice."""
    n, inside = len(hashes) - size + 1, np.zeros(len(hashes) + 1, np.int64)
    if n <= 0:
        return inside[:-1] > 0
    stretch = np.zeros(n, np.uint64)
    for i in range(size):
        stretch = stretch * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + n]
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    _, which, count = np.unique(mixed(stretch[whole]) ^ mixed(text[whole].astype(np.uint64)), return_inverse=True,
                                return_counts=True)
    again = whole[count[which] > 1]
    np.add.at(inside, again, 1)
    np.add.at(inside, again + size, -1)
    return np.cumsum(inside)[:-1] > 0


def _runs_of_texts(hashes: np.ndarray, text: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """The runs of many texts; starts count over all words."""
    # A run of r words with period q holds the same r - q words twice, q apart.  That is at
    # least this many, so runs lie within stretches that occur twice.
    least = max(1, -(-min_words * (min_periods - 1) // min_periods))
    kept = np.flatnonzero(_repeating(hashes, text, least))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    # A word of its own ends every stretch, so that no run goes past it.
    ends = np.append((np.diff(kept) > 1) | (np.diff(text[kept]) > 0), True)
    place = np.arange(len(kept)) + np.cumsum(ends) - ends
    words = np.full(len(kept) + int(ends.sum()), -1, np.int64)
    _, words[place] = np.unique(mixed(hashes[kept]) ^ mixed(text[kept].astype(np.uint64)), return_inverse=True)
    own = words < 0
    words[own] = len(words) + np.arange(own.sum())
    runs = find_runs(words, min_words, min_periods)
    origin = np.zeros(len(words), np.int64)
    origin[place] = kept
    runs[:, 0] = origin[runs[:, 0]]
    return runs


def _collapse(texts: list[bytes], min_words: int, min_periods: int) -> tuple[list[int], np.ndarray, np.ndarray, list[bytes]]:
    """Words of each text, all runs, the text of each run, and the texts without repeats."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).copy()
    size = np.array([len(t) + 1 for t in texts])
    blank = _BLANK[data]
    start = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    end = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    ends_of_texts = np.cumsum(size)
    text = np.searchsorted(ends_of_texts, start, side="right")
    runs = _runs_of_texts(span_hashes(data, start, end), text, min_words, min_periods)
    dropped = np.zeros(len(start) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(dropped)[:-1] == 0
    # A kept word takes the blank after it along, except for the last one of a text.
    data[end] = 32
    mark = np.zeros(len(data) + 1, np.int8)
    last = np.append(text[keep][1:] != text[keep][:-1], True) if keep.any() else np.zeros(0, bool)
    np.add.at(mark, start[keep], 1)
    np.add.at(mark, end[keep] + ~last, -1)
    shown = np.cumsum(mark, dtype=np.int8)[:-1] > 0
    lengths = np.add.reduceat(shown.astype(np.int64), ends_of_texts - size)
    left, stops = data[shown].tobytes(), np.cumsum(lengths)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    of_run = text[runs[:, 0]]
    runs[:, 0] -= first[of_run]
    return np.diff(first).tolist(), runs, of_run, [left[b - n:b] for b, n in zip(stops.tolist(), lengths.tolist())]


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """The input rows with n_words, runs (start, length and period in words, by start, then
    period) and collapsed: the text without the words that a run repeats after its first
    period, joined by single blanks.

    Words are separated by ASCII white space.  A run has at least ``min_words`` words and
    ``min_periods`` periods.  NULL and empty texts have no words, no runs and an empty collapsed
    text.  Runs are found in whole texts, whose repeated stretches must fit into a task's memory.
    """
    rows = packed(docs).withColumn("text", F.col("row").getField(text))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_RESULT)])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                words, runs, of, left = _collapse(texts, min_words, min_periods)
                offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                    [pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])).cast(kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(words, pa.int64()), found, pa.array(left, pa.binary()).cast(pa.string())],
                    ["row", "_words", "_runs", "_collapsed"])

    found = rows.mapInArrow(collapse, schema)
    return unpacked(found, n_words=F.col("_words"), runs=F.col("_runs"), collapsed=F.col("_collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, compared exactly; ties by start, then period."""
    def stronger(best: Column, run: Column) -> Column:
        # Products of two lengths within one text stay far below 2**63.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)
