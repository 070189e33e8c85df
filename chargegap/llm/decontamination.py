"""Benchmark passages inside training documents, found by winnowing.

Documents and benchmark items keep the smallest hash of every few neighbouring word runs.
Two texts that share a window of words always keep the same run inside it, so joining the
kept runs misses no shared window.  Each kept run carries the words around it, enough to
extend a match to the whole window and to compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import key128, packed, unpacked
from .words import Words, run_hashes, slices, words_of

WINDOW = 10
RUN = 7
# Bits of the filter that keeps runs no benchmark item has out of the join: 2 MB to send to
# tasks, whatever the size of the benchmark.
_FILTER_BITS = 24
_WORDS = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_PRINTS = "print bigint, length int, at int, before int, context array<string>"


def _kept(words: Words, window: int, run: int,
          short: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kept runs as (length, first words, hashes): the smallest of each window's runs, and
    every run of a ``short`` length, which counts as negative."""
    hashes, valid = run_hashes(words, run)
    width = window - run + 1
    n = len(hashes) - width + 1
    if n > 0:
        # Runs that reach into the next text rank last; ties go to the first run.
        ranked = np.where(valid, hashes, np.uint64(2**64 - 1))
        views = np.lib.stride_tricks.sliding_window_view(ranked, width)
        whole = words.text[:n] == words.text[window - 1:]
        at = np.unique((np.arange(n) + views.argmin(axis=1))[whole])
        yield run, at, hashes[at]
    for length in short:
        hashes, valid = run_hashes(words, length)
        at = np.flatnonzero(valid)
        yield -length, at, hashes[at]


def _words_at(words: Words, first: int, last: int) -> list[str]:
    return [words.data[words.start[i]:words.end[i]].tobytes().decode("utf-8", "replace")
            for i in range(first, last)]


def _found(words: Words, length: int, at: np.ndarray, hashes: np.ndarray, window: int,
           begins: np.ndarray) -> Iterator[tuple]:
    """A row for each kept run: its hash, length, place in the text, and the words around it."""
    reach = window - length if length > 0 else 0
    for i, h in zip(at.tolist(), hashes.view(np.int64).tolist(), strict=True):
        text = words.text[i]
        first = max(i - reach, int(begins[text]))
        last = min(i + abs(length) + reach, int(begins[text + 1]))
        yield int(text), h, length, i - int(begins[text]), i - first, _words_at(words, first, last)


def _prints(texts: DataFrame, window: int, run: int, short: Sequence[int],
            wanted: np.ndarray | None = None) -> DataFrame:
    """Kept runs of the ``text`` column beside ``key``.  Without ``wanted`` (the benchmark) an
    item shorter than a window keeps itself whole; with it, only runs in the filter stay."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                begins = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                size = np.diff(begins)
                found = []
                for length, at, hashes in _kept(words, window, run, short):
                    if wanted is None:
                        stay = (length > 0) | (size[words.text[at]] == -length)
                    else:
                        place = _places(hashes, length)
                        stay = wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
                    found += _found(words, length, at[stay], hashes[stay], window, begins)
                if found:
                    text, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(text, pa.int64())), pa.array(columns[0], pa.int64()),
                         *[pa.array(c, pa.int32()) for c in columns[1:4]],
                         pa.array(columns[4], pa.list_(pa.string()))],
                        ["key", "print", "length", "at", "before", "context"])

    return texts.mapInArrow(rows, f"key {texts.schema['key'].dataType.simpleString()}, {_PRINTS}")


def _places(hashes: np.ndarray, length: int) -> np.ndarray:
    """Bit of each run in the filter."""
    return (hashes ^ np.uint64(length % 64 << 58)) >> np.uint64(64 - _FILTER_BITS)


def _filter(prints: DataFrame) -> np.ndarray:
    """One bit for every kept run of the benchmark, gathered as at most 2**18 numbers."""
    tag = F.shiftleft(F.pmod("length", F.lit(64)).cast("long"), 58)
    placed = prints.select(F.shiftrightunsigned(F.col("print").bitwiseXOR(tag), 64 - _FILTER_BITS).alias("place"))
    found = (placed.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).collect())
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[[r.word for r in found]] = [r.bits for r in found]
    return bits.view(np.uint8)


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, folder: str, text: str = "text",
                        item_id: str = "item_id", window: int = WINDOW, run: int = RUN) -> DataFrame:
    """The input rows with n_words, n_hit (words inside a benchmark window), item_ids (sorted
    as strings) and contaminated.

    A window is ``window`` consecutive words of an item; a shorter item is one window.  NULL
    and empty texts have no words and match nothing; items without an item_id count as hits
    but are not listed.  The benchmark's kept runs are written below ``folder`` once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("key"), F.col("text")).where("text is not null")
    _prints(items, window, run, range(1, window)).distinct().write.parquet(f"{folder}/benchmark_runs")
    known = spark.read.parquet(f"{folder}/benchmark_runs")
    short = sorted(-r.length for r in known.where("length < 0").select("length").distinct().collect())
    rows = packed(docs).withColumn("text", F.col("row").getField(text))
    # Equal texts have equal hits, so those are found per text and not per row.
    rows = rows.select("row", "text", key128(F.col("text")).alias("key"))
    found = _prints(rows.select("key", "text"), window, run, short, _filter(known))
    pairs = found.join(known.select("print", "length", F.col("key").alias("item"), F.col("before").alias("item_before"),
                                    F.col("context").alias("item_context")), ["print", "length"])
    pairs = pairs.withColumn("span", _shared_span(window)).where("span is not null")
    hits = (pairs.select("key", "item", F.explode(F.sequence("span.first", "span.last")).alias("place"))
            .groupBy("key").agg(F.count_distinct("place").alias("n_hit"),
                                F.array_sort(F.collect_set("item")).alias("item_ids"))
            .select(F.col("key").alias("hit_key"), "n_hit", "item_ids"))
    rows = rows.select("row", "key", count_words(F.col("text")).alias("n_words"))
    out = rows.join(hits, F.col("key") == F.col("hit_key"), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return unpacked(out, n_words=F.col("n_words"), n_hit=n_hit,
                    item_ids=F.coalesce("item_ids", F.array().cast("array<string>")), contaminated=n_hit > 0)


def _shared_span(window: int) -> Column:
    """First and last place, in the document, of the equal words around a matched run; NULL
    where the run's own words differ or the equal words do not fill a window."""
    size = F.abs("length")
    same = F.slice("context", F.col("before") + 1, size) == F.slice("item_context", F.col("item_before") + 1, size)

    def agree(step: int, most: Column) -> Column:
        """Number of equal words before (-1) or after (1) the run."""
        start = F.lit(0) if step < 0 else size + 1
        places = F.when(most > 0, F.sequence(F.lit(1), most)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(places, F.lit(0), lambda n, i: F.when(
            (n == i - 1) & (F.get("context", F.col("before") + (i * step if step < 0 else start + i - 2))
                            == F.get("item_context", F.col("item_before") + (i * step if step < 0 else start + i - 2))),
            i).otherwise(n))

    before = agree(-1, F.least("before", "item_before"))
    after = agree(1, F.least(F.size("context") - F.col("before"), F.size("item_context") - F.col("item_before")) - size)
    long_enough = (F.col("length") < 0) | (before + size + after >= window)
    return F.when(same & long_enough, F.struct((F.col("at") - before).alias("first"),
                                               (F.col("at") + size + after - 1).alias("last")))
