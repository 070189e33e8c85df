"""Rank documents for short items by the words they share, straight from the text.

The terms of all items form one Aho-Corasick automaton, which is broadcast and run over
every whole text; no index of the documents is built.  A term stands between two blanks in
the automaton and in the folded text, so it never matches inside a longer word.  One pass
counts in how many documents each term occurs, a second one scores; tasks keep only their
best documents of each item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BEST = 10
# Text of the items that are searched in one pass, which bounds the automaton.
BLOCK_BYTES = 4 << 20
# Scores that a task holds before it keeps the best of them.
HELD_SCORES = 1 << 20
_NO_ID = np.iinfo(np.int64).max
# Terms are runs of digits, ASCII letters (A-Z as a-z) and everything beyond ASCII.
_FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def _terms(text: str | None) -> list[str]:
    """The terms of a text, one character for each of their bytes."""
    return [t.decode("latin-1") for t in (text or "").encode().translate(_FOLDED).split()]


class _Scanner:
    """Counts terms in texts.  ``items`` lists the term numbers of each item, repeats included."""

    def __init__(self, texts: list[list[str]]):
        number: dict[str, int] = {}
        self.items = [np.array([number.setdefault(t, len(number)) for t in terms]) for terms in texts]
        self.size = len(number)
        self.automaton = ahocorasick.Automaton()
        for term, i in number.items():
            self.automaton.add_word(f" {term} ", i)
        self.automaton.make_automaton()

    def counts(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each text with a term: its row, number of terms, known terms and their counts."""
        for row, text in enumerate(column):
            folded = b" " + (text.as_py() or b"").translate(_FOLDED) + b" "
            blank = np.frombuffer(folded, np.uint8) == 32
            n = int(np.count_nonzero(blank[:-1] & ~blank[1:]))
            if n:
                found = Counter(map(itemgetter(1), self.automaton.iter(folded.decode("latin-1"))))
                yield (row, n, np.fromiter(found.keys(), np.int64, len(found)),
                       np.fromiter(found.values(), np.int64, len(found)))


def _statistics(docs: DataFrame, scanner) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents that hold any, and the terms of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner.value
        held = np.zeros(scan.size + 2, np.int64)
        for batch in batches:
            for _, n, terms, _ in scan.counts(batch.column("text")):
                held[terms] += 1
                held[-2:] += (1, n)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "documents"])

    held = np.zeros(scanner.value.size + 2, np.int64)
    for r in docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(
            F.sum("documents")).collect():
        held[r[0]] = r[1]
    return held[:-2], int(held[-2]), int(held[-1])


def _search(docs: DataFrame, items: list, id_field: StructField, best: int) -> DataFrame:
    spark = docs.sparkSession
    texts = [(row[0], _terms(row[1])) for row in items]
    texts = [(i, terms) for i, terms in texts if terms]
    if not texts:
        return spark.createDataFrame([], StructType([id_field, *StructType.fromDDL("rank int, doc_id long, score long")]))
    scanner = spark.sparkContext.broadcast(_Scanner([terms for _, terms in texts]))
    documents, total, length = _statistics(docs, scanner)
    weight = np.floor(1000 * np.log((2 * total + 2) / (2 * documents + 1))).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner.value
        order, starts = np.concatenate(scan.items), np.cumsum([0] + [len(i) for i in scan.items[:-1]])
        top = np.zeros((best, len(starts)), np.int64)
        top_ids = np.full(top.shape, _NO_ID)
        scores, ids = [], []

        def keep_best() -> None:
            nonlocal top, top_ids
            every = np.concatenate([top, scores])
            every_id = np.concatenate([top_ids, np.broadcast_to(np.array(ids)[:, None], (len(ids), len(starts)))])
            first = np.lexsort((every_id, -every), axis=0)[:best]
            top, top_ids = np.take_along_axis(every, first, 0), np.take_along_axis(every_id, first, 0)
            scores.clear()
            ids.clear()

        gains = np.zeros(scan.size, np.int64)
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for row, n, terms, tf in scan.counts(batch.column("text")):
                m = 25 + 75 * n * total // length
                gains[terms] = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                scores.append(np.add.reduceat(gains[order], starts))
                ids.append(doc_ids[row])
                gains[terms] = 0
                if len(ids) * len(starts) >= HELD_SCORES:
                    keep_best()
        if ids:
            keep_best()
        at = np.nonzero(top)
        ids = top_ids[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[1].astype(np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(top[at])],
            ["item", "doc_id", "score"])

    names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(texts)],
                                  StructType([StructField("item", IntegerType()), id_field]))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (docs.mapInArrow(score, "item int, doc_id long, score long").withColumn("rank", place)
            .where(F.col("rank") <= best).join(F.broadcast(names), "item")
            .select(id_field.name, "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, best: int = BEST, text: str = "text", doc_id: str = "doc_id",
           item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of every item that share a term with it: item_id, rank from 1,
    doc_id and score.  Equal scores rank by ascending doc_id, NULL ids last.

    The score is BM25 (k1 0.8, b 0.75) in whole numbers: a term's weight is its rarity, and
    long texts need more occurrences.  Repeated terms of an item count each time.  Equal item
    rows count once, and texts that share an item_id are one item.  Texts that are NULL or hold
    no term take no part; repeated documents rank beside each other.  Many items are searched in
    blocks of about ``block_bytes``, one after the other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    items = (items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
             .distinct().groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _search(docs, rows, items.schema["item_id"], best)
        found = part if found is None else found.union(part)
    return found
