"""Language of a text from hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram is the product of its
letters' vectors, each shifted by its place; a text is the sum of its trigrams, and a
language the sum of its training texts.  The language whose prototype has the largest
cosine with the text is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import packed, unpacked
from .words import slices

DIMENSIONS = 1024
UNKNOWN = "und"
_BLOCK = 4096
# Texts looked at together, and characters of a longer text.
_TEXTS = 1024
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return (np.random.default_rng([11, code]).integers(0, 2, dimensions) * 2 - 1).astype(np.int8)


class Trigrams(NamedTuple):
    letters: np.ndarray     # code points in use, 0 for the blank
    grams: np.ndarray       # places of three letters, as one number
    text: np.ndarray        # text of each trigram
    has_letter: np.ndarray  # of each text


def _trigrams(texts: list[str | None]) -> Trigrams:
    """Trigrams of all texts.  What lies between two words counts as one blank."""
    codes = [np.frombuffer(f" {t.lower() if t else ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
             for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    flat = np.concatenate(codes)
    letter = _letter_table()[flat]
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    keep = letter.copy()
    keep[1:] |= letter[:-1] | (owner[1:] != owner[:-1])
    keep[0] = True
    flat, owner = np.where(letter, flat, 0)[keep], owner[keep]
    letters, places = _distinct(flat, 0x110000)
    grams = (places[:-2] * len(letters) + places[1:-1]) * len(letters) + places[2:]
    inside = owner[:-2] == owner[2:]
    return Trigrams(letters, grams[inside], owner[:-2][inside], has_letter)


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the place of each value among them; by counting where all
    values are small, since sorting takes most of the time otherwise."""
    if limit > 1 << 22:
        return np.unique(values, return_inverse=True)
    known = np.flatnonzero(np.bincount(values, minlength=limit))
    places = np.zeros(limit, np.int64)
    places[known] = np.arange(len(known))
    return known, places[values]


def _bundled(found: Trigrams, group: np.ndarray, groups: int, dimensions: int) -> np.ndarray:
    """Sum of the trigram vectors of each group."""
    total = np.zeros((groups, dimensions), np.float32)
    n = len(found.letters)
    known, place = _distinct(found.grams, n ** 3)
    table = np.stack([_letter_vector(int(c), dimensions) for c in found.letters])
    shifted = [np.roll(table, shift, axis=1) for shift in (2, 1, 0)]
    for first in range(0, len(known), _BLOCK):
        part = known[first:first + _BLOCK]
        vectors = shifted[0][part // n ** 2] * shifted[1][part // n % n] * shifted[2][part % n]
        here = slice(None) if len(known) <= _BLOCK else (place >= first) & (place < first + _BLOCK)
        counts = np.bincount(group[here] * len(part) + place[here] - first,
                             minlength=groups * len(part)).reshape(groups, len(part))
        total += counts.astype(np.float32) @ vectors.astype(np.float32)
    return total


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, _TEXTS):
        yield from slices(batch.slice(first, _TEXTS), "text")


def _profiles(texts: list[str | None], group: np.ndarray, groups: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the trigram vectors of each group of texts, and whether each text has a letter.

    A long text, which is always alone, is worked through in pieces; the one or two trigrams
    across each cut are replaced by those of a word's end.
    """
    pieces = [texts]
    if len(texts) == 1 and texts[0]:
        pieces = [[texts[0][at:at + _PIECE]] for at in range(0, len(texts[0]), _PIECE)]
    total, has_letter = np.zeros((groups, dimensions)), np.zeros(len(texts), bool)
    for piece in pieces:
        found = _trigrams(piece)
        total += _bundled(found, group[found.text], groups, dimensions)
        has_letter |= found.has_letter
    return total, has_letter


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype per value of ``lang`` from all texts that have one.

    Tasks send one vector per language, summed on Spark; the model that reaches the
    driver is languages x dimensions numbers, however large the corpus.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _parts(batch):
                names, of = np.unique(np.array(part.column("lang").to_pylist(), dtype=object).astype(str),
                                      return_inverse=True)
                added, _ = _profiles(part.column("text").to_pylist(), of, len(names), dimensions)
                for name, vector in zip(names.tolist(), added, strict=True):
                    model[name] = model.get(name, 0) + np.rint(vector).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(model), pa.string()),
             "vector": pa.array([v.tolist() for v in model.values()], pa.list_(pa.int64()))})

    rows = (labelled.mapInArrow(sums, "lang string, vector array<bigint>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .collect())
    return {r.lang: np.array([x.value for x in r.vector], np.float64) for r in sorted(rows)}


def identify(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text",
             dimensions: int = DIMENSIONS) -> DataFrame:
    """The input rows with ``lang_pred`` and ``score``, the cosine between 0 and 1.

    A NULL text, a text without letters, or any text under an empty model is ``und`` with
    score 0.  Equal cosines go to the first language by name.  Only the text is looked at.
    """
    names = sorted(model)
    prototypes = np.stack([model[n] / (np.linalg.norm(model[n]) or 1) for n in names]).astype(
        np.float32) if names else np.zeros((0, dimensions), np.float32)
    rows = packed(docs)
    rows = rows.withColumn("text", F.col("row").getField(text))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                if names:
                    vectors, has_letter = _profiles(part.column("text").to_pylist(), np.arange(part.num_rows), part.num_rows, dimensions)
                    cosines = vectors @ prototypes.T
                    cosines /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    best = cosines.argmax(axis=1)
                    score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                else:
                    best, score = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
                    has_letter = np.zeros(part.num_rows, bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"),
                     pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)],
                              pa.string()),
                     pa.array(np.where(has_letter, score, 0.0))], ["row", "lang_pred", "score"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    out = rows.mapInArrow(predicted, schema)
    return unpacked(out, lang_pred=F.col("lang_pred"), score=F.col("score"))


def held_out(key: Column) -> Column:
    """A third of the rows, chosen by their key, that training leaves out."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3 == 1
