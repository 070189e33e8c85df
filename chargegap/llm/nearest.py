"""Approximate nearest neighbours by counting collisions on single projections.

Every random projection keeps its own sorted array of the vectors.  A query opens a window
around its own place in each array and widens all windows step by step; vectors that fall
into enough windows at once are compared exactly.  Nothing is hashed to fixed buckets, so
a near vector is never lost to a bucket's edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 60
# Share of the projections in whose windows a vector must fall to be compared.
COLLISIONS = 0.8
_FIRST_WIDTH = 0.5
_WIDER = 1.25
_BLOCK_BYTES = 64 << 20
_FOUND = "query_id bigint, vec_id bigint, score double"


class SortedProjections:
    """One block of vectors, sorted once along every projection and then asked many times."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))
        places = ((vectors / self.norms[:, None]) @ self.axes).T
        self.order = places.argsort(axis=1, kind="stable")
        self.values = np.take_along_axis(places, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int, compared: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, ties to the smaller id, without the
        query's own row.  Windows widen until ``compared`` vectors, or all, are candidates."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.axes
        needed, width = int(np.ceil(COLLISIONS * PROJECTIONS)), _FIRST_WIDTH
        low = high = [int(np.searchsorted(v, c)) for v, c in zip(self.values, centre, strict=True)]
        hits = np.zeros(len(self.ids), np.int64)
        while True:
            wider_low = [int(np.searchsorted(v, c - width)) for v, c in zip(self.values, centre, strict=True)]
            wider_high = [int(np.searchsorted(v, c + width)) for v, c in zip(self.values, centre, strict=True)]
            new = [part for placed, a, b, c, d in zip(self.order, wider_low, low, high, wider_high, strict=True)
                   for part in (placed[a:b], placed[c:d])]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = wider_low, wider_high
            near = np.flatnonzero(hits >= needed)
            if len(near) >= min(compared, len(hits)):
                break
            width *= _WIDER
        near = near[self.ids[near] != query_id]
        scores = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """Sorted rows as stretches of one block, each either all vectors or all queries."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[name].cast(pa.int64()).to_numpy() for name in ("dimensions", "block", "asks")])
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *ends.tolist()], [*ends.tolist(), batch.num_rows], strict=True):
            dimensions, block, asks = keys[:, start].tolist()
            part = batch.slice(start, end - start)
            yield ((dimensions, block), bool(asks), part["vec_id"].to_numpy(),
                   part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding", compared: int = 1000, compared_share: float = 0.03) -> DataFrame:
    """The ``k`` vectors with the largest cosine for every row that ``is_query`` selects:
    query_id, rank from 1, vec_id and score.

    Vectors are indexed in blocks of bounded size.  Every vector moves once, to its block; the
    queries pass through each block in turn, so memory doesn't grow with their number.  In a block,
    a query is compared with at least ``compared`` vectors plus ``compared_share`` of them; a
    share of 1 compares all and makes the result exact.  Only vectors of equal length are compared.
    Rows without an id and vectors that are not ``usable`` take no part; repeated rows count as one.
    """
    rows = (vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.size(vector).alias("dimensions"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    # A row's index holds a place and a position for every projection.
    size = rows.agg(F.sum(8 * F.col("dimensions").cast("long") + 16 * PROJECTIONS)).first()[0] or 0
    blocks = max(1, -(-size // _BLOCK_BYTES))
    indexed = rows.select("vec_id", "vector", "dimensions", F.lit(False).alias("asks"),
                          F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block"))
    asking = rows.where("is_query").select("vec_id", "vector", "dimensions", F.lit(True).alias("asks"),
                                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for block, asks, ids, rows_of_block in _stretches(batches):
            if block != current:
                current, held, index = block, [], None
            if not asks:
                held.append((ids, rows_of_block))
                continue
            if index is None and held:
                index = SortedProjections(*(np.concatenate(part) for part in zip(*held, strict=True)))
                held = []
            if index is None:
                continue
            enough = k + 1 + compared + compared_share * len(index.ids)
            results = [index.search(query_id, query, k, enough)
                       for query_id, query in zip(ids, rows_of_block, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(near) for near, _ in results])),
                 pa.array(np.concatenate([near for near, _ in results])),
                 pa.array(np.concatenate([scores for _, scores in results]))], names=["query_id", "vec_id", "score"])

    pairs = (indexed.unionByName(asking).repartitionById(blocks, F.col("block"))
             .dropDuplicates(["dimensions", "block", "asks", "vec_id", "vector"])
             .sortWithinPartitions("dimensions", "block", "asks").mapInArrow(found, _FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
