"""Groups of nearly equal documents, by ProbMinHash signatures of their word shingles.

Every shingle is a Poisson process whose rate is its count in the text.  Its arrivals fall
on random slots, and each slot keeps the shingle that arrived first, so two texts agree on
a slot with the probability Jaccard similarity of their shingle counts (plain Jaccard if
no shingle repeats).  Texts that agree on all slots of a band are candidates; the
similarity of candidates is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected
from .columns import key128, packed, unpacked
from .words import mixed, run_hashes, slices, text_bytes, words_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 32
BAND_SLOTS = 6
_SLOTS = BANDS * BAND_SLOTS
# Standard errors of the share of equal slots: outside this margin, the signature decides.
_MARGIN = 4.5 * (SIMILARITY * (1 - SIMILARITY) / _SLOTS) ** 0.5
# Texts of a bucket are compared in tiles of two parts; a part has about so many texts and bytes.
_PART_TEXTS = 512
_PART_BYTES = 8 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle; a text of fewer words is one shingle."""
    words = words_of(texts)
    hashes, valid = run_hashes(words, SHINGLE)
    text = words.text[:len(hashes)][valid]
    hashes = hashes[valid]
    begins = np.searchsorted(words.text, np.arange(len(texts) + 1))
    for length in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(begins) == length)
        if len(short):
            whole, _ = run_hashes(words, length)
            text, hashes = np.r_[text, short], np.r_[hashes, whole[begins[short]]]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:len(text)])
    return text[first], hashes[first], np.diff(np.r_[first, len(text)])


def signatures(texts: pa.Array) -> np.ndarray:
    """The shingle that arrived first on each slot, for every text; 0 for texts without words."""
    text, hashes, count = shingles(texts)
    earliest = np.full(len(texts) * _SLOTS, np.inf)
    kept = np.zeros(len(texts) * _SLOTS, np.uint64)
    clock, drawn, many = np.zeros(len(text)), 0, 1
    while len(text):
        turns = np.arange(drawn + 1, drawn + many + 1, dtype=np.uint64) * _GOLDEN
        random = mixed(hashes[:, None] + turns)
        waits = -np.log((random >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / count[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        slot = text[:, None] * _SLOTS + (mixed(random ^ _GOLDEN) % np.uint64(_SLOTS)).astype(np.int64)
        np.minimum.at(earliest, slot.ravel(), times.ravel())
        won = earliest[slot] == times
        kept[slot[won]] = np.broadcast_to(hashes[:, None], slot.shape)[won]
        # A shingle is done once all slots of its text were taken before its next arrival.
        clock, drawn = times[:, -1], drawn + many
        active = clock < earliest.reshape(-1, _SLOTS).max(axis=1)[text]
        text, hashes, count, clock = text[active], hashes[active], count[active], clock[active]
        many = min(2 * many, 64) if drawn > 1 else 1
    return kept.reshape(-1, _SLOTS)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two texts, given as hashes and counts."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])] = a[1]
    y[np.searchsorted(every, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, side="right")
    below, above = np.r_[0, np.cumsum(x)][upto], y.sum() - np.r_[0, np.cumsum(y)][upto]
    shared = (x > 0) & (y > 0)
    # Rounded, so that 8 of 10 equal shingles are 0.8 and not a little less.
    return round(float((1 / (below[shared] / x[shared] + above[shared] / y[shared])).sum()), 12)


def _signed(texts: DataFrame) -> DataFrame:
    """Band hashes, a short form of the signature and the bytes of each row (key, id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = signatures(part.column("text"))
                bands = found.reshape(-1, BANDS, BAND_SLOTS)
                total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for i in range(BAND_SLOTS):
                    total = mixed(total * _GOLDEN + bands[:, :, i])
                has_words = found.any(axis=1)
                bands = [t if ok else [] for t, ok in zip(total.view(np.int64).tolist(), has_words, strict=True)]
                short = (found & np.uint64(0xFFFF)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("id"), pa.array(bands, pa.list_(pa.int64())),
                     pa.array([s.tobytes() for s in short], pa.binary()),
                     pa.array(np.diff(text_bytes(part.column("text"))[1]))], ["key", "id", "bands", "signature", "bytes"])

    kinds = {n: texts.schema[n].dataType.simpleString() for n in ("key", "id")}
    return texts.mapInArrow(rows, f"key {kinds['key']}, id {kinds['id']}, bands array<bigint>, signature binary, bytes bigint")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``column`` of both nodes of each pair (a, b)."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs


def _estimated(pairs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, _SLOTS)
                    for c in ("of_a", "of_b"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array((a == b).mean(axis=1))], ["a", "b", "similarity"])

    return pairs.mapInArrow(rows, "a bigint, b bigint, similarity double")


def _exact(pairs: DataFrame) -> DataFrame:
    def one(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        text, hashes, count = shingles(texts)
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        return [(hashes[i:j], count[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "of_a"):
                found = [similarity(a, b) for a, b in zip(one(part.column("of_a")), one(part.column("of_b")), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found, pa.float64())],
                                                 ["a", "b", "similarity"])

    return pairs.mapInArrow(rows, "a bigint, b bigint, similarity double")


def _checked(pairs: DataFrame, texts: DataFrame, contents: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose similarity is large enough.  Only pairs that their signatures
    leave in doubt need the texts."""
    read = pairs.sparkSession.read
    _estimated(_with_both(pairs, texts, "signature")).where(
        F.col("similarity") >= SIMILARITY - _MARGIN).write.parquet(f"{folder}/estimated")
    estimated = read.parquet(f"{folder}/estimated")
    unsure = F.col("similarity") <= SIMILARITY + _MARGIN
    estimated.where(unsure).select("a", "b").write.parquet(f"{folder}/unsure")
    exact = _exact(_with_both(read.parquet(f"{folder}/unsure"), contents, "text"))
    estimated.where(~unsure).union(exact.where(F.col("similarity") >= SIMILARITY)).select("a", "b").write.parquet(
        f"{folder}/links")
    return read.parquet(f"{folder}/links")


def joining_links(texts: pa.Array, components: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all components with a link between them.

    Texts of the most frequent component are compared with the others only.  The overlap of
    two texts, the sum of the smaller shares of each shingle, gives their similarity if no
    shingle repeats; otherwise it bounds it from both sides, and the rest is computed.
    """
    text, hashes, count = shingles(texts)
    codes = np.unique(hashes, return_inverse=True)[1]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    total, distinct = np.add.reduceat(count, cuts[:-1]), np.diff(cuts)
    share, repeats = count / total[text], total > distinct
    components = np.unique(components, return_inverse=True)[1]
    looked_up, links = np.zeros(len(codes)), []
    for i in np.flatnonzero(components != np.bincount(components).argmax()):
        own = slice(cuts[i], cuts[i + 1])
        looked_up[codes[own]] = share[own]
        overlap = np.add.reduceat(np.minimum(looked_up[codes], share), cuts[:-1])
        looked_up[codes[own]] = 0
        equal = np.rint(overlap * np.maximum(distinct, distinct[i]))
        near = equal / (distinct + distinct[i] - equal) >= SIMILARITY
        repeated = repeats | repeats[i]
        near[repeated] = overlap[repeated] >= SIMILARITY - 1e-9
        for j in np.flatnonzero(near & (components != components[i])):
            if components[j] == components[i]:
                continue
            if repeated[j] and overlap[j] / (2 - overlap[j]) < SIMILARITY + 1e-9:
                other = slice(cuts[j], cuts[j + 1])
                if similarity((hashes[own], count[own]), (hashes[other], count[other])) < SIMILARITY:
                    continue
            links.append((i, j))
            components[components == components[j]] = components[i]
    return links


def _compared(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (a, b) between components, from comparing all texts that share a bucket.

    Members are (bucket, largest, inner, outer, node, component).  Texts of the bucket's largest
    component are cut into ``inner`` parts, all others into ``outer`` parts.  A task holds two
    parts, of which one at least is an outer one: so a large group of copies is read once for
    each part of the texts outside it, not once for each part of its own.
    """
    def rows(tile: pa.Table) -> pa.Table:
        node = tile.column("node").to_numpy()
        found = joining_links(tile.column("text").combine_chunks(), tile.column("component").to_numpy())
        found = node[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    zero = F.lit(0).cast("long")
    tile = lambda outer, other: F.struct(outer.alias("outer"), other.alias("other"))
    outer_parts, inner_parts = F.sequence(zero, F.col("outer") - 1), F.sequence(zero, F.col("inner") - 1)
    own_inner, own = F.pmod(F.xxhash64("node"), F.col("inner")), F.pmod(F.xxhash64("node"), F.col("outer"))
    # Pairs of outer parts have a negative second number.
    with_outer = F.transform(F.filter(outer_parts, lambda i: i != own), lambda i: tile(F.least(i, own), -1 - F.greatest(i, own)))
    tiles = members.select("bucket", "node", "component", F.explode(
        F.when(F.col("component") == F.col("largest"), F.transform(outer_parts, lambda i: tile(i, own_inner)))
        .otherwise(F.concat(F.transform(inner_parts, lambda j: tile(own, j)), with_outer))).alias("tile"))
    return tiles.join(contents, "node").groupBy("bucket", "tile").applyInArrow(rows, "a bigint, b bigint")


def _groups(texts: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Component of every node of ``texts`` (key, id, node, bands, signature, bytes) that has a link.

    First all texts of a bucket are compared with its most central one, whose own buckets
    have the most members: mostly the original that the others were copied from.  Only
    buckets that still hold several components are then compared in full.
    """
    read = texts.sparkSession.read
    buckets = texts.select(F.explode("bands").alias("bucket"), "node", "bytes")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets.join(shared, "bucket").write.parquet(f"{folder}/members")
    members = read.parquet(f"{folder}/members")
    central = members.groupBy("node").agg(F.sum("members").alias("centrality"))
    # Only texts that share a bucket can be needed again.
    (rows.join(texts.select("key", "id", "node").join(central, "node"), ["key", "id"])
     .groupBy("key", "id", "node").agg(F.first("text").alias("text")).select("node", "text")
     .write.parquet(f"{folder}/contents", compression="zstd"))
    contents = read.parquet(f"{folder}/contents")

    leaders = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("centrality", "node")).alias("leader"))
    pairs = members.join(leaders, "bucket").where("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = _checked(pairs, texts, contents, f"{folder}/central")
    groups = connected(links, f"{folder}/central/components")

    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    same_members = ["size", "one", "two"]
    parts = lambda size, used: F.greatest(F.ceil(size / _PART_TEXTS), F.ceil(used / _PART_BYTES))
    components = placed.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("one"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("two"))
    open_buckets = (components.groupBy("bucket").agg(
        F.sum("size").alias("size"), F.sum("bytes").alias("bytes"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"),
        F.max(F.struct("size", "component", "bytes")).alias("top"))
        .where(F.col("size") > F.col("top.size")).dropDuplicates(same_members)
        .select("bucket", F.col("top.component").alias("largest"), parts(F.col("top.size"), F.col("top.bytes")).alias("inner"),
                parts(F.col("size") - F.col("top.size"), F.col("bytes") - F.col("top.bytes")).alias("outer")))
    _compared(placed.join(open_buckets, "bucket"), contents).write.parquet(f"{folder}/compared")
    return connected(read.parquet(f"{folder}/compared").union(groups), f"{folder}/components")


def _grouped(docs: DataFrame, folder: str, text: str, doc_id: str) -> DataFrame:
    """Columns row, member (id and key of the text), group (the smallest member of its group)
    and group_size; the last three are NULL where the text is NULL.

    Members are told apart by id and text, so documents without an id, or with one that
    another text has too, stay documents of their own.
    """
    spark = docs.sparkSession
    rows = packed(docs).select("row", F.col("row").getField(doc_id).alias("id"), F.col("row").getField(text).alias("text"))
    # A struct, since joins never match a bare NULL.
    rows = rows.withColumns({"key": key128(F.col("text")), "id": F.struct("id")})
    _signed(rows.where("text is not null").select("key", "id", "text")).write.parquet(f"{folder}/signed")
    (spark.read.parquet(f"{folder}/signed").groupBy("key")
     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
          F.first("signature").alias("signature"), F.first("bytes").alias("bytes"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    groups = _groups(texts, rows.select("key", "id", "text"), f"{folder}/groups")
    member = texts.select("key", "node", "id", "copies").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    total = member.groupBy("component").agg(F.min(F.struct("id", "key")).alias("group"), F.sum("copies").alias("group_size"))
    member = member.join(total, "component").select(F.col("key").alias("of_key"), "group", "group_size")
    known = F.col("text").isNotNull()
    return rows.select("row", F.when(known, F.struct("id", "key")).alias("member"), F.when(known, F.col("key")).alias("key")).join(
        member, F.col("key") == F.col("of_key"), "left").select("row", "member", "group", "group_size")


def find_near_duplicates(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The input rows with ``group_id``, the smallest doc_id of their group, and ``group_size``.

    Texts with a similarity of 0.8 or more are linked, and linked texts form a group.  Equal
    texts are always in one group, also without words; a NULL text is a group of its own.
    A NULL doc_id counts as the smallest.  Copies are compared once, however many there are.
    """
    out = _grouped(docs, folder, text, doc_id)
    return unpacked(out, group_id=F.when(F.col("group").isNull(), F.col("row").getField(doc_id)).otherwise(F.col("group.id.id")),
                    group_size=F.coalesce("group_size", F.lit(1)))


def drop_near_duplicates(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each group, that with the smallest doc_id, and every row without a text."""
    kept = _grouped(docs, folder, text, doc_id).where(F.col("member") == F.col("group")).dropDuplicates(["group"])
    return kept.select("row").union(packed(docs).where(F.col("row").getField(text).isNull())).select("row.*")
