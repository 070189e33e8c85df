"""Remove passages that repeat across documents.

A text is cut into short lines: after about every third word, which the word's own hash
decides, so that equal passages are cut alike wherever they stand and without any punctuation.
Each line has a hash.  Where a rolling hash over two lines is smaller than those beside it, a
chunk of several lines starts; chunks found in more than one document show where passages
repeat.  There every run of ``min_words`` words that may touch the end of a passage is looked up
by its hash, which finds the passage to its last word.  What is cut was compared with the text
that stays, byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from .columns import key128, packed, unpacked

MIN_WORDS = 20
# Words a line has on average, and lines of a chunk.
LINE_WORDS = 3
CHUNK_LINES = 3
# Places that are sent to all tasks instead of shuffling the texts.
BROADCAST_BYTES = 96 << 20


def _words(text: str) -> Column:
    """A word ends at a blank or after a line break."""
    return F.split(F.replace(text, F.lit("\n"), F.lit("\n ")), " ")


def _text(words: Column) -> Column:
    return F.replace(F.array_join(words, " "), F.lit("\n "), F.lit("\n"))


def _places(first: Column, last: Column) -> Column:
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _chunks(rows: DataFrame) -> DataFrame:
    """One row for each chunk of a text: its number ``k``, first word, end and hash, where the chunks
    beside it begin (``first``) and end (``last``), and what tells those apart (``left``, ``right``)."""
    rows = rows.withColumn("hashes", F.transform(_words("text"), lambda w: F.xxhash64(w))).drop("text")
    ends = F.transform("hashes", lambda h, i: F.when(h % LINE_WORDS == 0, i + 1))
    rows = rows.withColumns({"ends": F.array_compact(ends), "size": F.size("hashes")})

    def line(s: Column, k: Column) -> Column:
        """Hash of the words from one end to the next; what precedes the first end is no line."""
        end = F.get("ends", k + 1)
        # The hash of a list is that of its members in turn, which saves copying most lines.
        short = [(end == s + n, F.xxhash64(*[F.get("hashes", s + i) for i in range(n)])) for n in range(1, 5)]
        whole = F.xxhash64(F.slice("hashes", s + 1, F.coalesce(end, F.col("size")) - s))
        return reduce(lambda other, case: F.when(case[0], case[1]).otherwise(other), reversed(short), whole)

    rows = rows.withColumn("lines", F.transform("ends", line))
    rows = rows.withColumn("rolling", F.transform("lines", lambda h, k: F.xxhash64(h, F.get("lines", k + 1)))).drop("lines")
    starts = F.transform("rolling", lambda r, k: F.when(
        (r < F.get("rolling", k - 1)) & (r <= F.get("rolling", k + 1)) & (k + CHUNK_LINES < F.size("ends")), k))
    rows = rows.withColumn("starts", F.array_compact(starts)).drop("rolling")
    # One row for each chunk before hashing: Spark compiles that, unlike functions of array elements.
    # Without "outer", Spark would first work out all of the above for a filter of its own.
    rows = rows.select("*", F.posexplode_outer("starts").alias("k", "line")).where("line IS NOT NULL")
    before, after = F.get("starts", F.col("k") - 1), F.get("starts", F.col("k") + 1)

    def content(line: Column) -> Column:
        at = F.get("ends", line)
        return F.xxhash64(F.slice("hashes", at + 1, F.get("ends", line + CHUNK_LINES) - at))

    def beside(line: Column) -> Column:
        # At either end of a text there is no neighbour, which differs from document to document.
        return F.hash(F.when(line.isNull(), F.xxhash64("key")).otherwise(content(line)))

    return rows.select(
        "key", "doc", "size", "k", content(F.col("line")).alias("hash"), F.get("ends", "line").alias("at"),
        F.get("ends", F.col("line") + CHUNK_LINES).alias("end"), F.coalesce(F.get("ends", before - 1), F.lit(0)).alias("first"),
        F.coalesce(F.get("ends", after + CHUNK_LINES), "size").alias("last"), beside(before).alias("left"), beside(after).alias("right"))


def _places_to_compare(chunks: DataFrame, folder: str, length: int) -> DataFrame:
    """For each text (``of_key``, ``of_doc``) the places of runs to compare: one for each chunk that
    other documents have too, and those that may begin or end a passage.  The latter are needed beside
    a chunk that no other document has, and in the first document with each chunk."""
    (chunks.groupBy("hash").agg(F.min("doc").alias("one"), F.max("doc").alias("other"),
                                *[f(side).alias(f"{f.__name__}_{side}") for side in ("left", "right") for f in (F.min, F.max)])
     .where("one != other").selectExpr("hash", "one", "min_left != max_left as differs_left", "min_right != max_right as differs_right")
     .write.parquet(f"{folder}/shared"))
    first = F.col("doc") == F.col("one")
    # Each hash comes once in the table of shared ones, so a task holds only its part of them.
    shared = chunks.sparkSession.read.parquet(f"{folder}/shared").hint("shuffle_hash")
    found = chunks.drop("left", "right").join(shared, "hash").groupBy("key", "doc").agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct(
            "k", "at", "end", "first", "last", (first & F.col("differs_left")).alias("left"),
            (first & F.col("differs_right")).alias("right")))).alias("shared"))

    def around(c: Column, i: Column) -> Column:
        before, after = F.get("shared", i - 1), F.get("shared", i + 1)
        begins = c["left"] | before.isNull() | (before["k"] != c["k"] - 1)
        ends = c["right"] | after.isNull() | (after["k"] != c["k"] + 1)
        return F.concat(
            F.when(begins, _places(c["first"], c["at"])).otherwise(F.array(c["at"])),
            F.when(ends, _places(c["end"] - length, c["last"] - length)).otherwise(F.array().cast("array<int>")),
            F.when(after["at"] - c["at"] > length, F.sequence(c["at"], after["at"], F.lit(length))).otherwise(
                F.array().cast("array<int>")))

    places = F.filter(F.array_distinct(F.flatten(F.transform("shared", around))),
                      lambda at: (at >= 0) & (at <= F.col("size") - length))
    return found.select(F.col("key").alias("of_key"), F.col("doc").alias("of_doc"), places.alias("places"))


def _run_hash(words: Column, last: Column) -> Column:
    """Hash of a run from its words but the last, and the last word itself."""
    return F.xxhash64(words, last)


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """Place and hash of the runs to look up.  The line break after a run's last word doesn't
    count."""
    # One row for each place before hashing: Spark compiles that, unlike functions of array elements.
    placed = rows.withColumn("words", _words("text")).select("key", "doc", "words", F.explode("places").alias("at"))
    return placed.select("key", "doc", "at", _run_hash(
        F.slice("words", F.col("at") + 1, length - 1), F.rtrim(F.get("words", F.col("at") + length - 1), F.lit("\n"))).alias("run"))


def _spans(places: str, length: int) -> Column:
    """First word and end of each stretch that the runs at the sorted ``places`` cover."""
    at = F.filter(places, lambda p, i: (i == 0) | (p - F.get(places, i - 1) >= length))
    last = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) - p >= length))
    return F.zip_with(at, last, lambda a, b: F.struct(a.alias("at"), (b + length).alias("end")))


def _matches(runs: DataFrame, length: int) -> DataFrame:
    """Stretches of each text whose runs have the hash of runs in other documents.  Those that lie in
    the same order and distance in ``keeper``, the first document with them, are one match;
    ``passage`` names the keeper's side of it."""
    # Dealt out once, both to find repeated runs and to join them.
    runs = runs.select("key", "doc", "at", "run").repartition("run")
    repeated = runs.groupBy("run").agg(F.min("doc").alias("keeper"), F.min_by("at", "doc").alias("kept_at"),
                                       F.min("key").alias("one"), F.max("key").alias("other")).where("one != other").drop("one", "other")
    found = runs.join(repeated.hint("shuffle_hash"), "run").groupBy("key", "doc", "keeper", (F.col("at") - F.col("kept_at")).alias("shift")).agg(
        F.sort_array(F.collect_list("at")).alias("places"))
    found = found.withColumn("spans", _spans("places", length)).drop("places")
    found = found.withColumn("kept", F.transform("spans", lambda s: F.struct(
        (s["at"] - F.col("shift")).alias("at"), (s["end"] - F.col("shift")).alias("end")))).drop("shift")
    return found.withColumn("passage", key128("keeper", "kept"))


def _equal_passages(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """The passages whose text is the same, byte for byte, in the keeper and all that match it."""
    sides = [F.struct(F.col(doc).alias("of_doc"), F.struct("passage", F.col(spans).alias("spans")).alias("side"))
             for doc, spans in (("doc", "spans"), ("keeper", "kept"))]
    # A keeper's side is read once, however many documents match it.
    wanted = (matches.where("doc != keeper").select(F.inline(F.array(*sides))).groupBy("of_doc")
              .agg(F.collect_set("side").alias("sides")))
    total = F.aggregate("sides", F.lit(0), lambda n, side: n + 2 * F.size(side["spans"]) + 12)
    rows = _with_places(rows, wanted, total, "inner", ["doc"]).withColumn("words", _words("text"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.rtrim(
            F.array_join(F.slice("words", s["at"] + 1, s["end"] - s["at"]), " "), F.lit("\n"))), " ")

    texts = rows.select(F.inline(F.transform("sides", lambda s: F.struct(s["passage"].alias("passage"), text(s["spans"]).alias("text")))))
    return texts.groupBy("passage").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("passage")


def _with_places(rows: DataFrame, places: DataFrame, size: Column, how: str, by: Sequence[str] = ("key", "doc")) -> DataFrame:
    """Join lists of places, of ``size`` numbers each, to the texts they belong to.  Short lists are
    broadcast, so that the texts stay where they are."""
    total = places.agg(F.sum(size)).first()[0] or 0
    return rows.join(F.broadcast(places) if 4 * total < BROADCAST_BYTES else places, [F.col(c) == F.col(f"of_{c}") for c in by], how)


def remove_repeated_passages(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """The input rows with repeated passages cut from the text, and repeated_words (found in
    other documents too) and removed_words.

    The document with the smallest doc_id keeps a passage.  Passages are found whole if a chunk
    lies inside, as in nearly all of 50 words or more; those under ``min_words`` words, such as
    a licence line, stay everywhere.  Passages are equal if their words and the white space
    between them are; a copy with other white space stays and does not keep the others.  Should
    different words have the same hash, they stay.  NULL and empty texts are returned as they are,
    and equal rows count as one document.
    """
    spark = docs.sparkSession
    rows = packed(docs).withColumns({"text": F.col("row").getField(text), "id": F.col("row").getField(doc_id)})
    rows = rows.withColumns({"key": F.xxhash64("id", "text"), "row": F.col("row").dropFields(f"`{text}`")})
    # A number for each document that rises with whole-numbered ids and tells repeated ones apart;
    # documents without an id come first.
    number = F.col("id") if isinstance(rows.schema["id"].dataType, IntegralType) else F.xxhash64("id")
    doc = F.when(F.col("id").isNull(), F.col("key").bitwiseOR(F.lit(-1 << 63))).otherwise(
        F.shiftleft(number.cast("long"), 20).bitwiseXOR(F.shiftrightunsigned("key", 44)))
    rows = rows.withColumn("doc", doc)
    texts = rows.select("key", "doc", "text")
    _chunks(texts).write.parquet(f"{folder}/chunks", compression="zstd")
    _places_to_compare(spark.read.parquet(f"{folder}/chunks"), folder, min_words).write.parquet(f"{folder}/places", compression="zstd")
    places = spark.read.parquet(f"{folder}/places")
    runs = _runs(_with_places(texts, places, F.size("places") + 12, "inner"), min_words)
    _matches(runs, min_words).write.parquet(f"{folder}/matches", compression="zstd")
    matches = spark.read.parquet(f"{folder}/matches")
    _equal_passages(texts, matches).write.parquet(f"{folder}/equal")
    equal = matches.where("doc != keeper").join(spark.read.parquet(f"{folder}/equal"), "passage", "left_semi")
    found = matches.where("doc = keeper").unionByName(equal).groupBy(F.col("key").alias("of_key"), F.col("doc").alias("of_doc")).agg(
        F.flatten(F.collect_list("spans")).alias("repeated"),
        F.flatten(F.collect_list(F.when(F.col("doc") != F.col("keeper"), F.col("spans")))).alias("removed"))
    covered = lambda spans: F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["end"] - 1))))
    found = found.select("of_key", "of_doc", F.size(covered("repeated")).cast("long").alias("repeated_words"), "removed")
    found.write.parquet(f"{folder}/found", compression="zstd")
    found = spark.read.parquet(f"{folder}/found")
    out = _with_places(rows, found, 2 * F.size("removed") + 12, "left").withColumn("cut", covered("removed"))
    # Only texts that lose words are cut into words again.
    out = out.withColumn("words", F.when(F.size("cut") > 0, _words("text")))
    left = F.array_except(_places(F.lit(0), F.size("words") - 1), "cut")
    clean = F.when(F.col("words").isNull(), F.col("text")).otherwise(
        _text(F.transform(left, lambda i: F.get("words", i))))
    return unpacked(out, **{text: clean, "repeated_words": F.coalesce("repeated_words", F.lit(0).cast("long")),
                            "removed_words": F.coalesce(F.size("cut"), F.lit(0)).cast("long")})
