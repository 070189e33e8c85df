"""Mix documents of several sources to target shares.

Each source's documents are put in random order and read, as often as its target asks,
as one stream that is cut into blocks.  A splitting tree deals the blocks to output
shards: every node halves its shards and draws, without replacement, the blocks that go
left, so each shard's counts per source follow a multivariate hypergeometric law and
every block is dealt exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import packed, piece, pieces_for, ranked, unpacked

SHARDS = 16
_BLOCKS_PER_SHARD = 32


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Columns source, source_size and target from the columns source and size.

    Sources, by code point and NULL last, take the ``weights`` in turn and share the size of
    all documents; none gets more than ``most_repeats`` times its own size, and what it
    cannot take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(F.col("source_size") * most_repeats).over(
        fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    # With the sources that fill first at their limit, the others share the rest; the share
    # per weight is largest when exactly the right ones are at their limit.
    share = (F.sum("source_size").over(everything) - capped) / left
    return (totals.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .select("source", "source_size", F.least(
                F.col("source_size") * float(most_repeats), F.col("share") * F.col("weight")).alias("target")))


def _dealt_blocks(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """The targets with ``block_words`` and ``shard_of``, the shard of each block of the source."""
    words = F.greatest(F.ceil(F.sum("target").over(Window.partitionBy()) / (shards * _BLOCKS_PER_SHARD)), F.lit(1))
    targets = targets.withColumn("block_words", words)
    last = F.floor(F.greatest(F.col("target") - 1, F.lit(0)) / F.col("block_words"))
    blocks = targets.select("source", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"),
                            F.lit(0).alias("first"), F.lit(shards).alias("width"))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("first", "width")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"),
                                                 "source", "block"))
        half = F.floor(F.col("width") / 2).cast("int")
        quota = F.round(F.count("*").over(node) * half / F.col("width"))
        blocks = blocks.withColumns({"half": half, "goes_left": drawn <= quota})
        blocks = blocks.select("source", "block",
                               F.when(F.col("goes_left"), F.col("first")).otherwise(F.col("first") + F.col("half")).alias("first"),
                               F.when(F.col("width") == 1, 1).when(F.col("goes_left"), F.col("half"))
                               .otherwise(F.col("width") - F.col("half")).alias("width"))
    dealt = blocks.groupBy(F.col("source").alias("of_source")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "first"))), lambda b: b["first"]).alias("shard_of"))
    return targets.join(dealt, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def plan_mix(sized: DataFrame, folder: str, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3,
             shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How often, and in which shards, the mix takes each row of ``sized`` (key, source, size,
    content).

    The random order depends on ``content`` alone, so reruns agree however the input is split.
    Adds source_size, target and ``shards``, an array with one shard per copy taken.  A source
    gives whole passes over its documents, then documents in random order up to its target.
    Where one does not fit, later documents in the same order that do fill the gap, and one
    more whose size comes nearest to what is left.  Documents are never cut, so a
    source with few documents can miss its target by half a document.  Documents without
    words follow their neighbours in the order and add nothing.
    """
    spark = sized.sparkSession
    targets = source_targets(sized, weights, most_repeats)
    _dealt_blocks(targets, shards, seed).write.parquet(f"{folder}/sources")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = spark.read.parquet(f"{folder}/sources").withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")).withColumnRenamed("source", "of_source")

    rows = sized.withColumns({"mixed": F.xxhash64(F.lit(seed), "content"),
                             "more": F.xxhash64(F.lit(seed + 1), "content")})
    pieces = pieces_for(sized.count())
    ranked(rows, "start", piece("mixed", pieces), ["mixed", "more"], within=["source"],
           size=F.col("size")).withColumn("piece", piece("mixed", pieces)).drop("mixed", "more", "content").write.parquet(
        f"{folder}/ordered")
    of_source = F.col("source").eqNullSafe(F.col("of_source"))
    rows = spark.read.parquet(f"{folder}/ordered").join(sources.select("of_source", "rest"), of_source).drop("of_source")
    end = F.col("start") + F.col("size")
    fits = end <= F.col("rest")

    def gap_after(rows: DataFrame, taken: Column, end: Column, rest: str, filled: str, gap: str) -> DataFrame:
        """Add the size that the ``taken`` rows of the source fill, and what they leave of ``rest``."""
        sums = rows.groupBy(F.col("source").alias("of_source")).agg(
            F.coalesce(F.max(F.when(taken, end)), F.lit(0)).alias(filled), F.max(rest).alias("_rest"))
        sums = sums.select("of_source", filled, (F.col("_rest") - F.col(filled)).alias(gap))
        return rows.join(sums, of_source).drop("of_source")

    rows = gap_after(rows, fits, end, "rest", "filled", "gap")
    small = ~fits & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    ranked(rows, "later_start", F.col("piece"), ["start", "size"], within=["source"],
           size=F.when(small, F.col("size")).otherwise(0)).drop("piece").write.parquet(f"{folder}/filled")
    rows = spark.read.parquet(f"{folder}/filled")
    later_end = F.col("later_start") + F.col("size")
    fills = small & (later_end <= F.col("gap"))
    rows = gap_after(rows, fills, later_end, "gap", "later_filled", "left")
    off = F.abs(F.col("size") - F.col("left"))
    extra = (rows.where(~fits & ~fills & (off < F.col("left"))).groupBy(F.col("source").alias("extra_source"))
             .agg(F.min(F.struct(off, "start")).getField("start").alias("extra_start")))
    rows = rows.join(extra, F.col("source").eqNullSafe(F.col("extra_source")), "left").join(sources.drop("rest"), of_source)
    one_more = ~fits & (F.col("start") == F.col("extra_start")) & (F.col("size") > 0)
    # Place in the stream of what the source gives: documents that fill the gap close up to the others.
    rows = rows.withColumn("place", F.when(fits, F.col("start")).when(fills, F.col("filled") + F.col("later_start"))
                           .when(one_more, F.col("filled") + F.col("later_filled")))
    # A document without words would also fit after the last pass.
    copies = F.least(F.col("passes") + F.when(F.col("place").isNotNull(), 1).otherwise(0), F.lit(most_repeats))
    block = lambda n: F.floor((n * F.col("source_size") + F.when(
        n == F.col("passes"), F.col("place")).otherwise(F.col("start"))) / F.col("block_words"))
    taken = F.transform(F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<bigint>")),
                        lambda n: F.get("shard_of", F.least(block(n), F.size("shard_of") - 1).cast("int")))
    return rows.select("key", "source", "size", "source_size", "target", taken.alias("shards"))


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, folder: str, text: str = "text", source: str = "source",
        weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3, shards: int = SHARDS,
        seed: int = 0) -> DataFrame:
    """The mixed rows, one per copy taken, with their ``mix_shard``; each shard in random order."""
    spark = docs.sparkSession
    packed(docs).select("row", F.monotonically_increasing_id().alias("key"),
                        F.col("row").getField(source).alias("source"),
                        count_words(F.col("row").getField(text)).alias("size"),
                        F.xxhash64(*[F.col("row").getField(n) for n, kind in docs.dtypes if "map<" not in kind])
                        .alias("content")).write.parquet(f"{folder}/rows", compression="zstd")
    rows = spark.read.parquet(f"{folder}/rows")
    plan = plan_mix(rows.select("key", "source", "size", "content"), folder, weights, most_repeats, shards, seed)
    drawn = rows.select("row", "key").join(plan.select("key", F.explode("shards").alias("shard")), "key")
    drawn = drawn.repartition("shard", F.pmod(F.xxhash64("key"), F.lit(64))).sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed + 2), "key"))
    return unpacked(drawn, mix_shard=F.col("shard"))
