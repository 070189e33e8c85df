"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled and spread evenly over the interval from 0 to 1.
Ordered by that fraction, all sources interleave in proportion to their size, so equal
cuts of the order give shards with equal counts and nearly equal shares of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import packed, piece, pieces_for, ranked, unpacked


def shard(docs: DataFrame, folder: str, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """The input rows with ``shard`` (from 0) and ``slot`` (from 0, without gaps, in each).

    Shards differ by one row at most; with fewer rows than shards some stay empty.  Equal
    input gives equal shards in every run.  Rows that are equal in all columns may swap
    places; a NULL source is a source of its own.  The rows are written below ``folder``
    once, so that only their keys are sorted.
    """
    spark = docs.sparkSession
    values = [F.col("row").getField(n) for n, kind in docs.dtypes if "map<" not in kind]
    packed(docs).select("row", F.monotonically_increasing_id().alias("key"), F.col("row").getField(source).alias("source"),
                        F.xxhash64(F.lit(seed), *values).alias("mixed"), F.xxhash64(F.lit(seed + 1), *values).alias("more")
                        ).write.parquet(f"{folder}/rows", compression="zstd")
    stored = spark.read.parquet(f"{folder}/rows")
    rows = stored.select("key", "source", "mixed", "more")
    total = rows.count()
    pieces = pieces_for(total)
    counts = rows.groupBy(F.col("source").alias("of_source")).agg(F.count("*").alias("in_source"))
    rows = ranked(rows, "rank", piece("mixed", pieces), ["mixed", "more"], within=["source"])
    rows = rows.join(counts, F.col("source").eqNullSafe(F.col("of_source")))
    # A source's rows up to a cut of the interval follow from its count alone.
    starts = (counts.select("in_source", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("cut"))
              .groupBy("cut").agg(F.sum(F.expr(f"(2 * in_source * cut + {pieces - 1}) div {2 * pieces}")).alias("start")))
    rows = rows.withColumns({"piece": F.expr(f"((2 * rank + 1) * {pieces}) div (2 * in_source)"),
                             "fraction": (F.col("rank") + 0.5) / F.col("in_source")})
    order = Window.partitionBy("piece").orderBy("fraction", "source")
    rows = rows.withColumn("inside", F.row_number().over(order) - 1).join(starts, F.col("piece") == F.col("cut"))
    places = rows.select("key", (F.col("start") + F.col("inside")).alias("place"))
    out = stored.select("row", "key").join(places, "key").withColumn(
        "shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
    return unpacked(out, shard=F.col("shard"),
                    slot=F.expr(f"place - (cast(shard as bigint) * {total} + {shards - 1}) div {shards}"))
