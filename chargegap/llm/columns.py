"""Helpers shared by the operators: packing input rows, keys for rows and texts,
and ranks over a whole table without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def packed(df: DataFrame) -> DataFrame:
    """One struct column ``row`` with all input columns, so that no name an operator
    adds can clash with a column of the input."""
    return df.select(F.struct("*").alias("row"))


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The input columns back from ``row``, followed by ``added``; an added column
    replaces an input column of the same name."""
    kept = [n for n in df.schema["row"].dataType.names
            if n.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col("row").getField(n).alias(n) for n in kept],
                     *[c.alias(n) for n, c in added.items()])


def key128(*cols: Column) -> Column:
    """Two independent 64-bit hashes of the values, as a struct to join and group on."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


# Rows that one task sorts at a time; the number of pieces follows the size of the input.
PIECE_ROWS = 50_000


def pieces_for(rows: int) -> int:
    return max(1, -(-rows // PIECE_ROWS))


def piece(mixed: str, pieces: int) -> Column:
    """The 64-bit hash ``mixed`` scaled to a number below ``pieces``; it rises with the hash."""
    return F.shiftright((F.shiftright(mixed, 33) + (1 << 30)) * pieces, 31)


def ranked(df: DataFrame, name: str, bucket: Column, order: Sequence[Column],
           within: Sequence[str] = (), size: Column | None = None) -> DataFrame:
    """Add the sum of ``size`` over all rows before this one (default: their number, so
    a rank from 0), over the whole table or within the ``within`` columns.

    ``bucket`` is a whole number that rises with ``order``.  Rows are ordered inside
    their bucket only; what precedes a bucket comes from the buckets' totals, so no task
    ever holds more than one bucket's rows.
    """
    size = F.lit(1) if size is None else size
    keys = [*within, "_bucket"]
    rows = df.withColumns({"_bucket": bucket, "_size": size.cast("long")})
    totals = rows.groupBy(*keys).agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_size", "_inside", "_start", "_bucket", *[f"_of_{k}" for k in keys]))
