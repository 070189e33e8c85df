"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node of the component of every node in ``edges`` (a, b): columns node and
    component.  Nodes are whole numbers.

    Alternates two steps that hang each node's neighbours on its smallest neighbour: first
    the larger ones, then the others.  Both reduce a node's neighbours to one minimum before
    anything is joined, and every step is written below ``folder``, so a lost executor
    costs one step.
    """
    spark = edges.sparkSession
    now, before, step = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None, 0
    while True:
        now.write.parquet(f"{folder}/step-{step}")
        now = spark.read.parquet(f"{folder}/step-{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        larger = (both.join(least, F.col("a") == F.col("of")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        now = (larger.join(least, F.col("a") == F.col("of"))
               .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                       F.col("least").alias("b")).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
