"""Multiset difference of two DataFrames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(new: DataFrame, old: DataFrame, columns: list[str] | None = None,
                  change_col: str = "change", copies_col: str = "copies") -> DataFrame:
    """Rows whose number of copies differs between ``new`` and ``old``.

    Each distinct row (NULL equal to NULL) gets ``change`` 'added' when it has more
    copies in ``new`` and 'removed' when it has more in ``old``; ``copies`` is the
    absolute difference.  One grouped aggregate over the union: both sides are
    pre-aggregated map-side and shuffled once, instead of two ``exceptAll`` passes.
    """
    cols = columns or new.columns
    signed = (new.select(*cols, F.lit(1).alias("_n"))
              .unionByName(old.select(*cols, F.lit(-1).alias("_n"))))
    net = signed.groupBy(*cols).agg(F.sum("_n").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias(change_col),
        *cols,
        F.abs(F.col("_net")).cast("bigint").alias(copies_col))
