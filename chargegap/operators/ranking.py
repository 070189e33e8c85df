"""Ordered ranks and top-n, with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` column following ``order`` (within ``partition_by``).

    Used on aggregated tables (state, city, region or year grain); the order must
    end with the row key so that the rank is deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``row_number`` followed by ``rank <= n`` is planned with a per-partition
    group limit, so only ``n`` rows per input partition reach the final sort.
    """
    return ordered_rank(df, order, rank_col).where(F.col(rank_col) <= n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group with their 1-based rank in the group."""
    return ordered_rank(df, order, rank_col, partition_by=group).where(F.col(rank_col) <= n)
