"""Keep one row per key: the one that sorts last on a list of ordering columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group): the row
    whose ``order`` columns are greatest, compared left to right with NULL lowest.
    Remaining ties are broken by the other columns, so the result is deterministic
    and exact repeats collapse.

    Implemented as a ``max`` over a struct in a grouped aggregate rather than a
    ``row_number`` window: the aggregate runs a partial (map-side) step, so a hot
    key -- including the NULL-key group -- is reduced to one row per input
    partition before the shuffle instead of landing whole in one task.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    out = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return out.select(*[F.col(k) for k in keys],
                      *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)
