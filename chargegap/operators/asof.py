"""As-of lookups of small keyed series without emitting all target/series pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged(targets: DataFrame, target_col: str, series: DataFrame, key_col: str,
            value_cols: list[str]) -> DataFrame:
    t = targets.select(F.col(target_col).alias("_k"), F.lit(True).alias("_is_target"),
                       F.lit(None).cast(series.schema[key_col].dataType).alias("_sk"),
                       *[F.lit(None).cast(series.schema[v].dataType).alias(v) for v in value_cols])
    s = series.select(F.col(key_col).alias("_k"), F.lit(False).alias("_is_target"),
                      F.col(key_col).alias("_sk"), *value_cols)
    return t.unionByName(s)


def backward_asof(targets: DataFrame, target_col: str, series: DataFrame, key_col: str,
                  value_cols: list[str], key_alias: str | None = None) -> DataFrame:
    """For every target, the series row with the largest key at or before it.

    Targets and series are merged into one ordered stream; ``last(ignorenulls)``
    over the running frame carries the latest series row forward to each target.
    Series rows sort before targets of the same key, so an equal key matches.
    Meant for small ordered series (years, days); the stream is one window.
    """
    merged = _merged(targets, target_col, series, key_col, value_cols)
    w = (Window.orderBy(F.col("_k"), F.col("_is_target"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = merged.select(
        "_k", "_is_target",
        F.last("_sk", ignorenulls=True).over(w).alias(key_alias or key_col),
        *[F.last(F.when(F.col("_sk").isNotNull(), F.struct(v)), ignorenulls=True)
          .over(w)[v].alias(v) for v in value_cols])
    return carried.where("_is_target").drop("_is_target").withColumnRenamed("_k", target_col)


def nearest_key(targets: DataFrame, target_col: str, series: DataFrame, key_col: str,
                out_col: str) -> DataFrame:
    """For every target, the series key with the smallest absolute difference;
    on equal distance the smaller key wins.  NULL when the series is empty."""
    merged = _merged(targets, target_col, series, key_col, [])
    before = (Window.orderBy(F.col("_k"), F.col("_is_target"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = (Window.orderBy(F.col("_k"), F.col("_is_target").desc())
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    both = merged.select("_k", "_is_target",
                         F.last("_sk", ignorenulls=True).over(before).alias("_prev"),
                         F.first("_sk", ignorenulls=True).over(after).alias("_next"))
    k = F.col("_k")
    pick = (F.when(F.col("_prev").isNull(), F.col("_next"))
            .when(F.col("_next").isNull(), F.col("_prev"))
            .when((k - F.col("_prev")) <= (F.col("_next") - k), F.col("_prev"))
            .otherwise(F.col("_next")))
    return both.where("_is_target").select(k.alias(target_col), pick.alias(out_col))
