"""Model build: publish the staging views and replace the mart tables in
lineage order, optionally only a selected subset."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .models import ALL_MODELS, MART_MODELS, STAGING_MODELS, UPSTREAM, Models

# Marts that are re-aggregations of the shared station rollup.
CUBE_MARTS = ("stations_by_state", "stations_by_city", "stations_over_time")


def _depth(name: str) -> int:
    return 1 + max((_depth(u) for u in UPSTREAM[name]), default=-1)


def stations_built(warehouse: Warehouse) -> bool:
    """Whether the last mart was built from the current version of the station table."""
    stations, built = warehouse.current("raw", "station_loaded"), warehouse.current("analytics", MART_MODELS[-1])
    return stations is not None and built is not None and built.label == str(stations.number)


def build_models(spark: SparkSession, models: Models, warehouse: Warehouse,
                 select: Sequence[str] | None = None) -> DataFrame:
    """Build the models (all nine, or ``select``) and return (model, row_count).

    Staging models are published as temporary views.  Marts are written to the
    analytics layer, replacing the previous table, and downstream marts read the
    written upstream tables.  When a model is not selected its current result is
    used: the written table if there is one, otherwise its definition.

    The state, city and yearly marts come from one shared station rollup that is
    written to the curated layer, so the station rows are deduplicated once per
    build rather than once per mart.  Marts are labelled with the number of the
    warehouse's station table at the time.
    """
    unknown = set(select or ()) - set(ALL_MODELS)
    if unknown:
        raise ValueError(f"unknown models: {sorted(unknown)}")
    order = [m for m in ALL_MODELS if select is None or m in select]  # lineage order
    stations = warehouse.current("raw", "station_loaded")
    label = str(stations.number) if stations else ""
    for name in MART_MODELS:
        if name not in order and warehouse.exists("analytics", name):
            models.overrides[name] = warehouse.read("analytics", name)

    if any(m in order for m in CUBE_MARTS):
        models.overrides["station_cube"] = warehouse.replace(
            models.get("station_cube"), "curated", "station_cube", label)

    def publish(name: str) -> None:
        if name in STAGING_MODELS:
            models.get(name).createOrReplaceTempView(name)
            models.overrides[name] = spark.table(name)
        else:
            models.overrides[name] = warehouse.replace(models.get(name), "analytics", name, label)

    # Models of the same lineage depth read nothing from each other, so their
    # writes run as concurrent Spark jobs.
    for depth in sorted({_depth(n) for n in order}):
        level = [n for n in order if _depth(n) == depth]
        with ThreadPoolExecutor(max_workers=max(1, len(level))) as pool:
            list(pool.map(publish, level))

    counts = [spark.createDataFrame([], "model string, row_count bigint")]
    for name in order:
        if name == "stg_stations" and "station_cube" in models.overrides:
            rows = models.overrides["station_cube"].agg(F.sum("n"))
        else:
            rows = models.overrides[name].agg(F.count(F.lit(1)))
        counts.append(rows.select(F.lit(name).alias("model"),
                                  F.coalesce(F.col(rows.columns[0]), F.lit(0))
                                  .cast("bigint").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
