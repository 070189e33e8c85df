"""From landed snapshots to the published dashboard, run by run on one lasting warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from . import export, insights
from .build import build_models, stations_built
from .loaders import applied_snapshots, apply_snapshot, undo_snapshot
from .loads import landed_files, rows_of_files
from .models import MART_MODELS, Models

_RUNS = ("snapshot_file string, snapshot_date date, applied boolean, published boolean, station_rows bigint, "
         "total_stations bigint, total_ev_registrations bigint")


def stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The six marts as last built, and the headline figures from them."""
    marts = {name: warehouse.read("analytics", name) for name in MART_MODELS}
    return marts | {"national_kpis": insights.national_kpis(marts["adoption_vs_infrastructure"])}


def rebuild(warehouse: Warehouse, as_of_year: int | None = None) -> None:
    """Build all models from the warehouse's own tables."""
    build_models(warehouse.spark, Models.from_warehouse(warehouse, as_of_year=as_of_year), warehouse)


def publish(warehouse: Warehouse, published: str) -> DataFrame:
    """Export the stored marts and replace the published copy if a dataset differs; returns the
    records added and removed."""
    exported = f"{warehouse.root}/exports/{uuid.uuid4().hex}"
    export.dashboard_export(stored_marts(warehouse), exported)
    return export.publish_if_changed(warehouse.spark, exported, published)


def run_snapshots(landing: DataFrame, warehouse: Warehouse, published: str, as_of_year: int | None = None) -> DataFrame:
    """One run for each landed snapshot file, in landing order: apply it, rebuild and publish.
    Returns a row per run with the headline figures published afterwards.  A snapshot that is
    not newer than the applied one changes nothing, unless an earlier run stopped before the
    models were built."""
    spark, runs, figures = warehouse.spark, [], (None, None)
    for file in sorted(landed_files(landing), key=lambda f: (f.landed_at, f.name)):
        applied = apply_snapshot(warehouse, rows_of_files(landing, [file.name]), file.date)
        changed = False
        if applied or (applied_snapshots(warehouse) and not stations_built(warehouse)):
            rebuild(warehouse, as_of_year)
            changed = not publish(warehouse, published).isEmpty()
        if changed or figures == (None, None):
            figures = _published_figures(warehouse, published)
        runs.append((file.name, file.date, applied, changed, warehouse.read("raw", "station_loaded").count(), *figures))
    return spark.createDataFrame(runs, _RUNS)


def _published_figures(warehouse: Warehouse, published: str) -> tuple[int | None, int | None]:
    if not export.is_published(warehouse.spark, published):
        return None, None
    kpis = export.read_exported(warehouse.spark, published, "kpis", "total_stations bigint, total_ev_registrations bigint")
    return tuple(kpis.first())


def roll_back(warehouse: Warehouse, published: str, date=None, as_of_year: int | None = None) -> DataFrame:
    """Undo the snapshot of ``date`` (by default the last one) and all later ones, rebuild every
    model and publish again.  Returns each state's stations before and after; without an
    earlier snapshot nothing changes."""
    before = warehouse.read("analytics", "stations_by_state")
    if undo_snapshot(warehouse, date):
        rebuild(warehouse, as_of_year)
        publish(warehouse, published)
    after = warehouse.read("analytics", "stations_by_state")
    both = before.select("state", F.col("total_stations").alias("before"), F.lit(0).alias("after")).union(
        after.select("state", F.lit(0), "total_stations"))
    return both.groupBy("state").agg(F.sum("before").alias("stations_before"), F.sum("after").alias("stations_after"))
