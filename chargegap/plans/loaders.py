"""Load steps that write the warehouse: each validates its batch and replaces its
table, whole or by year.  The station table's versions are labelled with the date of
their snapshot, so that table and date change together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import STATION_TEXT_COLUMNS
from ..sources.warehouse import Version, Warehouse
from .build import build_models
from .loads import (census_load_report, files_of_day, landed_files, newest_date, population_history,
                    registration_history, rows_of_files, snapshot_date, strict_registration_batch, type_station_rows,
                    typed_snapshot, utc_now)
from .models import Models
from .quality import registration_load_rejects


class EmptyBatchError(RuntimeError):
    """A load found no rows; the table is left as it was."""


def applied_snapshots(warehouse: Warehouse) -> list[Version]:
    """The versions of the station table that hold a snapshot, oldest first.  A snapshot
    undoes those with its own or a later date, and so does an earlier version once restored."""
    applied: list[Version] = []
    for v in warehouse.versions("raw", "station_loaded"):
        applied = [a for a in applied if a.label < v.label] + ([v] if v.label else [])
    return applied


def apply_snapshot(warehouse: Warehouse, rows: DataFrame, date: _dt.date | None,
                   ingested_at: _dt.datetime | None = None) -> bool:
    """Replace the station table with the landed ``rows`` of one snapshot.  False, and nothing
    changes, if its date is missing or not later than the last applied one, or if no row is an
    electric US station."""
    applied = applied_snapshots(warehouse)
    if date is None or (applied and date.isoformat() <= applied[-1].label):
        return False
    typed = typed_snapshot(rows, ingested_at)
    if typed.isEmpty():
        return False
    warehouse.create_layers()
    warehouse.replace(typed, "raw", "station_loaded", label=date.isoformat())
    return True


def undo_snapshot(warehouse: Warehouse, date: _dt.date | None = None) -> bool:
    """Return the station table to the last snapshot before ``date`` (by default the one applied
    last), which undoes all later ones.  A corrected file for an undone date can be applied
    afterwards.  False, and nothing changes, if there is no earlier snapshot."""
    applied = applied_snapshots(warehouse)
    if not applied:
        return False
    earlier = [v for v in applied if v.label < (date.isoformat() if date else applied[-1].label)]
    if not earlier or earlier[-1] == applied[-1]:
        return False
    warehouse.restore("raw", "station_loaded", earlier[-1])
    return True


def load_station_snapshot(spark: SparkSession, landing: DataFrame, warehouse: Warehouse,
                          registration_loaded: DataFrame | None = None,
                          population_loaded: DataFrame | None = None,
                          state_geography: DataFrame | None = None,
                          ingested_at: _dt.datetime | None = None, allow_empty: bool = False,
                          as_of_year: int | None = None) -> DataFrame:
    """Replace the station table with the newest landed snapshot, then rebuild
    the models when the other inputs are given.  Returns the station table."""
    warehouse.create_layers()
    files = landed_files(landing)
    newest = newest_date(files)
    batch = typed_snapshot(rows_of_files(landing, files_of_day(files, newest)), ingested_at)
    if not allow_empty and batch.isEmpty():
        raise EmptyBatchError("the newest snapshot holds no US electric stations; "
                              "the station table was left unchanged")
    stations = warehouse.replace(batch, "raw", "station_loaded", label=newest.isoformat() if newest else "")
    if registration_loaded is not None and population_loaded is not None \
            and state_geography is not None:
        models = Models(stations, registration_loaded, population_loaded, state_geography,
                        as_of_year=as_of_year)
        build_models(spark, models, warehouse)
    return stations


def load_station_texts(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the archive of landed station texts, every value as its file has it."""
    return warehouse.replace(landing.select("snapshot_file", *STATION_TEXT_COLUMNS), "raw", "station_texts")


def load_station_archive(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the archive of dated snapshots: all landed rows, typed as in a daily load, with the
    date in their file's name."""
    dated = landing.withColumn("snapshot_date", snapshot_date("snapshot_file"))
    return warehouse.replace(type_station_rows(dated, utc_now(), "snapshot_date").drop("_ingested_at"), "raw",
                             "station_archive")


def load_registration_history(landing: DataFrame, warehouse: Warehouse,
                              ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Apply every landed registration file; each year present in the result
    replaces that year of the table, other years stay.  Files that break the
    strict rules load nothing and are reported in ``registration_load_report``."""
    warehouse.create_layers()
    warehouse.replace(registration_load_rejects(landing), "raw", "registration_load_report")
    return warehouse.replace_years(registration_history(landing, ingested_at), "raw", "registration_loaded")


def load_registration_file(batch: DataFrame, warehouse: Warehouse,
                           ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Load one landed registration file strictly: a malformed row fails the
    whole file with an error and the table is left as it was; a good file
    replaces the years it contains."""
    warehouse.create_layers()
    return warehouse.replace_years(strict_registration_batch(batch, ingested_at), "raw", "registration_loaded")


def load_population_history(census_landing: DataFrame, warehouse: Warehouse,
                            ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Apply every census response; each loaded vintage replaces its year.
    Responses that cannot load are reported in ``census_load_report``."""
    warehouse.create_layers()
    warehouse.replace(census_load_report(census_landing), "raw", "census_load_report")
    return warehouse.replace_years(population_history(census_landing, ingested_at), "raw", "population_loaded")


def load_geography(geography: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the state geography dimension whole (FIPS codes stay text)."""
    return warehouse.replace(geography, "curated", "state_geography")
