"""Staging: cleaned, deduplicated rows of the three raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decode_status, flag_dc_fast, normalize_upper, trim_spaces
from ..operators import latest_per_key

STG_STATIONS_COLUMNS = [
    "station_id", "station_name", "city", "state", "zip", "latitude", "longitude",
    "level1_ports", "level2_ports", "dc_fast_ports", "has_dc_fast", "status", "open_date",
    "updated_at",
]


# Of station rows with equal load and update time, the greatest in these columns stays.  A
# model that needs only the first few columns leaves out the others and keeps the same rows.
TIE_ORDER = ["state", "status_code", "ev_level2_evse_num", "ev_dc_fast_num", "ev_connector_types",
             "open_date", "city", "zip", "ev_level1_evse_num", "station_name", "latitude", "longitude"]


def current_station_rows(station_loaded: DataFrame, through: str = TIE_ORDER[-1]) -> DataFrame:
    """The raw row kept for each station id: newest load, then newest source update (NULL
    oldest).  All NULL ids form one group and keep one row.  Columns after ``through`` in
    the tie order are neither read nor returned."""
    columns = TIE_ORDER[:TIE_ORDER.index(through) + 1]
    rows = station_loaded.select("station_id", "_ingested_at", "updated_at", *columns)
    return latest_per_key(rows, ["station_id"], ["_ingested_at", "updated_at"])


def stg_stations(station_loaded: DataFrame, through: str = TIE_ORDER[-1]) -> DataFrame:
    """Current station list: one row per station id with normalized city,
    zero-filled port counts, the DC-fast flag and a decoded status.  The state
    is left as stored.  ``through`` limits the columns as in ``current_station_rows``."""
    raw = current_station_rows(station_loaded, through)
    staged = {
        "station_id": F.col("station_id"), "station_name": F.col("station_name"),
        "city": normalize_upper("city"), "state": F.col("state"), "zip": F.col("zip"),
        "latitude": F.col("latitude"), "longitude": F.col("longitude"),
        "level1_ports": F.coalesce("ev_level1_evse_num", F.lit(0)),
        "level2_ports": F.coalesce("ev_level2_evse_num", F.lit(0)),
        "dc_fast_ports": F.coalesce("ev_dc_fast_num", F.lit(0)),
        "has_dc_fast": flag_dc_fast("ev_connector_types"), "status": decode_status("status_code"),
        "open_date": F.col("open_date"), "updated_at": F.col("updated_at"),
    }
    source = {"level1_ports": "ev_level1_evse_num"}
    return raw.select(*[c.alias(n) for n, c in staged.items()
                        if source.get(n, n) in raw.columns or n not in (*TIE_ORDER, *source)])


def normalized_registrations(registration_loaded: DataFrame) -> DataFrame:
    """Registration rows with trimmed, upper-cased state and vehicle type and a
    trimmed state name."""
    return registration_loaded.select(
        normalize_upper("state").alias("state"),
        trim_spaces("state_name").alias("state_name"),
        "year", "ev_count",
        normalize_upper("vehicle_type").alias("vehicle_type"),
        "_ingested_at")


def stg_registrations(registration_loaded: DataFrame, vehicle_type: str = "ALL") -> DataFrame:
    """One registration total per (state, year) from the rows that report all
    vehicle types; the newest load wins."""
    rows = normalized_registrations(registration_loaded).where(F.col("vehicle_type") == vehicle_type)
    latest = latest_per_key(rows.drop("vehicle_type"), ["state", "year"], ["_ingested_at"])
    return latest.select("state", "state_name", "year", "ev_count")


def stg_population(population_loaded: DataFrame) -> DataFrame:
    """Latest population per FIPS code: the newest vintage, then the newest load."""
    latest = latest_per_key(population_loaded, ["state_fips"], ["year", "_ingested_at"])
    return latest.select("state_fips", trim_spaces("state_name").alias("state_name"), "year",
                         "population")
