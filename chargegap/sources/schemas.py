"""Explicit schemas for every raw and landing table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType(), DateType()

# Text columns of one station CSV record, in file order.
STATION_TEXT_COLUMNS = [
    "id", "station_name", "city", "state", "zip", "latitude", "longitude",
    "ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_count", "ev_connector_types",
    "status_code", "open_date", "updated_at", "fuel_type_code", "country",
]

# Source scope of the station feed: electric stations in the US.
STATION_FUEL = "ELEC"
STATION_COUNTRY = "US"

STATION_LANDING = _schema(("snapshot_file", S), ("landed_at", TS),
                          *[(c, S) for c in STATION_TEXT_COLUMNS])

STATION_LOADED = _schema(
    ("station_id", L), ("station_name", S), ("city", S), ("state", S), ("zip", S),
    ("latitude", D), ("longitude", D), ("ev_level1_evse_num", L), ("ev_level2_evse_num", L),
    ("ev_dc_fast_num", L), ("ev_connector_types", ArrayType(S, True)), ("status_code", S),
    ("open_date", DT), ("updated_at", TS), ("_ingested_at", TS))

REGISTRATION_TEXT_COLUMNS = ["state", "state_name", "year", "ev_count", "vehicle_type"]

REGISTRATION_LANDING = _schema(("file_name", S), ("landed_at", TS),
                               *[(c, S) for c in REGISTRATION_TEXT_COLUMNS])

REGISTRATION_LOADED = _schema(("state", S), ("state_name", S), ("year", I), ("ev_count", L),
                              ("vehicle_type", S), ("_ingested_at", TS))

CENSUS_LANDING = _schema(("vintage_year", I), ("fetched_at", TS), ("http_status", I), ("body", S))

POPULATION_LOADED = _schema(("state_fips", S), ("state_name", S), ("year", I), ("population", L),
                            ("_ingested_at", TS))

CITY_POPULATION = _schema(("state", S), ("city", S), ("year", I), ("population", L))

STATE_GEOGRAPHY = _schema(("state", S), ("state_name", S), ("state_fips", S), ("region", S),
                          ("area_sq_miles", L))

SOURCE_CHECKS = _schema(("checked_at", TS), ("http_status", I), ("body", S))

TABLES: dict[str, StructType] = {
    "station_landing": STATION_LANDING,
    "station_loaded": STATION_LOADED,
    "registration_landing": REGISTRATION_LANDING,
    "registration_loaded": REGISTRATION_LOADED,
    "census_landing": CENSUS_LANDING,
    "population_loaded": POPULATION_LOADED,
    "city_population": CITY_POPULATION,
    "state_geography": STATE_GEOGRAPHY,
    "source_checks": SOURCE_CHECKS,
}
