"""The model graph: staging views and marts over the raw tables, built lazily in
lineage order.  Each model is a DataFrame function of the models it reads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from . import marts, staging

STAGING_MODELS = ("stg_stations", "stg_registrations", "stg_population")
MART_MODELS = ("stations_by_state", "stations_by_city", "stations_over_time", "station_density",
               "adoption_vs_infrastructure", "stations_by_region")
ALL_MODELS = STAGING_MODELS + MART_MODELS

# Models each model reads, for lineage-ordered builds.
UPSTREAM = {
    "stg_stations": (), "stg_registrations": (), "stg_population": (),
    "stations_by_state": ("stg_stations",),
    "stations_by_city": ("stg_stations",),
    "stations_over_time": ("stg_stations",),
    "station_density": ("stations_by_state", "stg_population"),
    "adoption_vs_infrastructure": ("station_density", "stg_registrations"),
    "stations_by_region": ("adoption_vs_infrastructure",),
}


class Models:
    """Lazily built models over four input DataFrames.

    ``overrides`` lets a caller substitute an already materialized model (for
    example a mart read back from the warehouse) so downstream models reuse it.
    """

    def __init__(self, station_loaded: DataFrame, registration_loaded: DataFrame | None = None,
                 population_loaded: DataFrame | None = None, state_geography: DataFrame | None = None,
                 registration_year: int = 2024, as_of_year: int | None = None):
        self.station_loaded = station_loaded
        self.registration_loaded = registration_loaded
        self.population_loaded = population_loaded
        self.state_geography = state_geography
        self.registration_year = registration_year
        self.as_of_year = as_of_year if as_of_year is not None else _dt.date.today().year
        self.overrides: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, **params) -> "Models":
        return cls(read_table(spark, root, "station_loaded"),
                   read_table(spark, root, "registration_loaded"),
                   read_table(spark, root, "population_loaded"),
                   read_table(spark, root, "state_geography"), **params)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, **params) -> "Models":
        return cls(*[warehouse.read("raw", n) for n in ("station_loaded", "registration_loaded", "population_loaded")],
                   warehouse.read("curated", "state_geography"), **params)

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return getattr(self, f"_build_{name}")()

    def stations(self, through: str) -> DataFrame:
        """``stg_stations`` with the columns up to ``through`` only, unless it was built already."""
        return self.overrides.get("stg_stations") or staging.stg_stations(self.station_loaded, through)

    def _build_stg_stations(self) -> DataFrame:
        return staging.stg_stations(self.station_loaded)

    def _build_stg_registrations(self) -> DataFrame:
        return staging.stg_registrations(self.registration_loaded)

    def _build_stg_population(self) -> DataFrame:
        return staging.stg_population(self.population_loaded)

    def _build_stations_by_state(self) -> DataFrame:
        if "station_cube" in self.overrides:
            return marts.stations_by_state_from_cube(self.overrides["station_cube"])
        return marts.stations_by_state(self.stations("open_date"))

    def _build_stations_by_city(self) -> DataFrame:
        if "station_cube" in self.overrides:
            return marts.stations_by_city_from_cube(self.overrides["station_cube"])
        return marts.stations_by_city(self.stations("city"))

    def _build_stations_over_time(self) -> DataFrame:
        if "station_cube" in self.overrides:
            return marts.stations_over_time_from_cube(self.overrides["station_cube"],
                                                      self.as_of_year)
        return marts.stations_over_time(self.stations("open_date"), self.as_of_year)

    def _build_station_cube(self) -> DataFrame:
        return marts.station_cube(self.stations("city"))

    def _build_station_density(self) -> DataFrame:
        return marts.station_density(self.get("stations_by_state"), self.get("stg_population"),
                                     self.state_geography)

    def _build_adoption_vs_infrastructure(self) -> DataFrame:
        return marts.adoption_vs_infrastructure(
            self.get("station_density"), self.get("stg_registrations"), self.registration_year)

    def _build_stations_by_region(self) -> DataFrame:
        return marts.stations_by_region(self.get("adoption_vs_infrastructure"),
                                        self.state_geography)
