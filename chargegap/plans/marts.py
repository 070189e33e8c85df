"""The six marts, rebuilt whole from staging on every run.

Only the station table grows with the data.  Every mart aggregates station rows
first (one partial + final aggregate) and joins the state-grain dimensions
afterwards, so joins never see station-grain rows.  Dimension joins are left to
adaptive execution, which broadcasts a side once its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import scaled_ratio

STATE_MEASURES = ["total_stations", "open_stations", "planned_stations",
                  "temp_unavailable_stations", "total_level2_ports", "stations_with_dc_fast",
                  "total_dc_fast_ports_partial", "first_station_date"]


def station_rollup(stations: DataFrame, keys: list[str]) -> DataFrame:
    """Station counts by status, port sums, DC-fast count and first opening date
    at any grain of ``stg_stations``."""
    status = F.col("status")
    return stations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.count_if(status == "Open").alias("open_stations"),
        F.count_if(status == "Planned").alias("planned_stations"),
        F.count_if(status == "Temp Unavailable").alias("temp_unavailable_stations"),
        F.sum("level2_ports").alias("total_level2_ports"),
        F.count_if(F.col("has_dc_fast")).alias("stations_with_dc_fast"),
        F.sum("dc_fast_ports").alias("total_dc_fast_ports_partial"),
        F.min("open_date").alias("first_station_date"),
    )


def stations_by_state(stations: DataFrame) -> DataFrame:
    """Eight measures per state as stored (case and spaces kept)."""
    return station_rollup(stations, ["state"]).select("state", *STATE_MEASURES)


def stations_by_city(stations: DataFrame) -> DataFrame:
    """Five measures per state and normalized city."""
    return station_rollup(stations, ["state", "city"]).select(
        "state", "city", "total_stations", "open_stations", "total_level2_ports",
        "stations_with_dc_fast", "total_dc_fast_ports_partial")


def stations_by_zip(stations: DataFrame) -> DataFrame:
    """The station rollup at postal-code grain (state and ZIP as stored)."""
    return station_rollup(stations, ["state", "zip"]).select(
        "state", "zip", "total_stations", "open_stations", "total_level2_ports",
        "stations_with_dc_fast", "first_station_date")


def population_by_state(population: DataFrame, geography: DataFrame) -> DataFrame:
    """Population rows keyed by state code through the FIPS code of the geography
    dimension; the name comes from the census side."""
    geo = geography.select("state", "state_fips")
    return geo.join(population, "state_fips", "inner").select(
        "state", "state_name", F.col("population"), F.col("year").alias("population_year"))


def station_density(by_state: DataFrame, population: DataFrame, geography: DataFrame) -> DataFrame:
    """Stations, open stations and level-2 ports per 100,000 residents."""
    pop = population_by_state(population, geography)
    j = by_state.join(pop, "state", "left")
    return j.select(
        "state", "state_name", "population", "population_year", "total_stations",
        "open_stations", "stations_with_dc_fast", "total_level2_ports",
        scaled_ratio("total_stations", "population", 100000, 2).alias("stations_per_100k"),
        scaled_ratio("open_stations", "population", 100000, 2).alias("open_stations_per_100k"),
        scaled_ratio("total_level2_ports", "population", 100000, 2).alias("level2_ports_per_100k"),
    )


def adoption_vs_infrastructure(density: DataFrame, registrations: DataFrame,
                               registration_year: int = 2024) -> DataFrame:
    """Vehicles per station (also the gap score) and vehicles per 100,000 residents.

    ``density`` already holds one row per state of the state mart with its
    station counts, so the registrations of ``registration_year`` are its only
    join: the state mart is not aggregated a second time."""
    regs = (registrations.where(F.col("year") == registration_year)
            .select("state", "ev_count", F.col("year").alias("registration_year")))
    j = density.select("state", "state_name", "population", "population_year", "total_stations",
                       "open_stations", "stations_with_dc_fast", "stations_per_100k"
                       ).join(regs, "state", "left")
    gap = scaled_ratio("ev_count", "total_stations", 1, 1)
    return j.select(
        "state", "state_name", "population", "population_year", "total_stations",
        "open_stations", "stations_with_dc_fast", "stations_per_100k", "ev_count",
        "registration_year", gap.alias("evs_per_station"), gap.alias("infrastructure_gap_score"),
        scaled_ratio("ev_count", "population", 100000, 2).alias("ev_adoption_rate"),
    )


def annual_openings(stations: DataFrame, as_of_year: int, first_year: int = 2000) -> DataFrame:
    """New stations, new DC-fast and new other stations per opening year.

    The year bound is written as a date range so it reaches the scan as a
    pushed filter."""
    lo, hi = _dt.date(first_year, 1, 1), _dt.date(as_of_year, 12, 31)
    opened = stations.where(F.col("open_date").between(F.lit(lo), F.lit(hi)))
    return opened.groupBy(F.year("open_date").alias("year")).agg(
        F.count(F.lit(1)).alias("new_stations"),
        F.count_if(F.col("has_dc_fast")).alias("new_dc_fast_stations"),
        F.count_if(~F.col("has_dc_fast")).alias("new_l2_only_stations"))


def running_totals(annual: DataFrame) -> DataFrame:
    """Cumulative sums of the yearly counts.  The input has one row per year, so
    the single ordered window holds a few dozen rows."""
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return annual.select(
        F.col("year").cast("int").alias("year"), "new_stations", "new_dc_fast_stations",
        "new_l2_only_stations",
        F.sum("new_stations").over(w).alias("cumulative_stations"),
        F.sum("new_dc_fast_stations").over(w).alias("cumulative_dc_fast"),
        F.sum("new_l2_only_stations").over(w).alias("cumulative_l2_only"))


def stations_over_time(stations: DataFrame, as_of_year: int | None = None,
                       first_year: int = 2000) -> DataFrame:
    """Yearly and cumulative openings since ``first_year`` up to ``as_of_year``
    (default: the current year).  Years without openings are absent."""
    if as_of_year is None:
        as_of_year = _dt.date.today().year
    return running_totals(annual_openings(stations, as_of_year, first_year))


def stations_by_region(adoption: DataFrame, geography: DataFrame) -> DataFrame:
    """Regional sums and ratios of sums over the states that have stations."""
    geo = geography.select("state", "region", "area_sq_miles")
    j = adoption.join(geo, "state", "inner").where(F.col("region").isNotNull())
    agg = j.groupBy("region").agg(
        F.count(F.lit(1)).alias("state_count"),
        F.sum("total_stations").alias("total_stations"),
        F.sum("stations_with_dc_fast").alias("stations_with_dc_fast"),
        F.sum("population").alias("total_population"),
        F.sum("ev_count").alias("total_ev_registrations"),
        F.sum("area_sq_miles").alias("total_area_sq_miles"))
    return agg.select(
        "region", "state_count", "total_stations", "stations_with_dc_fast",
        scaled_ratio("stations_with_dc_fast", "total_stations", 100, 1).alias("dc_fast_pct"),
        "total_population", "total_ev_registrations",
        scaled_ratio("total_stations", "total_population", 100000, 2).alias("stations_per_100k"),
        scaled_ratio("total_ev_registrations", "total_population", 100000, 2).alias("ev_adoption_rate"),
        scaled_ratio("total_ev_registrations", "total_stations", 1, 1).alias("evs_per_station"),
        "total_area_sq_miles",
        scaled_ratio("total_stations", "total_area_sq_miles", 1000, 3).alias("stations_per_1000sqmi"),
    )


# -- shared rollup for the station-grain marts ------------------------------------

def station_cube(stations: DataFrame) -> DataFrame:
    """Station counts and port sums by state, city, status, DC-fast flag and
    opening year.

    The state, city and yearly marts are all re-aggregations of this table, so
    a full model build scans and deduplicates the station rows once and then
    works on a table whose size is bounded by geography x years, not by the
    number of stations."""
    return stations.groupBy("state", "city", "status", "has_dc_fast",
                            F.year("open_date").alias("open_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("level2_ports").alias("l2"),
        F.sum("dc_fast_ports").alias("dc"),
        F.min("open_date").alias("first_open"))


def _cube_rollup(cube: DataFrame, keys: list[str]) -> DataFrame:
    status, n = F.col("status"), F.col("n")
    zero = F.lit(0).cast("bigint")
    return cube.groupBy(*keys).agg(
        F.sum("n").alias("total_stations"),
        F.coalesce(F.sum(F.when(status == "Open", n)), zero).alias("open_stations"),
        F.coalesce(F.sum(F.when(status == "Planned", n)), zero).alias("planned_stations"),
        F.coalesce(F.sum(F.when(status == "Temp Unavailable", n)), zero)
        .alias("temp_unavailable_stations"),
        F.sum("l2").alias("total_level2_ports"),
        F.coalesce(F.sum(F.when(F.col("has_dc_fast"), n)), zero).alias("stations_with_dc_fast"),
        F.sum("dc").alias("total_dc_fast_ports_partial"),
        F.min("first_open").alias("first_station_date"))


def stations_by_state_from_cube(cube: DataFrame) -> DataFrame:
    return _cube_rollup(cube, ["state"]).select("state", *STATE_MEASURES)


def stations_by_city_from_cube(cube: DataFrame) -> DataFrame:
    return _cube_rollup(cube, ["state", "city"]).select(
        "state", "city", "total_stations", "open_stations", "total_level2_ports",
        "stations_with_dc_fast", "total_dc_fast_ports_partial")


def stations_over_time_from_cube(cube: DataFrame, as_of_year: int, first_year: int = 2000) -> DataFrame:
    yearly = cube.where(F.col("open_year").between(first_year, as_of_year))
    zero = F.lit(0).cast("bigint")
    annual = yearly.groupBy(F.col("open_year").alias("year")).agg(
        F.sum("n").alias("new_stations"),
        F.coalesce(F.sum(F.when(F.col("has_dc_fast"), F.col("n"))), zero).alias("new_dc_fast_stations"),
        F.coalesce(F.sum(F.when(~F.col("has_dc_fast"), F.col("n"))), zero).alias("new_l2_only_stations"))
    return running_totals(annual)
