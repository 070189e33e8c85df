"""Charging supply per resident of each city, and where to build next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_upper, scaled_ratio
from ..operators import latest_per_key


def latest_city_population(city_population: DataFrame) -> DataFrame:
    """Population per state and normalized city: the latest year, and its largest figure."""
    rows = city_population.select("state", normalize_upper("city").alias("city"), "year", "population")
    return latest_per_key(rows, ["state", "city"], ["year", "population"])


def city_density(by_city: DataFrame, city_population: DataFrame) -> DataFrame:
    """Stations, open stations and level-2 ports per 100,000 residents for each city with
    stations; without population figures the ratios are NULL."""
    population = latest_city_population(city_population).withColumnRenamed("year", "population_year")
    counts = ["total_stations", "open_stations", "stations_with_dc_fast", "total_level2_ports"]
    ratios = {"stations_per_100k": "total_stations", "open_stations_per_100k": "open_stations",
              "level2_ports_per_100k": "total_level2_ports"}
    return by_city.join(population, ["state", "city"], "left").select(
        "state", "city", "population", "population_year", *counts,
        *[scaled_ratio(c, "population", 100000, 2).alias(name) for name, c in ratios.items()])


def expansion_plan(by_city: DataFrame, city_population: DataFrame, budget: int = 10000) -> DataFrame:
    """Cities that get new stations when ``budget`` of them are placed one after the other where
    most residents share a station: new_stations and residents_per_station afterwards.

    A city without stations comes first; ties go to the larger population, then by name.  What
    the n-th new station of a city relieves doesn't depend on other cities, so the plan is the
    first ``budget`` places of one order over all of them.  Ratios are compared exactly while
    residents times stations stay below 2**52.
    """
    have = by_city.select("state", "city", F.col("total_stations").alias("stations"))
    cities = latest_city_population(city_population).where("population > 0").join(have, ["state", "city"], "left").select(
        "state", "city", "population", F.coalesce("stations", F.lit(0)).alias("stations"))
    people, stations = cities.agg(F.sum("population"), F.sum("stations")).first()
    if not people or budget <= 0:
        return _planned(cities.withColumn("nth", F.lit(0)).where("false"))
    # Were all stations spread evenly, each would serve this many.  At least ``budget`` places
    # relieve as many or more, so the others are never needed.
    even = people / (stations + budget)
    last = F.least(F.floor(F.col("population") / even) - F.col("stations") + 1, F.lit(budget - 1))
    places = cities.where(last >= 0).withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    served = F.col("stations") + F.col("nth")
    first = places.orderBy((served == 0).desc(), F.try_divide("population", served).desc(), F.desc("population"),
                           "state", "city").limit(budget)
    return _planned(first)


def _planned(places: DataFrame) -> DataFrame:
    city = ["state", "city", "population", "stations"]
    return places.groupBy(*city).agg(F.count("*").alias("new_stations")).select(
        *city, "new_stations", (F.col("population") / (F.col("stations") + F.col("new_stations"))).alias("residents_per_station"))
