"""City density and the expansion plan against plain restatements, and the tests of built models."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chargegap import jobs
from chargegap.plans import checks, cities
from chargegap.sources.tables import read_table

from .conftest import data_dir


def population_by_hand(rows):
    best = {}
    for r in rows:
        key = r.state, r.city.strip(" ").upper()
        best[key] = max(best.get(key, (0, -1)), (r.year, r.population))
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_city_density(spark, folder):
    root = data_dir(folder)
    people = population_by_hand(read_table(spark, root, "city_population").collect())
    by_city = {(r.state, r.city): r for r in jobs.stations_by_city(spark, root).collect()}
    found = jobs.city_density(spark, root).collect()
    assert len(found) == len(by_city)

    def ratio(n, d):
        if n is None or not d:
            return None
        q = (Decimal(n) / Decimal(d)).quantize(Decimal("1.000000"), ROUND_HALF_UP)
        return float((q * 100000).quantize(Decimal("1.00"), ROUND_HALF_UP))

    for r in found:
        year, population = people.get((r.state, r.city), (None, None))
        source = by_city[r.state, r.city]
        assert (r.population_year, r.population, r.total_stations) == (year, population, source.total_stations)
        assert r.stations_per_100k == ratio(source.total_stations, population)
        assert r.level2_ports_per_100k == ratio(source.total_level2_ports, population)


@pytest.mark.parametrize("budget", [0, 1, 7, 60, 500])
def test_expansion_plan_equals_placing_one_by_one(spark, budget):
    # Made-up cities: ties, one without stations, one without residents, one with too many stations.
    people = {("A", "X"): 1000, ("A", "Y"): 1000, ("B", "X"): 500, ("B", "Z"): 77, ("C", "É"): 0, ("C", "Q"): 10}
    have = {("A", "X"): 4, ("A", "Y"): 4, ("B", "X"): 2, ("C", "Q"): 300, ("D", "?"): 5}
    population = spark.createDataFrame([(s, c.lower() + " ", 2022, n) for (s, c), n in people.items()] + [("A", "x", 2020, 10**6)],
                                       "state string, city string, year int, population long")
    by_city = spark.createDataFrame([(*k, n) for k, n in have.items()], "state string, city string, total_stations long")
    new = dict.fromkeys(people, 0)
    for _ in range(budget):
        open_to = [c for c in people if people[c] > 0]
        served = {c: have.get(c, 0) + new[c] for c in open_to}
        new[min(open_to, key=lambda c: (served[c] > 0, -Fraction(people[c], served[c] or 1), -people[c], c))] += 1
    found = cities.expansion_plan(by_city, population, budget).collect()
    assert {(r.state, r.city): r.new_stations for r in found} == {c: n for c, n in new.items() if n}
    assert all(r.residents_per_station == r.population / (r.stations + r.new_stations) for r in found)


def test_model_tests_report_planted_faults(spark):
    geography = spark.createDataFrame([("AB",), ("CD",)], "state string")
    frame = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    by_state = frame("state string, total_stations long", ("AB", 3), ("ab", 1), (None, 2))
    models = {
        "stg_stations": frame("station_id long, state string", (1, "AB"), (1, "XX"), (None, "CD"), (None, None), (2, "AB")),
        "stg_registrations": frame("state string, year int", ("AB", 2020), ("AB", None), ("AB", None)),
        "stg_population": frame("state_fips string", ("01",)),
        "stations_by_state": by_state, "station_density": by_state, "adoption_vs_infrastructure": by_state,
        "stations_by_city": frame("state string, city string, total_stations long", ("AB", "X", 2), ("AB", "Y", 1), ("ab", "X", 2),
                                  (None, None, 2)),
        "stations_over_time": frame("year int", (2020,), (2020,)), "stations_by_region": frame("region string"),
    }
    found = {(r.model, r.test): r.failures for r in checks.model_tests(models, geography).collect()}
    assert len(found) == 25
    assert {k: n for k, n in found.items() if n} == {
        ("stg_stations", "unique_key"): 2, ("stg_stations", "key_not_null"): 2, ("stg_stations", "known_state"): 2,
        ("stg_registrations", "unique_key"): 1, ("stg_registrations", "key_not_null"): 2,
        ("stations_by_state", "key_not_null"): 1, ("stations_by_state", "known_state"): 2,
        ("station_density", "key_not_null"): 1, ("station_density", "known_state"): 2,
        ("adoption_vs_infrastructure", "key_not_null"): 1, ("adoption_vs_infrastructure", "known_state"): 2,
        ("stations_by_city", "key_not_null"): 1, ("stations_by_city", "known_state"): 2, ("stations_by_city", "adds_up"): 1,
        ("stations_over_time", "unique_key"): 1}


def test_model_tests_run_on_built_models(spark):
    found = jobs.model_tests(spark, data_dir("odd")).collect()
    assert len(found) == 25 and all(r.passed == (r.failures == 0) for r in found)
    assert not any(r.failures for r in found if r.test in ("unique_key", "adds_up"))
