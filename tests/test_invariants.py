"""Laws that hold between the models, on regular and odd data."""

import pytest
from pyspark.sql import functions as F

from chargegap import jobs
from chargegap.plans import build, marts, quality, staging
from chargegap.plans.models import ALL_MODELS, Models
from chargegap.session import new_run_folder
from chargegap.sources.tables import read_table
from chargegap.sources.warehouse import Warehouse

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def models(spark, folder):
    return Models.from_tables(spark, data_dir(folder), as_of_year=2026)


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_ids_unique_after_staging(spark, folder):
    stg = models(spark, folder).get("stg_stations")
    assert stg.count() == stg.select("station_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_rows_add_up_to_state_rows(spark, folder):
    m = models(spark, folder)
    cities = m.get("stations_by_city").groupBy("state").agg(
        *[F.sum(c).alias(c) for c in ["total_stations", "open_stations", "total_level2_ports",
                                      "stations_with_dc_fast", "total_dc_fast_ports_partial"]])
    states = m.get("stations_by_state").select(*cities.columns)
    assert_same_rows(rows_of_spark(cities), rows_of_spark(states))


@pytest.mark.parametrize("folder", FOLDERS)
def test_zip_rows_add_up_to_state_rows(spark, folder):
    m = models(spark, folder)
    zips = marts.stations_by_zip(m.get("stg_stations")).groupBy("state").agg(
        F.sum("total_stations"), F.sum("open_stations"), F.min("first_station_date"))
    states = m.get("stations_by_state").select("state", "total_stations", "open_stations",
                                              "first_station_date")
    assert_same_rows(rows_of_spark(zips), rows_of_spark(states))


@pytest.mark.parametrize("folder", FOLDERS)
def test_cumulative_classes_add_up(spark, folder):
    s = models(spark, folder).get("stations_over_time")
    bad = s.where(F.col("cumulative_dc_fast") + F.col("cumulative_l2_only") != F.col("cumulative_stations"))
    assert bad.count() == 0 and s.count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_cube_marts_equal_direct_marts(spark, folder):
    m = models(spark, folder)
    cube = marts.station_cube(m.get("stg_stations"))
    pairs = [(marts.stations_by_state_from_cube(cube), m.get("stations_by_state")),
             (marts.stations_by_city_from_cube(cube), m.get("stations_by_city")),
             (marts.stations_over_time_from_cube(cube, 2026), m.get("stations_over_time"))]
    for a, b in pairs:
        assert a.columns == b.columns
        assert_same_rows(rows_of_spark(a), rows_of_spark(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_report_law(spark, folder):
    raw = read_table(spark, data_dir(folder), "station_loaded")
    dup = quality.duplicate_station_report(raw)
    extra = dup.agg(F.sum(F.col("row_count") - 1)).first()[0] or 0
    assert extra == raw.count() - staging.stg_stations(raw).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_summary_rows_add_up(spark, folder):
    s = quality.load_summary(read_table(spark, data_dir(folder), "station_loaded"))
    rows = s.collect()
    assert sum(r.row_count for r in rows) == rows[0].total_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_cities_within_bounds(spark, folder):
    stg = models(spark, folder).get("stg_stations")
    approx = {r.state: r.approx_cities for r in quality.approx_distinct_cities(stg).collect()}
    exact = {r.state: r.n for r in stg.groupBy("state").agg(F.count_distinct("city").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    over = [s for s in exact if abs(approx[s] - exact[s]) > max(1, 0.05 * exact[s])]
    assert len(over) <= max(0, len(exact) // 100)


def test_model_build_counts_and_rebuild(spark):
    root = data_dir("sf0.01")
    wh = Warehouse(spark, new_run_folder(spark, "test-build"))
    m = Models.from_tables(spark, root, as_of_year=2026)
    counts = {r.model: r.row_count for r in build.build_models(spark, m, wh).collect()}
    assert list(counts) == list(ALL_MODELS)
    direct = Models.from_tables(spark, root, as_of_year=2026)
    for name in ALL_MODELS:
        assert counts[name] == direct.get(name).count(), name
    first = rows_of_spark(wh.read("analytics", "stations_by_region"))
    again = build.build_models(spark, Models.from_tables(spark, root, as_of_year=2026), wh,
                               select=["stations_by_region"]).collect()
    assert [r.model for r in again] == ["stations_by_region"]
    assert_same_rows(rows_of_spark(wh.read("analytics", "stations_by_region")), first)


def test_model_build_rejects_unknown_models(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-build"))
    with pytest.raises(ValueError):
        build.build_models(spark, models(spark, "sf0.001"), wh, select=["nope"])


def test_repartitioned_input_gives_same_marts(spark):
    root = data_dir("odd")
    raw = read_table(spark, root, "station_loaded")
    a = Models(raw, read_table(spark, root, "registration_loaded"),
               read_table(spark, root, "population_loaded"), read_table(spark, root, "state_geography"),
               as_of_year=2026)
    b = Models(raw.repartition(13, "state"), a.registration_loaded, a.population_loaded,
               a.state_geography, as_of_year=2026)
    for name in ["stg_stations", "adoption_vs_infrastructure", "stations_by_region"]:
        assert_same_rows(rows_of_spark(b.get(name)), rows_of_spark(a.get(name)))


def test_every_job_runs_on_the_smallest_data(spark):
    root = data_dir("sf0.001")
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    assert len(names) >= 60
    for n in names:
        df = getattr(jobs, n)(spark, root)
        df.collect()
