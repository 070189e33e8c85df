"""Loads and snapshot views against plain-Python statements of their rules."""

import pytest

from chargegap import jobs
from chargegap.plans import loads, snapshots
from chargegap.sources.tables import read_table

from . import bruteforce as bf
from .compare import assert_same_rows, normalize_value
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def dicts(df):
    return [r.asDict() for r in df.collect()]


def norm(rows):
    return [tuple(normalize_value(x) for x in r) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_snapshot_batch(spark, folder):
    landing = read_table(spark, data_dir(folder), "station_landing")
    got = loads.station_snapshot_batch(landing).drop("_ingested_at")
    assert_same_rows(norm(got.collect()), norm(bf.snapshot_load(dicts(landing))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_load_rejects(spark, folder):
    landing = read_table(spark, data_dir(folder), "station_landing")
    got = loads.station_load_rejects(landing)
    expected = bf.load_rejects(dicts(landing))
    assert_same_rows(norm(got.collect()), norm(expected))
    assert not any(v == "2.0" for *_, v in expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_registration_history(spark, folder):
    landing = read_table(spark, data_dir(folder), "registration_landing")
    got = loads.registration_history(landing).drop("_ingested_at")
    assert_same_rows(norm(got.collect()), norm(bf.registration_history(dicts(landing))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_population_history(spark, folder):
    census = read_table(spark, data_dir(folder), "census_landing")
    got = loads.population_history(census).drop("_ingested_at")
    assert_same_rows(norm(got.collect()), norm(bf.population_history(dicts(census))))


def test_population_history_rejects_bad_responses(spark):
    # Made-up census responses: one good, one with a non-numeric population, one
    # failed request and one that is not a JSON array of arrays.
    rows = [
        (2020, "2021-01-01 00:00:00", 200, '[["state","NAME","B01003_001E"],["6","Aa","100"],["72","Pr","5"]]'),
        (2020, "2021-02-01 00:00:00", 200, '[["NAME","B01003_001E","state"],["Aa","12k","06"]]'),
        (2021, "2022-01-01 00:00:00", 503, "Service Unavailable"),
        (2021, "2022-01-02 00:00:00", 200, '{"error": "nope"}'),
    ]
    df = spark.createDataFrame(rows, "vintage_year int, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp_ntz"))
    got = loads.population_history(df).drop("_ingested_at").collect()
    assert [tuple(r) for r in got] == [("06", "Aa", 2020, 100)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_freshness_gate(spark, folder):
    root = data_dir(folder)
    checks = read_table(spark, root, "source_checks")
    stations = read_table(spark, root, "station_loaded")
    got = loads.freshness_gate(checks, stations)
    expected = bf.freshness(dicts(checks), dicts(stations.select("_ingested_at")))
    assert_same_rows(norm(got.collect()), norm(expected))


def test_freshness_gate_on_empty_table_always_proceeds(spark):
    root = data_dir("sf0.001")
    checks = read_table(spark, root, "source_checks")
    empty = read_table(spark, root, "station_loaded").where("false")
    assert all(r.proceed for r in loads.freshness_gate(checks, empty).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_stations_by_snapshot(spark, folder):
    landing = read_table(spark, data_dir(folder), "station_landing")
    got = snapshots.stations_by_snapshot(landing)
    assert_same_rows(norm(got.collect()), norm(bf.stations_by_snapshot(dicts(landing))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_churn_by_state(spark, folder):
    landing = read_table(spark, data_dir(folder), "station_landing")
    got = snapshots.snapshot_churn_by_state(landing)
    assert_same_rows(norm(got.collect()), norm(bf.churn(dicts(landing))))


def test_snapshot_diff_between_named_files_is_symmetric(spark):
    landing = read_table(spark, data_dir("sf0.01"), "station_landing")
    a = snapshots.snapshot_diff(landing, "stations_20260307.csv", "stations_20260306.csv")
    b = snapshots.snapshot_diff(landing, "stations_20260306.csv", "stations_20260307.csv")
    flip = {"added": "removed", "removed": "added"}
    ra = sorted((flip[r[0]],) + tuple(r[1:]) for r in norm(a.collect()))
    rb = sorted(tuple(r) for r in norm(b.collect()))
    assert ra == rb and ra
    same = snapshots.snapshot_diff(landing, "stations_20260307.csv", "stations_20260307.csv")
    assert same.count() == 0


def test_station_snapshot_load_refuses_empty_batch(spark):
    from chargegap.plans.loaders import EmptyBatchError, load_station_snapshot
    from chargegap.session import new_run_folder
    from chargegap.sources.warehouse import Warehouse
    root = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "test-wh"))
    landing = read_table(spark, root, "station_landing")
    first = load_station_snapshot(spark, landing, wh)
    n = first.count()
    with pytest.raises(EmptyBatchError):
        load_station_snapshot(spark, landing.where("country = 'nowhere'"), wh)
    assert wh.read("raw", "station_loaded").count() == n > 0


def test_registration_load_is_idempotent_and_keeps_other_years(spark):
    from chargegap.plans.loaders import load_registration_history
    from chargegap.session import new_run_folder
    from chargegap.sources.warehouse import Warehouse
    root = data_dir("sf0.01")
    wh = Warehouse(spark, new_run_folder(spark, "test-wh"))
    landing = read_table(spark, root, "registration_landing")
    full = norm(load_registration_history(landing, wh).drop("_ingested_at").collect())
    again = norm(load_registration_history(landing, wh).drop("_ingested_at").collect())
    assert_same_rows(again, full)
    one_file = landing.where("file_name = 'ev_registrations_2016.csv'")
    after = norm(load_registration_history(one_file, wh).drop("_ingested_at").collect())
    assert_same_rows(after, full)


def test_jobs_run_end_to_end(spark):
    root = data_dir("sf0.001")
    assert jobs.station_snapshot_load(spark, root).count() > 0
    assert jobs.geography_seed_load(spark, root).count() == 51


def test_strict_file_load_fails_whole_and_keeps_table(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from chargegap.plans.loaders import load_registration_file
    from chargegap.session import new_run_folder
    from chargegap.sources.warehouse import Warehouse
    root = data_dir("sf0.01")
    wh = Warehouse(spark, new_run_folder(spark, "test-wh"))
    landing = read_table(spark, root, "registration_landing")
    good = landing.where("file_name = 'ev_registrations_2023.csv'")
    loaded = norm(load_registration_file(good, wh).drop("_ingested_at").collect())
    bad = landing.where("file_name = 'ev_registrations_2023_fix.csv'")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_registration_file(bad, wh)
    assert_same_rows(norm(wh.read("raw", "registration_loaded")
                          .select("state", "state_name", "year", "ev_count", "vehicle_type").collect()),
                     loaded)


def test_load_reports_are_written(spark):
    from chargegap.plans.loaders import load_population_history, load_registration_history
    from chargegap.session import new_run_folder
    from chargegap.sources.warehouse import Warehouse
    root = data_dir("odd")
    wh = Warehouse(spark, new_run_folder(spark, "test-wh"))
    load_registration_history(read_table(spark, root, "registration_landing"), wh)
    report = {r.file_name: r.loaded for r in wh.read("raw", "registration_load_report").collect()}
    assert report["ev_registrations_2023_fix.csv"] is False
    load_population_history(read_table(spark, root, "census_landing"), wh)
    census = wh.read("raw", "census_load_report").collect()
    assert any(not r.loaded for r in census) and any(r.loaded for r in census)


def test_typing_does_not_depend_on_session_time_zone(spark):
    root = data_dir("odd")
    landing = read_table(spark, root, "station_landing")
    checks = read_table(spark, root, "source_checks")
    stations = read_table(spark, root, "station_loaded")

    def run():
        a = norm(loads.station_snapshot_batch(landing).drop("_ingested_at").collect())
        b = norm(loads.freshness_gate(checks, stations).collect())
        return a, b
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other[0], utc[0])
    assert_same_rows(other[1], utc[1])


def test_station_closures_on_made_up_snapshots(spark):
    from chargegap.sources.schemas import STATION_LANDING, STATION_TEXT_COLUMNS
    days = {"s_20260101.csv": ["1", "2", "3", "4"], "s_20260102.csv": ["1", "3"],
            "s_20260103.csv": ["1", "4"]}
    rows = []
    for f, ids in days.items():
        for i in ids:
            rec = {c: None for c in STATION_TEXT_COLUMNS}
            rec.update(id=f" {i}", state="AB" if i != "3" else "CD", fuel_type_code="ELEC", country="US")
            rows.append((f, None, *[rec[c] for c in STATION_TEXT_COLUMNS]))
    landing = spark.createDataFrame(rows, STATION_LANDING)
    got = sorted((str(r.snapshot_date), r.state, r.closed_stations)
                 for r in snapshots.station_closures(landing).collect())
    # 2 is last seen on day 1, 3 on day 2; 4 comes back on day 3, so it is open.
    assert got == [("2026-01-02", "AB", 1), ("2026-01-03", "CD", 1)]


def test_create_layers_keeps_existing_tables(spark):
    from chargegap.session import new_run_folder
    from chargegap.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_run_folder(spark, "test-wh"))
    stations = read_table(spark, data_dir("sf0.001"), "station_loaded")
    wh.replace(stations, "raw", "station_loaded")
    wh.create_layers()
    wh.create_layers()
    assert wh.read("raw", "station_loaded").count() == stations.count()
    assert wh.exists("raw", "registration_loaded") and wh.read("raw", "registration_loaded").count() == 0


def test_stamp_ingested_at_is_one_value(spark):
    import datetime as dt
    df = read_table(spark, data_dir("sf0.001"), "registration_landing")
    at = dt.datetime(2026, 3, 7, 2, 15, 37, 123456)
    stamped = loads.stamp_ingested_at(df, at)
    assert [r[0] for r in stamped.select("_ingested_at").distinct().collect()] == [at]
    assert dict(stamped.dtypes)["_ingested_at"] == "timestamp_ntz"
