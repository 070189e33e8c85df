"""The lasting warehouse: versions, stopped writes, stored marts, publication and rollback."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargegap import jobs
from chargegap.plans import dashboard, loaders
from chargegap.session import new_run_folder
from chargegap.sources.tables import read_table
from chargegap.sources.warehouse import Warehouse

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir

ROOT = "sf0.001"


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_versions_and_restore(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-warehouse"))
    assert wh.current("raw", "t") is None
    first = wh.replace(numbers(spark, 1), "raw", "t", "a")
    wh.replace(numbers(spark, 2, 3), "raw", "t", "b")
    assert rows_of_spark(first) == [(1.0,)]  # earlier readers keep their version
    wh.restore("raw", "t", wh.versions("raw", "t")[0])
    assert rows_of_spark(wh.read("raw", "t")) == [(1.0,)]
    assert [v.label for v in wh.versions("raw", "t")] == ["a", "b", "a"]


def test_a_stopped_write_leaves_the_old_version(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-warehouse"))
    wh.replace(numbers(spark, 1), "raw", "t")
    with pytest.raises(Exception, match="stopped"):
        wh.replace(numbers(spark, 2, 3).select(F.when(F.col("n") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("n"))
                                               .cast("int").alias("n")), "raw", "t")
    assert rows_of_spark(wh.read("raw", "t")) == [(1.0,)]


def test_years_are_replaced_whole(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-warehouse"))
    years = lambda *rows: spark.createDataFrame(rows, "year int, n int")
    wh.replace_years(years((2020, 1), (2021, 2), (None, 3)), "raw", "t")
    wh.replace_years(years((2021, 4), (2021, 5)), "raw", "t")
    assert sorted(map(tuple, wh.read("raw", "t").collect()), key=str) == [(2020, 1), (2021, 4), (2021, 5), (None, 3)]


def test_selected_models_read_the_stored_marts(spark):
    folder = new_run_folder(spark, "test-warehouse")
    wh = Warehouse(spark, folder)
    jobs.model_build(spark, data_dir(ROOT), warehouse=folder)
    adoption = wh.read("analytics", "adoption_vs_infrastructure")
    wh.replace(adoption.where("state is null or total_stations > 10"), "analytics", "adoption_vs_infrastructure")
    fewer = wh.read("analytics", "adoption_vs_infrastructure").agg(F.sum("total_stations")).first()[0]
    built = jobs.model_build(spark, data_dir(ROOT), ["stations_by_region"], folder)
    assert [tuple(r) for r in built.collect()] == [("stations_by_region", 5)]
    assert wh.read("analytics", "stations_by_region").agg(F.sum("total_stations")).first()[0] <= fewer
    assert jobs.model_build(spark, data_dir(ROOT), [], folder).collect() == []


def test_second_publication_of_the_same_data_changes_nothing(spark):
    published = new_run_folder(spark, "test-published")
    assert jobs.publish_if_changed(spark, data_dir(ROOT), published).count() > 0
    assert jobs.publish_if_changed(spark, data_dir(ROOT), published).collect() == []


def snapshot(spark, name, landed, *stations):
    """Made-up landed rows: (id, state, fuel)."""
    rows = [(f"s_{name}.csv", dt.datetime(2026, 3, landed), str(i), state, fuel, "US", "E") for i, state, fuel in stations]
    rows = spark.createDataFrame(rows, "snapshot_file string, landed_at timestamp_ntz, id string, state string, "
                                       "fuel_type_code string, country string, status_code string")
    have = set(rows.columns)
    landing = read_table(spark, data_dir(ROOT), "station_landing")
    return rows.select(*[c if c in have else F.lit("").alias(c) for c in landing.columns])


@pytest.fixture(scope="module")
def filled(spark):
    """A warehouse with the small sources and four snapshot files applied in landing order."""
    root = data_dir(ROOT)
    wh = Warehouse(spark, new_run_folder(spark, "test-warehouse"))
    loaders.load_registration_history(read_table(spark, root, "registration_landing"), wh)
    loaders.load_population_history(read_table(spark, root, "census_landing"), wh)
    loaders.load_geography(read_table(spark, root, "state_geography"), wh)
    state = [r.state for r in read_table(spark, root, "state_geography").orderBy("state").limit(2).collect()]
    landing = snapshot(spark, "20260302", 2, (1, state[0], "ELEC"), (2, state[1], "ELEC"), (2, state[1], "ELEC"))
    for part in [snapshot(spark, "20260301", 3, (7, state[0], "ELEC")), snapshot(spark, "later", 4, (8, state[0], "ELEC")),
                 snapshot(spark, "20260303", 5, (9, state[0], "LPG")), snapshot(spark, "20260304", 6, (1, state[0], "ELEC"))]:
        landing = landing.union(part)
    published = f"{wh.root}/published"
    return wh, published, state, dashboard.run_snapshots(landing, wh, published, 2026).collect(), landing


def test_runs_from_landing_to_dashboard(filled):
    wh, published, state, runs, landing = filled
    vehicles = runs[0].total_ev_registrations
    assert [(r.snapshot_file[2:-4], r.applied, r.published, r.station_rows, r.total_stations) for r in runs] == [
        ("20260302", True, True, 3, 2), ("20260301", False, False, 3, 2), ("later", False, False, 3, 2),
        ("20260303", False, False, 3, 2), ("20260304", True, True, 1, 1)]
    assert vehicles and runs[2].snapshot_date is None
    # Everything landed again: no run applies or publishes.
    again = dashboard.run_snapshots(landing, wh, published, 2026).collect()
    assert not any(r.applied or r.published for r in again) and {r.total_stations for r in again} == {1}


def test_roll_back_and_apply_a_corrected_file(spark, filled):
    wh, published, state, _, _ = filled
    changes = sorted(tuple(r) for r in dashboard.roll_back(wh, published, as_of_year=2026).collect())
    assert changes == [(state[0], 1, 1), (state[1], 0, 1)]
    assert wh.read("raw", "station_loaded").count() == 3
    # Nothing comes before the first snapshot.
    assert all(r.stations_before == r.stations_after for r in dashboard.roll_back(wh, published, as_of_year=2026).collect())
    corrected = snapshot(spark, "20260304", 7, *[(i, state[0], "ELEC") for i in range(4)])
    assert [r.total_stations for r in dashboard.run_snapshots(corrected, wh, published, 2026).collect()] == [4]
    # An undone snapshot is never returned to.
    assert loaders.undo_snapshot(wh, dt.date(2026, 3, 4))
    assert wh.current("raw", "station_loaded").label == "2026-03-02"
    assert not loaders.undo_snapshot(wh, dt.date(2026, 3, 4))
