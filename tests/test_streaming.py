"""The file-arrival refresh: newest snapshot wins, older late files are
skipped, a restart resumes, and a run with no new file changes nothing."""

import pytest
from pyspark.sql import functions as F

from chargegap.session import new_run_folder
from chargegap.sources.tables import read_table
from chargegap.plans.loaders import load_station_snapshot
from chargegap.streaming import refresh as stream
from chargegap.streaming import refresh_on_arrival
from chargegap.sources.warehouse import Warehouse

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir


def test_refresh_applies_newest_and_skips_late_older_files(spark):
    root = data_dir("sf0.001")
    landing = read_table(spark, root, "station_landing")
    regs = read_table(spark, root, "registration_loaded")
    pop = read_table(spark, root, "population_loaded")
    geo = read_table(spark, root, "state_geography")
    run = new_run_folder(spark, "test-refresh")
    land, wh_root, ckpt = f"{run}/landing", f"{run}/wh", f"{run}/_stream"
    wh = Warehouse(spark, wh_root)

    def land_file(name):
        landing.where(F.col("snapshot_file") == name).coalesce(1).write.mode("append").parquet(land)

    def refresh():
        return refresh_on_arrival(spark, land, wh_root, ckpt, regs, pop, geo, as_of_year=2026)

    def expected(name):
        rows = landing.where((F.col("snapshot_file") == name) & (F.col("fuel_type_code") == "ELEC")
                             & (F.col("country") == "US"))
        return rows.select(F.trim("id").alias("id")).count()

    land_file("stations_20260305.csv")
    first = refresh()
    assert first.count() == expected("stations_20260305.csv")
    assert wh.exists("analytics", "stations_by_region")

    # Two files in one batch: only the newer one is applied.
    land_file("stations_20260304.csv")
    land_file("stations_20260307.csv")
    after = rows_of_spark(refresh().drop("_ingested_at"))
    assert len(after) == expected("stations_20260307.csv")
    assert wh.current("raw", "station_loaded").label == "2026-03-07"

    # A late re-landing of an older day is skipped; a run with no new file changes nothing.
    land_file("stations_20260306.csv")
    assert_same_rows(rows_of_spark(refresh().drop("_ingested_at")), after)
    stamp = refresh().select("_ingested_at").distinct().collect()
    assert len(stamp) == 1
    assert refresh().select("_ingested_at").distinct().collect() == stamp


def test_refresh_after_a_batch_load_and_a_stopped_build(spark, monkeypatch):
    root = data_dir("sf0.001")
    landing = read_table(spark, root, "station_landing")
    others = [read_table(spark, root, n) for n in ("registration_loaded", "population_loaded", "state_geography")]
    day = lambda n: landing.where(F.col("snapshot_file") == f"stations_2026030{n}.csv")
    wh = Warehouse(spark, new_run_folder(spark, "test-refresh-mixed"))
    loaded = rows_of_spark(load_station_snapshot(spark, day(5), wh))
    assert not stream.apply_batch(spark, day(3), wh, *others, as_of_year=2026)
    assert_same_rows(rows_of_spark(wh.read("raw", "station_loaded")), loaded)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as during, pytest.raises(RuntimeError, match="stopped"):
        during.setattr(stream, "build_models", stopped)
        stream.apply_batch(spark, day(7), wh, *others, as_of_year=2026)
    applied = rows_of_spark(wh.read("raw", "station_loaded"))
    # The repeated batch keeps the rows with their load time and only builds the models.
    assert not stream.apply_batch(spark, day(7), wh, *others, as_of_year=2026)
    assert_same_rows(rows_of_spark(wh.read("raw", "station_loaded")), applied)
    total = wh.read("analytics", "stations_by_state").agg(F.sum("total_stations")).first()[0]
    assert total == wh.read("raw", "station_loaded").where("state is not null").select("station_id").distinct().count()


def test_refresh_from_csv_files(spark):
    import os

    from chargegap.sources.schemas import STATION_TEXT_COLUMNS
    root = data_dir("sf0.001")
    regs = read_table(spark, root, "registration_loaded")
    pop = read_table(spark, root, "population_loaded")
    geo = read_table(spark, root, "state_geography")
    import tempfile
    run = new_run_folder(spark, "test-refresh-csv")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(["id", "state", "fuel_type_code", "country", "status_code", "ev_connector_types"])
    # Made-up snapshot files; the older day lands last.
    files = {"stations_20260302.csv": ["1,AB,ELEC,US,E,CCS", "2,AB,ELEC,US,P,J1772", "3,CD,LPG,US,E,"],
             "stations_20260301.csv": ["9,AB,ELEC,US,E,J1772"]}

    def refresh():
        return refresh_on_arrival(spark, land, f"{run}/wh", f"{run}/_stream", regs, pop, geo,
                                  as_of_year=2026, landing_format="csv")

    for name, lines in files.items():
        with open(os.path.join(land, name), "w") as f:
            f.write(header + "\n" + "\n".join(lines) + "\n")
        got = sorted(r.station_id for r in refresh().collect())
        assert got == [1, 2]
    assert set(refresh().columns) >= {"station_id", "ev_connector_types"}
    assert len(STATION_TEXT_COLUMNS) == 16


def test_refresh_with_nothing_landed_gives_an_empty_table(spark):
    import tempfile
    root = data_dir("sf0.001")
    run = new_run_folder(spark, "test-refresh-empty")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = refresh_on_arrival(spark, land, f"{run}/wh", f"{run}/_stream",
                             read_table(spark, root, "registration_loaded"),
                             read_table(spark, root, "population_loaded"),
                             read_table(spark, root, "state_geography"), landing_format="csv")
    assert out.count() == 0
