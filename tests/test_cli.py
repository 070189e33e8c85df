"""The command line runs the whole pipeline over landed files."""

import json
import os
import tempfile

import pandas as pd
import pytest

from chargegap.__main__ import main
from chargegap.session import new_run_folder
from chargegap.sources.warehouse import Warehouse

from .conftest import data_dir


def test_pipeline_from_landed_files(spark):
    root = data_dir("sf0.001")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stations = pd.read_parquet(os.path.join(root, "station_landing.parquet"))
    os.makedirs(f"{land}/stations")
    for name, part in stations.groupby("snapshot_file"):
        part.drop(columns=["snapshot_file", "landed_at"]).to_csv(f"{land}/stations/{name}", index=False)
    regs = pd.read_parquet(os.path.join(root, "registration_landing.parquet"))
    os.makedirs(f"{land}/registrations")
    for name, part in regs.groupby("file_name"):
        part.drop(columns=["file_name", "landed_at"]).to_csv(f"{land}/registrations/{name}", index=False)
    census = pd.read_parquet(os.path.join(root, "census_landing.parquet"))
    good = census[census.http_status == 200].iloc[0]
    os.makedirs(f"{land}/census")
    with open(f"{land}/census/response.json", "w") as f:
        f.write(good.body)

    wh_root = new_run_folder(spark, "test-cli")
    geo = os.path.join(root, "state_geography.parquet")
    with pytest.raises(SystemExit, match="rejected: "):  # some landed files hold malformed numbers
        main(["load-registrations", "--warehouse", wh_root, "--landing", f"{land}/registrations"])
    main(["load-population", "--warehouse", wh_root, "--landing", f"{land}/census",
          "--vintage-year", str(int(good.vintage_year))])
    main(["load-stations", "--warehouse", wh_root, "--landing", f"{land}/stations",
          "--geography", geo, "--as-of-year", "2026"])
    out, pub = new_run_folder(spark, "test-cli-export"), new_run_folder(spark, "test-cli-pub")
    main(["export", "--warehouse", wh_root, "--geography", geo, "--as-of-year", "2026",
          "--out", out, "--publish", pub])

    wh = Warehouse(spark, wh_root)
    assert wh.read("raw", "station_loaded").count() > 0
    assert wh.read("analytics", "stations_by_region").count() == 5
    kpis = json.loads(spark.read.text(f"{pub}/kpis.json").first().value)
    assert kpis["total_stations"] == wh.read("raw", "station_loaded").select("station_id").distinct().count()


def test_rejected_registration_file_is_named_and_geography_loads(spark):
    root = data_dir("sf0.001")
    land, wh_root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_folder(spark, "test-cli")
    regs = pd.read_parquet(os.path.join(root, "registration_landing.parquet")).drop(columns=["file_name", "landed_at"])
    # A made-up file in which every number is text.
    regs.head(3).assign(**{regs.columns[-1]: "many", "year": "soon"}).to_csv(f"{land}/broken.csv", index=False)
    with pytest.raises(SystemExit, match="broken.csv"):
        main(["load-registrations", "--warehouse", wh_root, "--landing", land])
    geography = pd.read_parquet(os.path.join(root, "state_geography.parquet"))
    geography.to_csv(f"{land}/geography.csv", index=False)
    main(["load-geography", "--warehouse", wh_root, "--landing", f"{land}/geography.csv"])
    main(["build", "--warehouse", wh_root, "--as-of-year", "2026", "--select", "stations_by_region"])
    loaded = Warehouse(spark, wh_root).read("curated", "state_geography")
    assert sorted(r.state_fips for r in loaded.collect()) == sorted(geography.state_fips)


def test_load_stations_skips_when_the_source_has_no_update(spark, capsys):
    root = data_dir("sf0.001")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stations = pd.read_parquet(os.path.join(root, "station_landing.parquet"))
    name, part = next(iter(stations.groupby("snapshot_file")))
    part.drop(columns=["snapshot_file", "landed_at"]).to_csv(f"{land}/{name}", index=False)
    wh_root = new_run_folder(spark, "test-cli")
    status = os.path.join(land, "..", os.path.basename(land) + "-status.json")
    # Made-up status responses of the station source.
    with open(status, "w") as f:
        f.write('{"last_updated": "2999-01-01T00:00:00Z"}')
    main(["load-stations", "--warehouse", wh_root, "--landing", land, "--source-status", status])
    n = Warehouse(spark, wh_root).read("raw", "station_loaded").count()
    assert n > 0
    with open(status, "w") as f:
        f.write('{"last_updated": "2001-01-01T00:00:00Z"}')
    main(["load-stations", "--warehouse", wh_root, "--landing", land, "--source-status", status])
    assert "nothing to do" in capsys.readouterr().out


def test_refresh_command_applies_landed_csv_snapshots(spark):
    root = data_dir("sf0.001")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh_root = new_run_folder(spark, "test-cli-refresh")
    geo = os.path.join(root, "state_geography.parquet")
    # Made-up snapshot file with two electric US stations and one other fuel.
    with open(f"{land}/stations_20260301.csv", "w") as f:
        f.write("id,state,fuel_type_code,country,status_code,ev_connector_types\n"
                "1,AB,ELEC,US,E,CCS\n2,AB,ELEC,US,P,J1772\n3,CD,LPG,US,E,\n")
    main(["refresh", "--warehouse", wh_root, "--landing", land, "--geography", geo,
          "--checkpoint", f"{wh_root}/_stream", "--as-of-year", "2026"])
    wh = Warehouse(spark, wh_root)
    assert sorted(r.station_id for r in wh.read("raw", "station_loaded").collect()) == [1, 2]
    assert wh.read("analytics", "stations_by_state").count() == 1
