"""Readers for landed files: CSV columns bind by header name, quoted fields
keep commas, quotes and line breaks, absent columns are NULL, census JSON files
become census_landing rows."""

import os
import random
import tempfile

import pytest

from chargegap.plans import loads
from chargegap.sources import landing
from chargegap.sources.landing import read_census_json, read_registration_csv, read_station_csv


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_station_csv_binds_by_header_name(spark):
    # Made-up station records; columns are out of order and one extra column is present.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "stations_20260301.csv",
          'Extra,country,fuel_type_code,id,station_name,city,state,zip,latitude,longitude,'
          'ev_level1_evse_num,ev_level2_evse_num,ev_dc_fast_count,ev_connector_types,status_code,'
          'open_date,updated_at\n'
          'x,US,ELEC,101,"Lot ""A"", level 2",Salem,AB,01234,40.1,-70.2,,2,,J1772 CCS,E,2020-01-02,'
          '2024-01-01T00:00:00Z\n'
          'y,US,ELEC, 102,"Two\nlines",,AB,,,,,n/a,1,CHADEMO,,soon,\n')
    df = read_station_csv(spark, folder)
    rows = {r.id: r for r in df.collect()}
    assert set(rows) == {"101", " 102"}
    assert rows["101"].station_name == 'Lot "A", level 2'
    assert rows["101"].zip == "01234"
    assert rows[" 102"].station_name == "Two\nlines"
    assert rows[" 102"].city == "" and rows[" 102"].status_code == ""
    assert rows["101"].snapshot_file == "stations_20260301.csv"
    typed = {r.station_id: r for r in loads.station_snapshot_batch(df).collect()}
    assert typed[101].ev_connector_types == ["J1772", "CCS"]
    assert typed[102].ev_level2_evse_num is None and typed[102].open_date is None


def test_registration_csv_missing_column_is_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "ev_registrations_2024.csv", "state,year,ev_count,vehicle_type\nAB,2024,100,ALL\n")
    r = read_registration_csv(spark, folder).first()
    assert (r.file_name, r.state, r.state_name, r.year, r.ev_count) == (
        "ev_registrations_2024.csv", "AB", None, "2024", "100")


def test_census_json_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up census response.
    write(folder, "census_2022.json", '[["NAME","B01003_001E","state"],\n["Alpha","1000","6"]]')
    landing = read_census_json(spark, folder, 2022)
    got = [tuple(r) for r in loads.population_history(landing).drop("_ingested_at").collect()]
    assert got == [("06", "Alpha", 2022, 1000)]


def test_geography_csv_keeps_fips_text(spark):
    from chargegap.sources.landing import read_geography_csv
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up geography rows, columns in another order than the table.
    write(folder, "geo.csv", "state_fips,state,state_name,region,area_sq_miles\n06,AB,Alpha,W,1000\n")
    r = read_geography_csv(spark, folder).first()
    assert tuple(r) == ("AB", "Alpha", "06", "W", 1000)


def test_files_with_different_headers_bind_by_their_own(spark):
    # Made-up registration files: another column order, and a blank name.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "a.csv", "state,state_name,year,ev_count,vehicle_type\nAB,Alpha,2023,100,ALL\n")
    write(folder, "b.csv", "year,vehicle_type,state,ev_count,state_name\n2024,ALL,CD,200,\n")
    rows = {r.file_name: tuple(r)[2:] for r in read_registration_csv(spark, folder).collect()}
    assert rows == {"a.csv": ("AB", "Alpha", "2023", "100", "ALL"), "b.csv": ("CD", "", "2024", "200", "ALL")}


def test_empty_and_repeated_census_responses(spark):
    import datetime as dt
    # Made-up census responses: one without a header, one landed twice.
    good = '[["NAME","B01003_001E","state"],["Alpha","1000","6"]]'
    rows = [(2021, dt.datetime(2024, 1, 1), 200, "[]"), *[(2022, dt.datetime(2024, 1, 2), 200, good)] * 2]
    landing = spark.createDataFrame(rows, "vintage_year int, fetched_at timestamp_ntz, http_status int, body string")
    assert [tuple(r) for r in loads.population_history(landing).drop("_ingested_at").collect()] == [
        ("06", "Alpha", 2022, 1000)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_are_read_in_parts(spark, line_end):
    """Small parts give the rows that a single task reads, wherever a part begins."""
    # Made-up fields: line breaks, quotes and commas inside values, and quotes where none belong.
    rng = random.Random(3)
    fields = ["", "a", " b ", '5" pipe', '"x, y"', '"two\nlines"', '"\n"', '"a ""b"",\n""c"""', '""', '"q"x', '"\r\n,"', "é", '"\n\n,""\n"']
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a b.csv", "c.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("state,state_name,year,ev_count" + line_end)
            f.writelines(",".join([str(n), *rng.choices(fields, k=3)]) + line_end for n in range(3000))
            f.write('3000,"' + "a long, unquoted line\n" * 400 + '",1,' + line_end + '3001,"never closed')
    whole = sorted(map(str, read_registration_csv(spark, folder).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        parts = read_registration_csv(spark, folder)
        assert parts.rdd.getNumPartitions() > 40
        assert sorted(map(str, parts.collect())) == whole and len(whole) == 6004
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_downloads_with_the_source_headings_are_read_in_parts(spark):
    # Made-up stations, as the source's own download has them.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = "".join(f'"Lot {n},\n""north"" side",0{n},{n},public\n' for n in range(1000))
    write(folder, "download stations_20260301.csv", "Station Name,ZIP,ID,Access Code\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        parts = read_station_csv(spark, folder)
        assert parts.rdd.getNumPartitions() > 10
        found = {(r.snapshot_file, r.id, r.station_name, r.zip, r.country) for r in parts.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {("download stations_20260301.csv", str(n), f'Lot {n},\n"north" side', f"0{n}", "US") for n in range(1000)}


def test_size_of_parts_is_bounded_whatever_the_session_allows(spark, monkeypatch):
    monkeypatch.setattr(landing, "PART_BYTES", 3000)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "a.csv", "state,year,ev_count\n" + "".join(f"AB,{n},1\n" for n in range(3000)))
    parts = read_registration_csv(spark, folder)
    assert parts.rdd.getNumPartitions() >= 9
    assert {r.year for r in parts.collect()} == {str(n) for n in range(3000)}
