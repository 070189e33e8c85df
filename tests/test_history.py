"""Station history: the versions valid on a snapshot's date are that day's stations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chargegap.plans import loads
from chargegap.plans.history import station_history
from chargegap.sources.tables import read_table

from .conftest import data_dir


def day_by_day(landing):
    """For each date, the typed rows per station that may count: the last updated ones."""
    days = defaultdict(lambda: defaultdict(list))
    dated = loads.filter_source_scope(landing).withColumn("d", loads.snapshot_date("snapshot_file"))
    for r in loads.type_station_rows(dated, loads.utc_now(), "d").drop("_ingested_at").collect():
        if r.station_id is not None and r.d:
            days[r.d][r.station_id].append(r)
    for stations in days.values():
        for i, rows in stations.items():
            newest = max(str(r.updated_at or "") for r in rows)
            stations[i] = {repr(tuple(r)[2:]) for r in rows if str(r.updated_at or "") == newest}
    return days


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_of_a_day_are_its_stations(spark, folder):
    landing = read_table(spark, data_dir(folder), "station_landing")
    # The middle day loses half of its stations, which return on the next one.
    landing = landing.where("snapshot_file != 'stations_20260305.csv' or id % 2 = 0 or id like '%x%'")
    versions = station_history(landing).collect()
    days = day_by_day(landing)
    assert len({(v.station_id, v.valid_from) for v in versions}) == len(versions)
    for date, stations in days.items():
        valid = {v.station_id: repr(tuple(v)[3:]) for v in versions
                 if v.valid_from <= date and (v.valid_to is None or date < v.valid_to)}
        assert valid.keys() == stations.keys()
        assert all(valid[i] in stations[i] for i in valid)


def test_a_version_is_as_long_as_its_data_stay_the_same(spark):
    # Made-up snapshots of one station: two equal days, a change, an absence and a return.
    names = {1: "a", 2: "a", 3: "b", 5: "b"}
    rows = [(f"s_2026030{d}.csv", "7", n) for d, n in names.items()] + [("s_20260304.csv", "8", "z"), ("undated.csv", "9", "z")]
    landing = spark.createDataFrame(rows, "snapshot_file string, id string, station_name string")
    have = read_table(spark, data_dir("sf0.001"), "station_landing").columns
    fixed = {"fuel_type_code": "ELEC", "country": "US"}
    landing = landing.select(*[c if c in landing.columns else F.lit(fixed.get(c)).cast(
        "timestamp_ntz" if c == "landed_at" else "string").alias(c) for c in have])
    found = station_history(landing).where("station_id = 7").orderBy("valid_from").collect()
    assert [(v.valid_from.day, v.valid_to and v.valid_to.day, v.station_name) for v in found] == [
        (1, 3, "a"), (3, 4, "b"), (5, None, "b")]
