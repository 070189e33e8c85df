"""Export, read-back and publish-if-changed."""

import json
import os

import pytest

from pyspark.sql import functions as F

from chargegap.plans import build, export, insights
from chargegap.plans.models import Models
from chargegap.session import new_run_folder
from chargegap.sources.warehouse import Warehouse

from .conftest import data_dir


def built_marts(spark, folder="sf0.01"):
    m = Models.from_tables(spark, data_dir(folder), as_of_year=2026)
    build.build_models(spark, m, Warehouse(spark, new_run_folder(spark, "test-wh")))
    names = ["stations_by_state", "stations_by_city", "station_density", "adoption_vs_infrastructure",
             "stations_by_region", "stations_over_time"]
    out = {n: m.get(n) for n in names}
    out["national_kpis"] = insights.national_kpis(out["adoption_vs_infrastructure"])
    return out


def test_export_reads_back_unchanged_and_in_order(spark):
    marts = built_marts(spark, "odd")
    out = new_run_folder(spark, "test-export")
    export.dashboard_export(marts, out)
    got = {r.dataset: (r.records, r.matches) for r in export.export_readback(spark, marts, out).collect()}
    assert set(got) == set(export.DATASETS)
    assert all(m for _, m in got.values()), got
    assert got["kpis"][0] == 1


def test_export_records_keep_nulls_field_order_and_dates(spark):
    marts = built_marts(spark)
    out = new_run_folder(spark, "test-export")
    export.dashboard_export(marts, out)
    lines = [r.value for r in export.exported_lines(spark, out, "ev_density").orderBy("_pos").collect()]
    first = json.loads(lines[0])
    assert list(first) == marts["station_density"].columns
    assert first["stations_per_100k"] is None  # NULL densities lead the descending order
    state_line = spark.read.text(export.dataset_path(out, "stations_by_state")).first().value
    assert len(json.loads(state_line)["first_station_date"]) == 10


def test_export_readback_detects_a_missing_dataset(spark):
    marts = built_marts(spark, "sf0.001")
    out = new_run_folder(spark, "test-export")
    got = {r.dataset: (r.records, r.matches) for r in export.export_readback(spark, marts, out).collect()}
    assert got["stations_by_state"] == (None, False)


def test_publish_only_when_changed(spark):
    marts = built_marts(spark, "sf0.001")
    out, published = new_run_folder(spark, "test-export"), new_run_folder(spark, "test-published")
    export.dashboard_export(marts, out)
    first = export.publish_if_changed(spark, out, published)
    assert first.where(F.col("change") == "removed").count() == 0
    assert first.count() == sum(r.records for r in export.written_records(spark, out).collect())
    assert export.publish_if_changed(spark, out, published).count() == 0
    # A changed mart lists exactly its changed records.
    marts2 = dict(marts)
    marts2["stations_by_region"] = marts["stations_by_region"].where(F.col("region") != "NE")
    out2 = new_run_folder(spark, "test-export")
    export.dashboard_export(marts2, out2)
    changes = export.publish_if_changed(spark, out2, published).collect()
    assert {(r.dataset, r.change) for r in changes} == {("stations_by_region", "removed")}
    assert len(changes) == 1


def test_array_files_hold_the_same_records_in_order(spark):
    import os
    marts = built_marts(spark, "odd")
    lines_dir = new_run_folder(spark, "test-export")
    export.dashboard_export(marts, lines_dir)
    array_dir = new_run_folder(spark, "test-export-array")
    export.write_array_files(spark, marts, array_dir)
    for dataset in export.DATASETS:
        path = f"{array_dir}/{dataset}.json".replace("file:", "")
        assert os.path.isfile(path), dataset
        with open(path, encoding="utf-8") as f:
            doc = json.load(f)
        lines = [json.loads(r.value) for r in
                 export.exported_lines(spark, lines_dir, dataset).orderBy("_pos").collect()]
        assert (doc if isinstance(doc, list) else [doc]) == lines, dataset
    assert not any(name.startswith("_staging") for name in os.listdir(array_dir.replace("file:", "")))
    with pytest.raises(FileExistsError):
        export.write_array_files(spark, marts, array_dir)


def test_export_order_survives_many_part_files(spark):
    # Sixteen shuffle partitions without coalescing give many ordered part files.
    marts = built_marts(spark, "sf0.01")
    out = new_run_folder(spark, "test-export")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export.dashboard_export(marts, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = [f for f in os.listdir(export.dataset_path(out, "stations_by_city").replace("file:", ""))
             if f.startswith("part-")]
    assert len(files) > 1
    got = {r.dataset: r.matches for r in export.export_readback(spark, marts, out).collect()}
    assert all(got.values()), got
    published = new_run_folder(spark, "test-published")
    export.publish_if_changed(spark, out, published)
    again = {r.dataset: r.matches for r in export.export_readback(spark, marts, published).collect()}
    assert all(again.values()), again


def test_read_exported_with_explicit_schema(spark):
    marts = built_marts(spark, "sf0.001")
    out = new_run_folder(spark, "test-export")
    export.dashboard_export(marts, out)
    schema = export.normalize_export(marts["stations_by_region"]).schema
    back = export.read_exported(spark, out, "stations_by_region", schema)
    assert back.schema == schema
    assert back.count() == marts["stations_by_region"].count()
