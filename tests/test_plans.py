"""Shape of the physical plans: no Python in the hot path, filters and column
pruning reach the scan, and deduplication pre-aggregates before its shuffle."""

from chargegap import jobs
from chargegap.plans import loads, marts
from chargegap.plans.models import Models
from chargegap.sources.tables import read_table

from .conftest import data_dir

ROOT = "sf0.001"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_job(spark):
    root = data_dir(ROOT)
    for name in ["stg_stations", "station_density", "adoption_vs_infrastructure", "stations_by_region",
                 "snapshot_churn_by_state", "station_load_rejects", "stations_by_snapshot",
                 "duplicate_station_report", "null_profile", "load_summary", "total_as_of"]:
        text = plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_deduplication_is_partially_aggregated(spark):
    stg = Models.from_tables(spark, data_dir(ROOT)).get("stg_stations")
    text = stg._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in text
    assert "Window" not in text


def test_yearly_bound_is_a_date_range(spark):
    # The opening-year bound is a plain date range, not year(open_date), so it
    # can be pushed down wherever the rows come from a scan.
    stg = Models.from_tables(spark, data_dir(ROOT)).get("stg_stations")
    text = marts.stations_over_time(stg, 2026)._jdf.queryExecution().sparkPlan().toString()
    assert "open_date >= 2000-01-01" in text and "open_date <= 2026-12-31" in text


def test_scope_filter_is_pushed_to_parquet(spark):
    landing = read_table(spark, data_dir(ROOT), "station_landing")
    text = loads.station_snapshot_batch(landing)._jdf.queryExecution().sparkPlan().toString()
    pushed = text.split("PushedFilters:")[1].split("]")[0]
    assert "EqualTo(fuel_type_code,ELEC)" in pushed and "EqualTo(country,US)" in pushed


def test_quality_reports_read_only_needed_columns(spark):
    raw = read_table(spark, data_dir(ROOT), "station_loaded")
    from chargegap.plans import quality
    text = quality.load_summary(raw)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<state:string,ev_level2_evse_num:bigint,ev_dc_fast_num:bigint,status_code:string>" in text


def test_partitioned_landing_is_pruned_to_the_newest_snapshot(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (read_table(spark, data_dir(ROOT), "station_landing").write.partitionBy("snapshot_file")
     .parquet(f"{folder}/landing"))
    landing = spark.read.parquet(f"{folder}/landing")
    batch = loads.station_snapshot_batch(landing)
    batch.collect()
    text = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_file" in text and "= stations_20260307.csv)]" in text


def test_only_the_needed_snapshots_are_read(spark):
    from chargegap.plans import snapshots
    landing = read_table(spark, data_dir(ROOT), "station_landing")
    assert "EqualTo(snapshot_file,stations_20260307.csv)" in plan(loads.station_snapshot_batch(landing))
    text = plan(snapshots.snapshot_diff(landing))
    assert "EqualTo(snapshot_file,stations_20260307.csv)" in text
    assert "EqualTo(snapshot_file,stations_20260306.csv)" in text


def test_no_job_pairs_all_rows(spark):
    root = data_dir(ROOT)
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    for name in names:
        df = getattr(jobs, name)(spark, root)
        df.collect()
        text = plan(df)
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name


def test_top_n_limits_before_the_final_sort(spark):
    root = data_dir(ROOT)
    top = jobs.top_cities(spark, root)
    top.collect()
    assert "TakeOrderedAndProject(limit=20" in plan(top)
    per_state = jobs.top_cities_per_state(spark, root)
    per_state.collect()
    text = plan(per_state)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_state_mart_reads_only_its_columns(spark):
    plan = jobs.stations_by_state(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert not any(c in read for c in ("station_name", "latitude", "zip"))
