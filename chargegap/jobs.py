"""Entry points: each job reads the tables under a data folder ``root`` and
returns one result DataFrame.

Jobs that publish tables return what they wrote, read back.  They write to the
warehouse and published folder given to them, which last from run to run, or else
to new folders under the session's ``spark.checkpoint.dir`` (shared by the cluster).  Model parameters used by the jobs: registration
year 2024 and, for the yearly series, as-of year 2026.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .plans import (build, checks, cities, dashboard, export, history, insights, loaders, loads, marts, places,
                    quality, snapshots)
from .plans.models import Models
from .session import new_run_folder
from .sources.tables import read_table
from .sources.warehouse import Warehouse

# Year of the registration figures joined to the marts.
REGISTRATION_YEAR = 2024
# Last year of the yearly series.
AS_OF_YEAR = 2026
# Slider position of the growth view.
GROWTH_UNTIL_YEAR = 2015


def _models(spark: SparkSession, root: str) -> Models:
    return Models.from_tables(spark, root, registration_year=REGISTRATION_YEAR,
                              as_of_year=AS_OF_YEAR)


def _warehouse(spark: SparkSession, folder: str | None = None) -> Warehouse:
    return Warehouse(spark, folder or new_run_folder(spark, "warehouse"))


def _published_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build one mart and replace its table in a run warehouse."""
    return _warehouse(spark).replace(_models(spark, root).get(name), "analytics", name)


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _models(spark, root).get(name)


def _all_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Build the six marts once into a run warehouse and read them back, so the
    datasets derived from them do not recompute the station deduplication."""
    m = _models(spark, root)
    build.build_models(spark, m, _warehouse(spark))
    names = ["stations_by_state", "stations_by_city", "station_density",
             "adoption_vs_infrastructure", "stations_by_region", "stations_over_time"]
    out = {n: m.get(n) for n in names}
    out["national_kpis"] = insights.national_kpis(out["adoption_vs_infrastructure"])
    return out


# -- loads ---------------------------------------------------------------------

def station_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest landed snapshot into a fresh warehouse, then build."""
    return loaders.load_station_snapshot(
        spark, read_table(spark, root, "station_landing"), _warehouse(spark),
        read_table(spark, root, "registration_loaded"), read_table(spark, root, "population_loaded"),
        read_table(spark, root, "state_geography"), as_of_year=AS_OF_YEAR)


def registration_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed registration file in landing order: strict numbers, bad files load
    nothing, good files replace their years."""
    return loaders.load_registration_history(read_table(spark, root, "registration_landing"),
                                              _warehouse(spark))


def population_vintage_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every census response in fetch order: header-bound records, territory dropped,
    FIPS padded, each vintage replaced."""
    return loaders.load_population_history(read_table(spark, root, "census_landing"),
                                            _warehouse(spark))


def geography_seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the state geography dimension whole, FIPS codes kept as two-character text."""
    return loaders.load_geography(read_table(spark, root, "state_geography"), _warehouse(spark))


def station_freshness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per source status check: the source's last update (UTC) and whether a new station
    pull is needed."""
    return loads.freshness_gate(read_table(spark, root, "source_checks"),
                                read_table(spark, root, "station_loaded"))


def station_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed values, written to a quarantine table beside the load."""
    rejects = loads.station_load_rejects(read_table(spark, root, "station_landing"))
    return _warehouse(spark).replace(rejects, "raw", "station_load_rejects")


def registration_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Per landed registration file: rows, rows breaking the strict rules, and whether it
    can load."""
    return quality.registration_load_rejects(read_table(spark, root, "registration_landing"))


# -- model build and export ------------------------------------------------------

def model_build(spark: SparkSession, root: str, select: list[str] | None = None,
                warehouse: str | None = None) -> DataFrame:
    """Build the staging views and the six marts in lineage order (optionally only
    `select`, from the other marts as stored); rows per model."""
    return build.build_models(spark, _models(spark, root), _warehouse(spark, warehouse), select)


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the datasets and report the records written to each."""
    out_dir = new_run_folder(spark, "export")
    export.dashboard_export(_all_marts(spark, root), out_dir)
    return export.written_records(spark, out_dir)


def export_readback(spark: SparkSession, root: str) -> DataFrame:
    """Export, then read every dataset back with its schema and check records and order
    against the marts."""
    marts_ = _all_marts(spark, root)
    out_dir = new_run_folder(spark, "export")
    export.dashboard_export(marts_, out_dir)
    return export.export_readback(spark, marts_, out_dir)


def publish_if_changed(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Export, then replace the published copy if a dataset differs: records added and
    removed.  The first publication adds every record."""
    marts_ = _all_marts(spark, root)
    out_dir = new_run_folder(spark, "export")
    export.dashboard_export(marts_, out_dir)
    return export.publish_if_changed(spark, out_dir, published or new_run_folder(spark, "published"))


def _run_snapshots(spark: SparkSession, root: str, wh: Warehouse, published: str) -> DataFrame:
    loaders.load_registration_history(read_table(spark, root, "registration_landing"), wh)
    loaders.load_population_history(read_table(spark, root, "census_landing"), wh)
    loaders.load_geography(read_table(spark, root, "state_geography"), wh)
    return dashboard.run_snapshots(read_table(spark, root, "station_landing"), wh, published, AS_OF_YEAR)


def landing_to_dashboard(spark: SparkSession, root: str, warehouse: str | None = None,
                         published: str | None = None) -> DataFrame:
    """Load every source, then apply the landed snapshots one by one, rebuild after each and
    publish what changed: a row per snapshot file."""
    wh = _warehouse(spark, warehouse)
    return _run_snapshots(spark, root, wh, published or f"{wh.root}/published")


def warehouse_rollback(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """Apply all landed snapshots, then undo that of `date` (by default the last one): stations
    per state before and after."""
    wh = _warehouse(spark)
    _run_snapshots(spark, root, wh, f"{wh.root}/published")
    return dashboard.roll_back(wh, f"{wh.root}/published", date, AS_OF_YEAR)


# -- staging -----------------------------------------------------------------------

def stg_stations(spark: SparkSession, root: str) -> DataFrame:
    """Current station list: newest row per station id, normalized city, zero-filled ports,
    DC-fast flag, status label."""
    return _mart(spark, root, "stg_stations")


def stg_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registration totals per state and year from the all-vehicle rows, newest load
    winning."""
    return _mart(spark, root, "stg_registrations")


def stg_population(spark: SparkSession, root: str) -> DataFrame:
    """Latest population per FIPS code: newest vintage, then newest load."""
    return _mart(spark, root, "stg_population")


# -- marts ---------------------------------------------------------------------------

def stations_by_state(spark: SparkSession, root: str) -> DataFrame:
    """State mart: station counts by status, port totals, DC-fast stations, first opening
    date."""
    return _published_mart(spark, root, "stations_by_state")


def stations_by_city(spark: SparkSession, root: str) -> DataFrame:
    """City mart: station counts, open stations, port totals and DC-fast stations per state
    and city."""
    return _published_mart(spark, root, "stations_by_city")


def station_density(spark: SparkSession, root: str) -> DataFrame:
    """Density mart: stations, open stations and level-2 ports per 100,000 residents."""
    return _published_mart(spark, root, "station_density")


def adoption_vs_infrastructure(spark: SparkSession, root: str) -> DataFrame:
    """Adoption mart (the flagship): vehicles per station and per 100,000 residents per
    state."""
    return _published_mart(spark, root, "adoption_vs_infrastructure")


def stations_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mart: openings per year since 2000 by charger class, with running totals."""
    return _published_mart(spark, root, "stations_over_time")


def stations_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Region mart: sums and ratios of sums per region."""
    return _published_mart(spark, root, "stations_by_region")


def stations_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """The station rollup at state and ZIP grain."""
    return marts.stations_by_zip(_models(spark, root).stations("zip"))


# -- insights -----------------------------------------------------------------------------

def national_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures: all stations, all vehicles, vehicles per station."""
    return insights.national_kpis(_mart(spark, root, "adoption_vs_infrastructure"))


def overview_kpis(spark: SparkSession, root: str, threshold: float = 50) -> DataFrame:
    """Overview tiles: totals, mean state density, states above the gap threshold."""
    return insights.overview_kpis(_mart(spark, root, "adoption_vs_infrastructure"), threshold)


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """Compact display labels (4.51M, 86.8k) for the headline figures."""
    return insights.kpi_labels(national_kpis(spark, root))


def mean_gap_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of state vehicles-per-station per region and nationwide."""
    return insights.mean_gap_by_region(_mart(spark, root, "adoption_vs_infrastructure"),
                                       read_table(spark, root, "state_geography"))


def ratio_of_sums_by_region(spark: SparkSession, root: str) -> DataFrame:
    """DC-fast percent and level-2 ports per station per region, from sums."""
    return insights.ratio_of_sums_by_region(_mart(spark, root, "stations_by_state"),
                                            read_table(spark, root, "state_geography"))


def region_dc_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per region: states, stations, and states reporting any DC ports."""
    return insights.region_dc_coverage(_mart(spark, root, "stations_by_state"),
                                       read_table(spark, root, "state_geography"))


def density_map(spark: SparkSession, root: str) -> DataFrame:
    """Choropleth data: states with a density value."""
    return insights.density_map(_mart(spark, root, "station_density"))


def adoption_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data: adoption rate against density, with a marker weight."""
    return insights.adoption_scatter(_mart(spark, root, "adoption_vs_infrastructure"))


def charger_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per state: DC-fast against other stations, as counts and shares."""
    return insights.charger_mix(_mart(spark, root, "stations_by_state"))


def bi_state_metrics(spark: SparkSession, root: str) -> DataFrame:
    """BI map metrics: ISO code, DC-fast percent, level-2 ports per station."""
    return insights.bi_state_metrics(_mart(spark, root, "stations_by_state"))


def state_profile(spark: SparkSession, root: str, states: list[str] | None = None) -> DataFrame:
    """State drill-down cards (all states, or `states`)."""
    m = _models(spark, root)
    # Three marts start from this one, so it is built once and read back.
    m.overrides["stations_by_state"] = _warehouse(spark).replace(m.get("stations_by_state"), "analytics", "stations_by_state")
    return insights.state_profile(m.get("stations_by_state"), m.get("station_density"),
                                  m.get("adoption_vs_infrastructure"), states)


def open_rate(spark: SparkSession, root: str) -> DataFrame:
    """Open share per state and the best-to-worst spread."""
    return insights.open_rate(_mart(spark, root, "stations_by_state"))


def export_order_ranks(spark: SparkSession, root: str) -> DataFrame:
    """1-based published position of every row of the six exported marts."""
    marts_ = _all_marts(spark, root)
    named = {d: marts_[m] for d, m in export.DATASETS.items() if d != "kpis"}
    return insights.export_order_ranks(named)


def top_states(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The `n` states with most stations."""
    return insights.top_states(_mart(spark, root, "stations_by_state"), n)


def top_states_charger_mix(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The `n` largest states split into DC-fast and other stations."""
    return insights.top_states_charger_mix(_mart(spark, root, "stations_by_state"), n)


def top_states_port_mix(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The `n` largest states with level-2, DC and total ports."""
    return insights.top_states_port_mix(_mart(spark, root, "stations_by_state"), n)


def top_cities(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The `n` cities with most stations nationwide."""
    return insights.top_cities(_mart(spark, root, "stations_by_city"), n)


def top_cities_per_state(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Each state's `n` cities with most stations."""
    return insights.top_cities_per_state(_mart(spark, root, "stations_by_city"), n)


def gap_ranking(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """States with most vehicles per station (the infrastructure gap)."""
    return insights.gap_ranking(_mart(spark, root, "adoption_vs_infrastructure"), n)


def dc_fast_penetration(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """States with the highest DC-fast share (browser rounding, ties by size)."""
    return insights.dc_fast_penetration(_mart(spark, root, "stations_by_state"), n)


def l2_ports_per_station(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """States with the fewest level-2 ports per station."""
    return insights.l2_ports_per_station(_mart(spark, root, "stations_by_state"), n)


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by stations and by vehicles per station, with labels."""
    return insights.region_ranking(_mart(spark, root, "stations_by_region"))


def growth_until(spark: SparkSession, root: str, year: int = GROWTH_UNTIL_YEAR) -> DataFrame:
    """The growth series up to `year` with cumulative totals by charger class."""
    return insights.growth_until(_mart(spark, root, "stations_over_time"), year)


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of the cumulative total over calendar year - 1, with a badge label."""
    return insights.yoy_growth(_mart(spark, root, "stations_over_time"))


def nearest_year(spark: SparkSession, root: str, first: int = 1995, last: int = 2030) -> DataFrame:
    """For each target year, the closest series year (earlier wins ties)."""
    return insights.nearest_year(insights.year_targets(spark, first, last),
                                 _mart(spark, root, "stations_over_time"))


def total_as_of(spark: SparkSession, root: str, first: int = 1995, last: int = 2030) -> DataFrame:
    """For each target year, the cumulative total of the last series year at or before it."""
    return insights.total_as_of(insights.year_targets(spark, first, last),
                                _mart(spark, root, "stations_over_time"))


# -- quality ---------------------------------------------------------------------------------

def registration_years(spark: SparkSession, root: str) -> DataFrame:
    """Registration years present, with row counts, ranked."""
    return quality.registration_years(read_table(spark, root, "registration_loaded"))


def registrations_from_components(spark: SparkSession, root: str) -> DataFrame:
    """Registrations rebuilt from battery-electric and plug-in hybrid rows."""
    return quality.registrations_from_components(read_table(spark, root, "registration_loaded"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Post-load check: rows and share per status code, states, port totals."""
    return quality.load_summary(read_table(spark, root, "station_loaded"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and rate for every column of the station table."""
    return quality.null_profile(read_table(spark, root, "station_loaded"))


def port_null_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Current stations by whether level-2 and DC port counts are reported."""
    return quality.port_null_pattern(read_table(spark, root, "station_loaded"))


def dc_signal_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Connector-based DC-fast flag against a reported DC port count."""
    return quality.dc_signal_crosstab(read_table(spark, root, "station_loaded"))


def dc_undercount_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state, DC-fast stations without a DC port count, and the reverse."""
    return quality.dc_undercount_by_state(_models(spark, root).stations("open_date"))


def duplicate_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Station ids stored more than once: rows, loads, exact repeats."""
    return quality.duplicate_station_report(read_table(spark, root, "station_loaded"))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose raw spellings differ only by case or surrounding spaces."""
    return quality.city_name_variants(read_table(spark, root, "station_loaded"))


def connector_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current stations offering each connector token; which tokens are DC-fast."""
    return quality.connector_token_counts(read_table(spark, root, "station_loaded"))


def approx_distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cities per state (HyperLogLog++)."""
    return quality.approx_distinct_cities(_models(spark, root).stations("city"))


# -- snapshots ---------------------------------------------------------------------------------

def snapshot_diff(spark: SparkSession, root: str, new_file: str | None = None,
                  old_file: str | None = None) -> DataFrame:
    """Rows added and removed between two landed snapshots, repeats counted."""
    return snapshots.snapshot_diff(read_table(spark, root, "station_landing"), new_file, old_file)


def snapshot_churn_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and state: stations added, removed and changed in status."""
    return snapshots.snapshot_churn_by_state(read_table(spark, root, "station_landing"))


def stations_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """State station totals for every landed snapshot day."""
    return snapshots.stations_by_snapshot(read_table(spark, root, "station_landing"))


# -- trends ------------------------------------------------------------------------------------

def state_growth_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Openings per state and year since 2000 with running totals per state."""
    return insights.state_growth_by_year(_models(spark, root).stations("open_date"), AS_OF_YEAR)


def registration_growth(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per state and year next to calendar year - 1, with the percent change."""
    return insights.registration_growth(_mart(spark, root, "stg_registrations"))


def gap_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per station per state and year, counting stations opened by then."""
    m = _models(spark, root)
    return insights.gap_trend_by_state(m.stations("open_date"), m.get("stg_registrations"))


def connector_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Current stations per state offering each connector token, and their share."""
    return quality.connector_mix_by_state(read_table(spark, root, "station_loaded"))


def station_closures(spark: SparkSession, root: str) -> DataFrame:
    """Stations last seen in one snapshot and gone from every later one, per state and day."""
    return snapshots.station_closures(read_table(spark, root, "station_landing"))


# -- history, places and cities -------------------------------------------------------------

def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each station's data with the dates between which it held, as a table."""
    return _warehouse(spark).replace(history.station_history(read_table(spark, root, "station_landing")),
                                     "curated", "station_history")


def distance_to_fast_charging(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every station without fast charging to the nearest open one that has it."""
    return places.distance_to_fast_charging(_mart(spark, root, "stg_stations"), new_run_folder(spark, "distances"))


def misplaced_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stations whose `k` nearest neighbours are all in other states."""
    return places.misplaced_stations(_mart(spark, root, "stg_stations"), new_run_folder(spark, "misplaced"), k)


def fast_charging_networks(spark: SparkSession, root: str, reach_km: float = 80) -> DataFrame:
    """Open fast-charging stations, grouped by which of them a car with this reach can get to."""
    return places.fast_charging_networks(_mart(spark, root, "stg_stations"), new_run_folder(spark, "networks"), reach_km)


def station_map_tiles(spark: SparkSession, root: str, first_zoom: int = places.FIRST_ZOOM,
                      last_zoom: int = places.LAST_ZOOM) -> DataFrame:
    """Station counts per map tile and zoom level."""
    return places.station_map_tiles(_mart(spark, root, "stg_stations"), first_zoom, last_zoom)


def city_density(spark: SparkSession, root: str) -> DataFrame:
    """City density mart: stations, open stations and level-2 ports per 100,000 residents."""
    density = cities.city_density(_mart(spark, root, "stations_by_city"), read_table(spark, root, "city_population"))
    return _warehouse(spark).replace(density, "analytics", "city_density")


def expansion_plan(spark: SparkSession, root: str, budget: int = 10000) -> DataFrame:
    """Where `budget` new stations relieve most residents per station."""
    return cities.expansion_plan(_mart(spark, root, "stations_by_city"), read_table(spark, root, "city_population"), budget)


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build all models, then test the views and tables as built."""
    m = _models(spark, root)
    build.build_models(spark, m, _warehouse(spark))
    return checks.model_tests({name: m.get(name) for name in checks.KEYS}, read_table(spark, root, "state_geography"))
