"""Loads of landed files into the raw tables.

* Stations: the newest daily snapshot replaces the whole table (stations absent
  from it disappear); text is typed leniently, a bad value becomes NULL.
* Registrations: strict numbers; a file with any bad value loads nothing; a good
  file replaces the years it contains.
* Population: header-first JSON arrays from the census; a bad response loads
  nothing; a good one replaces its vintage year.
* Geography: the state dimension, replaced whole.

The landed inputs are DataFrames (from ``sources.landing`` readers or from a
landing table), so the same code serves files and tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (is_plain_integer, iso_timestamp_utc, lenient_date, lenient_double,
                         lenient_long, pad_fips, split_connectors, strip_whitespace)
from ..sources.schemas import STATION_COUNTRY, STATION_FUEL, STATION_LOADED
from .quality import registration_row_is_bad

# Census FIPS codes left out of population (the territory).
EXCLUDED_FIPS = ("72",)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp_ingested_at(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add the load time shared by every row of one load."""
    return df.withColumn("_ingested_at", ntz_literal(at or utc_now()))


def snapshot_date(file_col: Column | str = "snapshot_file") -> Column:
    """The YYYYMMDD date carried in a snapshot file name."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.try_to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")


def filter_source_scope(landing: DataFrame, fuel: str = STATION_FUEL,
                        country: str = STATION_COUNTRY) -> DataFrame:
    """Keep the electric, US rows of the station feed (exact match)."""
    return landing.where((F.col("fuel_type_code") == fuel) & (F.col("country") == country))


# Typed station fields: output name -> (landed text column, typing rule).
STATION_TYPED_FIELDS = {
    "station_id": ("id", lenient_long),
    "latitude": ("latitude", lenient_double),
    "longitude": ("longitude", lenient_double),
    "ev_level1_evse_num": ("ev_level1_evse_num", lenient_long),
    "ev_level2_evse_num": ("ev_level2_evse_num", lenient_long),
    "ev_dc_fast_num": ("ev_dc_fast_count", lenient_long),
    "open_date": ("open_date", lenient_date),
    "updated_at": ("updated_at", iso_timestamp_utc),
}


def type_station_rows(landing: DataFrame, ingested_at: _dt.datetime, *kept: str) -> DataFrame:
    """Type landed station text: lenient numbers, dates and timestamps (a bad
    value gives NULL and the row stays), connector tokens split on whitespace,
    text fields as given.  The columns ``kept`` go before them."""
    typed = {name: rule(F.col(src)) for name, (src, rule) in STATION_TYPED_FIELDS.items()}
    return landing.select(
        *kept, typed["station_id"].alias("station_id"), "station_name", "city", "state", "zip",
        typed["latitude"].alias("latitude"), typed["longitude"].alias("longitude"),
        typed["ev_level1_evse_num"].alias("ev_level1_evse_num"),
        typed["ev_level2_evse_num"].alias("ev_level2_evse_num"),
        typed["ev_dc_fast_num"].alias("ev_dc_fast_num"),
        split_connectors("ev_connector_types").alias("ev_connector_types"),
        "status_code", typed["open_date"].alias("open_date"),
        typed["updated_at"].alias("updated_at"),
        ntz_literal(ingested_at).alias("_ingested_at"),
    ).select(*kept, *[F.col(f.name).cast(f.dataType) for f in STATION_LOADED.fields])


class LandedFile(NamedTuple):
    name: str
    date: _dt.date | None
    landed_at: _dt.datetime


def landed_files(landing: DataFrame) -> list[LandedFile]:
    """The snapshot files of a landing table by name date (without one first), then name.  Reads
    the file columns only and brings one row for each file to the driver."""
    rows = landing.groupBy("snapshot_file").agg(snapshot_date("snapshot_file"), F.min("landed_at")).collect()
    return sorted((LandedFile(*r) for r in rows), key=lambda f: (f.date or _dt.date.min, f.name))


def rows_of_files(landing: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows of the named files.  The names are literals, so that the scan skips other files."""
    return landing.where(F.col("snapshot_file").isin(list(names)))


def files_of_day(files: Iterable[LandedFile], date: _dt.date | None) -> list[str]:
    return [f.name for f in files if date is not None and f.date == date]


def newest_date(files: Iterable[LandedFile]) -> _dt.date | None:
    return max((f.date for f in files if f.date), default=None)


def latest_snapshot_rows(landing: DataFrame) -> DataFrame:
    """Rows of the snapshot whose file name carries the latest date, whatever its landing
    time."""
    files = landed_files(landing)
    return rows_of_files(landing, files_of_day(files, newest_date(files)))


def typed_snapshot(landing: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """The rows that a load of these landed rows writes."""
    return type_station_rows(filter_source_scope(landing), ingested_at or utc_now())


def station_snapshot_batch(landing: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """The typed rows that a load of the newest landed snapshot writes."""
    return typed_snapshot(latest_snapshot_rows(landing), ingested_at)


def station_load_rejects(landing: DataFrame) -> DataFrame:
    """Landed values that are present but fail their typing rule, one row per
    landed row and field."""
    rows = filter_source_scope(landing)
    checks = []
    for name, (src, rule) in STATION_TYPED_FIELDS.items():
        raw = F.col(src)
        rejected = raw.isNotNull() & (F.trim(raw) != "") & rule(raw).isNull()
        checks.append(F.when(rejected, F.struct(F.lit(name).alias("field"), raw.alias("value"))))
    exploded = rows.select("snapshot_file", "id",
                           F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("r"))
    return exploded.select("snapshot_file", "id", "r.field", "r.value")


# -- registrations ---------------------------------------------------------------------

def registration_history(landing: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """The registration table after loading every landed file in landed_at
    order into an empty table, where a good file replaces the years it holds.

    Equivalently, and without a driver loop over files: each year holds the rows
    of the last good file (by landing time, then name) that contains it.
    """
    bad = registration_row_is_bad()
    files = landing.groupBy("file_name").agg(F.max("landed_at").alias("_landed"),
                                             F.count_if(bad).alias("_bad"))
    good = files.where(F.col("_bad") == 0).select("file_name", "_landed")
    rows = landing.join(good, "file_name", "inner").select(
        "file_name", "_landed",
        strip_whitespace("state").alias("state"),
        strip_whitespace("state_name").alias("state_name"),
        strip_whitespace("year").try_cast("int").alias("year"),
        strip_whitespace("ev_count").try_cast("bigint").alias("ev_count"),
        strip_whitespace("vehicle_type").alias("vehicle_type"))
    file_years = rows.groupBy("year", "file_name").agg(F.max("_landed").alias("_landed"))
    w = Window.partitionBy("year").orderBy(F.col("_landed").desc(), F.col("file_name").desc())
    winners = (file_years.withColumn("_pick", F.row_number().over(w)).where("_pick = 1")
               .select("year", "file_name"))
    kept = rows.join(winners, ["year", "file_name"], "left_semi")
    return kept.select("state", "state_name", "year", "ev_count", "vehicle_type",
                       ntz_literal(ingested_at or utc_now()).alias("_ingested_at"))


def strict_registration_batch(batch: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Type one landed registration file strictly: any bad row aborts the load
    with an error naming the file."""
    bad = registration_row_is_bad()
    checked = batch.withColumn("_ok", F.when(bad, F.raise_error(F.concat(
        F.lit("malformed registration row in "), F.coalesce(F.col("file_name"), F.lit("?")))))
        .otherwise(F.lit(True)))
    return checked.where("_ok").select(
        strip_whitespace("state").alias("state"),
        strip_whitespace("state_name").alias("state_name"),
        strip_whitespace("year").cast("int").alias("year"),
        strip_whitespace("ev_count").cast("bigint").alias("ev_count"),
        strip_whitespace("vehicle_type").alias("vehicle_type"),
        ntz_literal(ingested_at or utc_now()).alias("_ingested_at"))


# -- population ---------------------------------------------------------------------------

def census_records(census_landing: DataFrame) -> DataFrame:
    """One row per record of each census response, bound by header names, with
    ``_good`` telling whether its whole response can load."""
    arr = F.from_json(F.col("body"), "array<array<string>>")
    # A response that landed twice with one fetch time is one response.
    responses = census_landing.select("vintage_year", "fetched_at", "http_status", "body").distinct()
    parsed = responses.select("vintage_year", "fetched_at", "http_status",
                                   F.col("body").alias("_body"), arr.alias("_a"))
    header = F.get("_a", F.lit(0))
    pos = {k: F.array_position(header, k) for k in ("NAME", "B01003_001E", "state")}
    records = parsed.select(
        "vintage_year", "fetched_at", "http_status", "_body",
        F.when(F.size("_a") >= 1, F.slice("_a", 2, F.greatest(F.size("_a") - 1, F.lit(0))))
        .alias("_records"),
        *[p.alias(f"_p_{k}") for k, p in pos.items()])
    valid_doc = (F.col("_records").isNotNull() & (F.col("_p_NAME") > 0)
                 & (F.col("_p_B01003_001E") > 0) & (F.col("_p_state") > 0))
    # A response is identified by its vintage, fetch time and body.
    with_id = records.withColumn("_load", F.struct("vintage_year", "fetched_at",
                                                    F.xxhash64(F.col("_body"))))
    exploded = with_id.select(
        "_load", "vintage_year", "fetched_at", "http_status", valid_doc.alias("_doc_ok"),
        F.explode_outer("_records").alias("_r"), "_p_NAME", "_p_B01003_001E", "_p_state")

    def pick(p: str) -> Column:
        return F.try_element_at(F.col("_r"), F.col(p).cast("int"))

    out = exploded.select(
        "_load", "vintage_year", "fetched_at", "http_status", "_doc_ok",
        pick("_p_NAME").alias("name"), pick("_p_B01003_001E").alias("population_text"),
        pick("_p_state").alias("state_text"), F.col("_r").isNull().alias("_no_record"))
    rec_ok = F.col("_no_record") | F.coalesce(is_plain_integer("population_text"), F.lit(False))
    w = Window.partitionBy("_load")
    good = ((F.col("http_status") == 200) & F.col("_doc_ok")
            & F.min(rec_ok.cast("int")).over(w).cast("boolean"))
    return out.withColumn("_good", F.coalesce(good, F.lit(False)))


def census_load_report(census_landing: DataFrame) -> DataFrame:
    """One row per census response: whether it can load, and its record count."""
    recs = census_records(census_landing)
    per = recs.groupBy("_load").agg(
        F.first("vintage_year").alias("vintage_year"), F.first("fetched_at").alias("fetched_at"),
        F.first("http_status").alias("http_status"), F.bool_and("_good").alias("loaded"),
        F.count_if(~F.col("_no_record")).alias("records"))
    return per.select("vintage_year", "fetched_at", "http_status", "records", "loaded")


def population_history(census_landing: DataFrame, ingested_at: _dt.datetime | None = None,
                       excluded_fips=EXCLUDED_FIPS) -> DataFrame:
    """The population table after applying every census response in fetched_at
    order: each vintage year holds the records of its last good response."""
    recs = census_records(census_landing).where("_good")
    loads = recs.select("_load", "vintage_year", "fetched_at").distinct()
    w = Window.partitionBy("vintage_year").orderBy(F.col("fetched_at").desc(), F.col("_load").desc())
    winners = loads.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").select("_load")
    kept = (recs.join(winners, "_load", "left_semi").where(~F.col("_no_record"))
            .where(~F.col("state_text").isin(list(excluded_fips)) | F.col("state_text").isNull()))
    return kept.select(pad_fips("state_text").alias("state_fips"), F.col("name").alias("state_name"),
                       F.col("vintage_year").cast("int").alias("year"),
                       F.col("population_text").try_cast("bigint").alias("population"),
                       ntz_literal(ingested_at or utc_now()).alias("_ingested_at"))


# -- freshness ------------------------------------------------------------------------------

def freshness_gate(source_checks: DataFrame, station_loaded: DataFrame) -> DataFrame:
    """Per source check: the source's last update (UTC) and whether a new pull
    is needed -- the table is empty, or the update is strictly newer than the
    latest load.  The latest load is a scalar subquery, evaluated once."""
    last = F.when(F.col("http_status") == 200,
                  iso_timestamp_utc(F.get_json_object(F.col("body"), "$.last_updated")))
    newest_load = station_loaded.select(F.max("_ingested_at")).scalar()
    empty = ~station_loaded.select(F.lit(1)).exists()
    checks = source_checks.select("checked_at", last.alias("last_updated"))
    proceed = F.when(empty, F.lit(True)).otherwise(
        F.coalesce(F.col("last_updated") > newest_load, F.lit(False)))
    return checks.select("checked_at", "last_updated", proceed.alias("proceed"))
