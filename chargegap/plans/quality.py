"""Data-quality reports over the loaded and landed tables.

Each report is a grouped aggregate over station-grain rows with a partial
(map-side) step, so a hot key -- a state, a status code or the NULL id --
reaches the shuffle as one pre-aggregated row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (DC_FAST_TOKENS, flag_dc_fast, is_plain_integer, normalize_upper,
                         scaled_ratio, strip_whitespace)
from ..operators import latest_per_key, ordered_rank
from ..sources.schemas import REGISTRATION_TEXT_COLUMNS
from .staging import current_station_rows, normalized_registrations


def load_summary(station_loaded: DataFrame) -> DataFrame:
    """Rows and share per status code, with table-wide totals on every row."""
    per_state = station_loaded.groupBy("status_code", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("ev_level2_evse_num").alias("l2"),
        F.sum("ev_dc_fast_num").alias("dc"))
    # The (status, state) partial table is bounded by codes x states; the
    # table-wide figures are windows over it.
    everything = Window.partitionBy()
    per_status = per_state.groupBy("status_code").agg(
        F.sum("rows").alias("row_count"), F.sum("l2").alias("l2"), F.sum("dc").alias("dc"),
        F.collect_set("state").alias("_states"))
    out = per_status.select(
        "status_code", "row_count",
        F.sum("row_count").over(everything).alias("total_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_states").over(everything))))
        .cast("bigint").alias("states"),
        F.coalesce(F.sum("l2").over(everything), F.lit(0)).cast("bigint").alias("total_level2_ports"),
        F.coalesce(F.sum("dc").over(everything), F.lit(0)).cast("bigint").alias("total_dc_fast_ports"))
    return out.select("status_code", "row_count",
                      scaled_ratio("row_count", "total_rows", 100, 2).alias("share_pct"),
                      "total_rows", "states", "total_level2_ports", "total_dc_fast_ports")


def null_profile(station_loaded: DataFrame) -> DataFrame:
    """Missing count and rate for every column (an empty connector list counts
    as missing), from one pass over the table."""
    cols = station_loaded.columns
    missing = []
    for c in cols:
        cond = F.col(c).isNull()
        if c == "ev_connector_types":
            cond = cond | (F.size(F.col(c)) == 0)
        missing.append(F.count_if(cond).alias(c))
    wide = station_loaded.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    long = wide.unpivot(["_rows"], cols, "column_name", "missing")
    rate = F.when(F.col("_rows") > 0, F.col("missing").cast("double") / F.col("_rows").cast("double"))
    return long.select("column_name", F.col("missing").cast("bigint"), rate.alias("missing_rate"),
                       F.col("_rows").cast("bigint").alias("row_count"))


def _crosstab(rows: DataFrame, a: str, b: str) -> DataFrame:
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("stations"))
    total = F.sum("stations").over(Window.partitionBy())
    return cells.select(a, b, "stations",
                        (F.col("stations").cast("double") / total.cast("double")).alias("share"))


def port_null_pattern(station_loaded: DataFrame) -> DataFrame:
    """Current stations by whether a level-2 and a DC port count are reported."""
    kept = current_station_rows(station_loaded, "ev_connector_types").select(
        F.col("ev_level2_evse_num").isNotNull().alias("level2_reported"),
        F.col("ev_dc_fast_num").isNotNull().alias("dc_reported"))
    return _crosstab(kept, "level2_reported", "dc_reported")


def dc_signal_crosstab(station_loaded: DataFrame) -> DataFrame:
    """Connector-based DC-fast flag against a reported DC port count."""
    kept = current_station_rows(station_loaded, "ev_connector_types").select(
        flag_dc_fast("ev_connector_types").alias("has_dc_fast"),
        F.col("ev_dc_fast_num").isNotNull().alias("dc_reported"))
    return _crosstab(kept, "has_dc_fast", "dc_reported")


def ratio_of_sums(df: DataFrame, keys: list[str], num: str, den: str, per: int = 100,
                  digits: int = 1, name: str = "ratio") -> DataFrame:
    """Re-aggregate a ratio at any grain from its numerator and denominator sums
    (never by averaging finer-grained ratios)."""
    g = df.groupBy(*keys) if keys else df.groupBy()
    agg = g.agg(F.sum(num).alias(num), F.sum(den).alias(den))
    return agg.select(*keys, num, den, scaled_ratio(num, den, per, digits).alias(name))


def dc_undercount_by_state(stations: DataFrame) -> DataFrame:
    """Per state, DC-fast stations reporting no DC port count, and the reverse."""
    dc, ports = F.col("has_dc_fast"), F.col("dc_fast_ports")
    agg = stations.groupBy("state").agg(
        F.count_if(dc).alias("stations_with_dc_fast"),
        F.count_if(dc & (ports == 0)).alias("dc_without_ports"),
        F.count_if(~dc & (ports > 0)).alias("ports_without_flag"))
    return agg.select("state", "stations_with_dc_fast", "dc_without_ports", "ports_without_flag",
                      scaled_ratio("dc_without_ports", "stations_with_dc_fast", 100, 1)
                      .alias("undercount_pct"))


def duplicate_station_report(station_loaded: DataFrame) -> DataFrame:
    """Station ids stored more than once: rows, loads, exact repeats, newest load.

    Exact repeats collapse in a first aggregate over whole rows, so the per-id
    aggregate only sees distinct rows."""
    whole = station_loaded.groupBy(*station_loaded.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy("station_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.size(F.collect_set("_ingested_at")).alias("loads"),
        F.max("_ingested_at").alias("newest_ingested_at"))
    return per_id.where(F.col("row_count") > 1).select(
        "station_id", F.col("row_count").cast("bigint"), F.col("loads").cast("bigint"),
        (F.col("row_count") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
        "newest_ingested_at")


def city_name_variants(station_loaded: DataFrame) -> DataFrame:
    """(state, normalized city) groups with two or more raw spellings."""
    kept = current_station_rows(station_loaded, "city").where(F.col("city").isNotNull())
    agg = kept.groupBy("state", normalize_upper("city").alias("norm_city")).agg(
        F.count_distinct("city").alias("spellings"), F.count(F.lit(1)).alias("stations"))
    return agg.where(F.col("spellings") >= 2).select(
        "state", F.col("norm_city").alias("city"), F.col("spellings").cast("bigint"),
        F.col("stations").cast("bigint"))


def connector_token_counts(station_loaded: DataFrame) -> DataFrame:
    """Current stations offering each connector token, and the DC-fast tokens."""
    kept = current_station_rows(station_loaded, "ev_connector_types").select("ev_connector_types")
    tokens = kept.select(F.explode(F.array_distinct(
        F.filter("ev_connector_types", lambda t: t.isNotNull()))).alias("token"))
    agg = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("stations"))
    return agg.select("token", "stations",
                      F.col("token").isin(list(DC_FAST_TOKENS)).alias("dc_fast_token"))


def connector_mix_by_state(station_loaded: DataFrame) -> DataFrame:
    """Per state (as stored) and connector token (exact), the current stations
    offering it and their share of the state's current stations."""
    kept = current_station_rows(station_loaded, "ev_connector_types").select("state", "ev_connector_types")
    # A NULL token stands for the station itself, so that one aggregate counts both.
    tokens = kept.select("state", F.explode(F.array_distinct(F.concat(
        F.coalesce("ev_connector_types", F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))).alias("token"))
    per = tokens.groupBy("state", "token").agg(F.count(F.lit(1)).alias("stations"))
    total = F.max(F.when(F.col("token").isNull(), F.col("stations"))).over(Window.partitionBy("state"))
    return per.withColumn("state_stations", total).where("token is not null").select(
        "state", "token", "stations", scaled_ratio("stations", "state_stations", 100, 1).alias("share_pct"))


def approx_distinct_cities(stations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalized cities per state.  Each
    state's sketch is a fixed-size buffer merged across partitions."""
    return stations.groupBy("state").agg(
        F.approx_count_distinct("city", rsd=relative_error).cast("bigint").alias("approx_cities"))


# -- registrations -------------------------------------------------------------------

def registration_years(registration_loaded: DataFrame) -> DataFrame:
    """Years present in the registration table with their row counts, ranked."""
    years = (registration_loaded.where(F.col("year").isNotNull()).groupBy("year")
             .agg(F.count(F.lit(1)).alias("row_count")))
    return ordered_rank(years, [F.col("year").asc()]).select("year", "row_count", "rank")


def registrations_from_components(registration_loaded: DataFrame) -> DataFrame:
    """Registrations per state and year rebuilt from BEV and PHEV rows."""
    rows = normalized_registrations(registration_loaded).where(
        F.col("vehicle_type").isin("BEV", "PHEV"))
    latest = latest_per_key(rows, ["state", "year", "vehicle_type"], ["_ingested_at"])
    t = F.col("vehicle_type")
    agg = latest.groupBy("state", "year").agg(
        F.max(F.when(t == "BEV", F.col("ev_count"))).alias("bev_count"),
        F.max(F.when(t == "PHEV", F.col("ev_count"))).alias("phev_count"))
    return agg.select("state", "year", "bev_count", "phev_count",
                      (F.coalesce("bev_count", F.lit(0)) + F.coalesce("phev_count", F.lit(0)))
                      .alias("ev_count"))


def registration_row_is_bad() -> Column:
    """A landed registration row breaks the strict rules: a NULL field, or a year
    or count that is not a plain integer once whitespace is stripped."""
    any_null = None
    for c in REGISTRATION_TEXT_COLUMNS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    numbers_ok = (is_plain_integer(strip_whitespace("year"))
                  & is_plain_integer(strip_whitespace("ev_count")))
    return any_null | ~F.coalesce(numbers_ok, F.lit(False))


def registration_load_rejects(registration_landing: DataFrame) -> DataFrame:
    """Per landed registration file: rows, rows breaking the strict rules, and
    whether the file can load."""
    bad = registration_row_is_bad()
    agg = registration_landing.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(bad).alias("bad_rows"))
    return agg.select("file_name", "landed_at", "row_count", "bad_rows",
                      (F.col("bad_rows") == 0).alias("loaded"))
