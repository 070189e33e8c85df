"""Dashboard views derived from the marts: KPIs, rankings, mixes, drill-downs
and the growth series.  Every function takes mart DataFrames (state, city,
region or year grain) and returns a small DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import compact_number, exact_mean, iso_state_code, region_label, scaled_ratio
from ..operators import backward_asof, nearest_key, ordered_rank, top_n, top_n_per_group

# -- export order ---------------------------------------------------------------

# Published row order of each exported mart: a metric (descending, NULL first)
# or the year, then the row key ascending with NULL first.
EXPORT_ORDER: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "stations_by_state": ("total_stations", ("state",)),
    "stations_by_city": ("total_stations", ("state", "city")),
    "ev_density": ("stations_per_100k", ("state",)),
    "adoption_vs_infrastructure": ("evs_per_station", ("state",)),
    "stations_by_region": ("total_stations", ("region",)),
    "stations_over_time": (None, ("year",)),
}


def export_order(dataset: str) -> list[Column]:
    metric, keys = EXPORT_ORDER[dataset]
    order = [F.col(metric).desc_nulls_first()] if metric else []
    return order + [F.col(k).asc_nulls_first() for k in keys]


def export_row_key(dataset: str) -> Column:
    _, keys = EXPORT_ORDER[dataset]
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def export_order_ranks(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, row_key, rank) for every row of the six exported marts."""
    out = None
    for name in EXPORT_ORDER:
        ranked = ordered_rank(marts[name], export_order(name)).select(
            F.lit(name).alias("mart"), export_row_key(name).alias("row_key"), "rank")
        out = ranked if out is None else out.unionByName(ranked)
    return out


# -- headline figures -------------------------------------------------------------

def national_kpis(adoption: DataFrame) -> DataFrame:
    """Nationwide stations, vehicles and vehicles per station (a ratio of sums,
    rounded half to even at one decimal; 0 without stations)."""
    agg = adoption.agg(F.coalesce(F.sum("total_stations"), F.lit(0)).cast("bigint").alias("total_stations"),
                       F.coalesce(F.sum("ev_count"), F.lit(0)).cast("bigint").alias("total_ev_registrations"))
    ts, ev = F.col("total_stations"), F.col("total_ev_registrations")
    ratio = F.when(ts == 0, F.lit(0.0)).otherwise(F.bround(ev.cast("double") / ts.cast("double"), 1))
    return agg.select("total_stations", "total_ev_registrations", ratio.alias("avg_evs_per_station"))


def overview_kpis(adoption: DataFrame, threshold: float = 50) -> DataFrame:
    """Overview tiles: totals, the unweighted mean state density and the number of
    states whose vehicles-per-station gap is strictly above ``threshold``."""
    return adoption.agg(
        F.coalesce(F.sum("total_stations"), F.lit(0)).cast("bigint").alias("total_stations"),
        F.coalesce(F.sum("ev_count"), F.lit(0)).cast("bigint").alias("total_ev_registrations"),
        exact_mean("stations_per_100k").alias("avg_stations_per_100k"),
        F.count_if(F.col("evs_per_station") > F.lit(threshold)).alias("states_above_threshold"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """One row per headline figure with its compact display label."""
    long = kpis.select(
        F.col("total_stations").cast("double"), F.col("total_ev_registrations").cast("double"),
        F.col("avg_evs_per_station").cast("double"),
    ).unpivot([], ["total_stations", "total_ev_registrations", "avg_evs_per_station"],
              "measure", "value")
    return long.select("measure", "value", compact_number("value").alias("label"))


def mean_gap_by_region(adoption: DataFrame, geography: DataFrame) -> DataFrame:
    """Unweighted mean of state vehicles-per-station per region, plus a
    nationwide row (region NULL) over every state, matched or not."""
    placed = adoption.select("state", "evs_per_station").join(geography.select("state", "region"), "state", "left")
    both = placed.groupingSets([["region"], []], "region").agg(
        F.grouping_id().alias("_nationwide"), F.count("evs_per_station").alias("states"),
        exact_mean("evs_per_station").alias("mean_evs_per_station"))
    return both.where("_nationwide = 1 or region is not null").drop("_nationwide")


def _with_region(df: DataFrame, geography: DataFrame) -> DataFrame:
    geo = geography.select("state", "region")
    return df.join(geo, "state", "inner").where(F.col("region").isNotNull())


def ratio_of_sums_by_region(by_state: DataFrame, geography: DataFrame) -> DataFrame:
    """DC-fast percent and level-2 ports per station per region, from sums."""
    agg = _with_region(by_state, geography).groupBy("region").agg(
        F.sum("total_stations").alias("total_stations"),
        F.sum("stations_with_dc_fast").alias("stations_with_dc_fast"),
        F.sum("total_level2_ports").alias("total_level2_ports"))
    return agg.select(
        "region", "total_stations", "stations_with_dc_fast", "total_level2_ports",
        scaled_ratio("stations_with_dc_fast", "total_stations", 100, 1).alias("dc_fast_pct"),
        scaled_ratio("total_level2_ports", "total_stations", 1, 1).alias("level2_ports_per_station"))


def region_dc_coverage(by_state: DataFrame, geography: DataFrame) -> DataFrame:
    """Per region: states, stations, and how many states report any DC ports."""
    return _with_region(by_state, geography).groupBy("region").agg(
        F.count(F.lit(1)).alias("state_count"),
        F.sum("total_stations").alias("total_stations"),
        F.count_if(F.col("total_dc_fast_ports_partial") > 0).alias("states_with_dc_ports"))


# -- per-state views ------------------------------------------------------------------

def density_map(density: DataFrame) -> DataFrame:
    """States with a density value, for the choropleth."""
    return density.where(F.col("stations_per_100k").isNotNull()).select(
        "state", "state_name", "stations_per_100k", "total_stations")


def adoption_scatter(adoption: DataFrame) -> DataFrame:
    """Adoption rate against density per state, with a marker weight."""
    weight = F.greatest(F.col("total_stations").cast("double") / F.lit(200.0), F.lit(8.0))
    return adoption.where(F.col("evs_per_station").isNotNull()).select(
        "state", "state_name", "ev_adoption_rate", "stations_per_100k", "evs_per_station",
        "total_stations", weight.alias("marker_weight"))


def charger_mix(by_state: DataFrame) -> DataFrame:
    """DC-fast against all other stations per state, as counts and shares."""
    dc = F.coalesce(F.col("stations_with_dc_fast"), F.lit(0))
    other = F.coalesce(F.col("total_stations"), F.lit(0)) - dc
    total = F.col("total_stations").cast("double")

    def share(c: Column) -> Column:
        return F.when(F.col("total_stations") != 0, c.cast("double") / total)

    return by_state.select("state", "total_stations", dc.alias("dc_fast_stations"),
                           other.alias("l2_only_stations"), share(dc).alias("dc_fast_share"),
                           share(other).alias("l2_only_share"))


def bi_state_metrics(by_state: DataFrame) -> DataFrame:
    """ISO subdivision code, DC-fast percent and level-2 ports per station."""
    return by_state.select(
        "state", iso_state_code("state").alias("iso_code"), "total_stations",
        scaled_ratio("stations_with_dc_fast", "total_stations", 100, 1).alias("dc_fast_pct"),
        scaled_ratio("total_level2_ports", "total_stations", 1, 1).alias("level2_ports_per_station"))


def state_profile(by_state: DataFrame, density: DataFrame, adoption: DataFrame,
                  states: Sequence[str] | None = None) -> DataFrame:
    """The drill-down card of every state (or of ``states``)."""
    d = density.where(F.col("stations_per_100k").isNotNull()).select(
        "state", F.col("state_name").alias("_density_name"), "stations_per_100k")
    a = adoption.where(F.col("evs_per_station").isNotNull()).select(
        "state", F.col("state_name").alias("_adoption_name"), "evs_per_station",
        "infrastructure_gap_score")
    base = by_state.select("state", "total_stations", "stations_with_dc_fast")
    if states is not None:
        base = base.where(F.col("state").isin(list(states)))
    j = base.join(d, "state", "left").join(a, "state", "left")
    name = F.coalesce(F.nullif(F.col("_density_name"), F.lit("")),
                      F.nullif(F.col("_adoption_name"), F.lit("")), F.col("state"))
    return j.select("state", name.alias("state_name"), "total_stations", "stations_with_dc_fast",
                    "stations_per_100k", "evs_per_station", "infrastructure_gap_score")


def open_rate(by_state: DataFrame) -> DataFrame:
    """Open share per state, and the best-to-worst spread on every row."""
    pct = scaled_ratio("open_stations", "total_stations", 100, 1)
    rated = by_state.select("state", "open_stations", "total_stations", pct.alias("open_pct"))
    exact, all_states = F.col("open_pct").cast("decimal(20,1)"), Window.partitionBy(F.lit(1))
    spread = F.max(exact).over(all_states) - F.min(exact).over(all_states)
    return rated.withColumn("spread_pct", spread.cast("double"))


# -- rankings ----------------------------------------------------------------------------

def top_states(by_state: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("total_stations").desc(), F.col("state").asc_nulls_first()]
    return top_n(by_state, order, n).select("rank", "state", "total_stations",
                                            "stations_with_dc_fast")


def top_states_charger_mix(by_state: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_stations").desc(), F.col("state").asc_nulls_first()]
    return top_n(by_state, order, n).select(
        "rank", "state", "total_stations", F.col("stations_with_dc_fast").alias("dc_fast_stations"),
        (F.col("total_stations") - F.col("stations_with_dc_fast")).alias("l2_only_stations"))


def top_states_port_mix(by_state: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_stations").desc(), F.col("state").asc_nulls_first()]
    return top_n(by_state, order, n).select(
        "rank", "state", "total_stations", F.col("total_level2_ports").alias("level2_ports"),
        F.col("total_dc_fast_ports_partial").alias("dc_fast_ports"),
        (F.col("total_level2_ports") + F.col("total_dc_fast_ports_partial")).alias("total_ports"))


def top_cities(by_city: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("total_stations").desc(), F.col("state").asc_nulls_first(),
             F.col("city").asc_nulls_first()]
    return top_n(by_city, order, n).select("rank", "state", "city", "total_stations",
                                           "stations_with_dc_fast")


def top_cities_per_state(by_city: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("total_stations").desc(), F.col("city").asc_nulls_first()]
    return top_n_per_group(by_city, ["state"], order, n).select("state", "rank", "city",
                                                                "total_stations")


def gap_ranking(adoption: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("evs_per_station").desc(), F.col("state").asc_nulls_first()]
    ranked = top_n(adoption.where(F.col("evs_per_station").isNotNull()), order, n)
    return ranked.select("rank", "state", "state_name", "evs_per_station", "ev_count",
                         "total_stations")


def _js_round(x: Column, multiplier: float, divisor: float) -> Column:
    """Browser-style rounding in doubles, in this order of operations:
    floor(x * multiplier + 0.5) / divisor."""
    return (F.floor(x * F.lit(float(multiplier)) + F.lit(0.5)).cast("double")
            / F.lit(float(divisor)))


def dc_fast_penetration(by_state: DataFrame, n: int = 20) -> DataFrame:
    """Highest DC-fast percent (one decimal, browser rounding), ties by size."""
    ts = F.col("total_stations")
    pct = F.when(ts == 0, F.lit(0.0)).otherwise(
        _js_round(F.col("stations_with_dc_fast").cast("double") / ts.cast("double"), 1000, 10))
    rows = by_state.select("state", pct.alias("dc_fast_pct"), "stations_with_dc_fast",
                           "total_stations")
    order = [F.col("dc_fast_pct").desc(), F.col("total_stations").desc(),
             F.col("state").asc_nulls_first()]
    return top_n(rows, order, n).select("rank", "state", "dc_fast_pct", "stations_with_dc_fast",
                                        "total_stations")


def l2_ports_per_station(by_state: DataFrame, n: int = 20) -> DataFrame:
    """Fewest level-2 ports per station (one decimal, browser rounding)."""
    ts = F.col("total_stations")
    val = F.when(ts == 0, F.lit(0.0)).otherwise(
        _js_round(F.col("total_level2_ports").cast("double") / ts.cast("double"), 10, 10))
    rows = by_state.select("state", val.alias("l2_per_station"), "total_level2_ports",
                           "total_stations")
    order = [F.col("l2_per_station").asc(), F.col("total_stations").desc(),
             F.col("state").asc_nulls_first()]
    return top_n(rows, order, n).select("rank", "state", "l2_per_station", "total_level2_ports",
                                        "total_stations")


def region_ranking(by_region: DataFrame) -> DataFrame:
    """Regions ranked by stations and by vehicles per station, with labels."""
    by_size = [F.col("total_stations").desc(), F.col("region").asc_nulls_first()]
    first = ordered_rank(by_region, by_size).select(
        F.lit("total_stations").alias("metric"), "rank", "region",
        region_label("region").alias("region_label"),
        F.col("total_stations").cast("double").alias("value"))
    by_gap = [F.coalesce(F.col("evs_per_station"), F.lit(0.0)).desc()] + by_size
    second = ordered_rank(by_region, by_gap).select(
        F.lit("evs_per_station").alias("metric"), "rank", "region",
        region_label("region").alias("region_label"),
        F.col("evs_per_station").cast("double").alias("value"))
    return first.unionByName(second)


# -- growth series ----------------------------------------------------------------------

def _series_total(series: DataFrame) -> DataFrame:
    return series.select("year", (F.col("cumulative_l2_only") + F.col("cumulative_dc_fast"))
                         .alias("total"))


def growth_until(series: DataFrame, year: int) -> DataFrame:
    """The growth series up to ``year`` with cumulative totals by charger class."""
    return series.where(F.col("year") <= year).select(
        "year", "cumulative_l2_only", "cumulative_dc_fast",
        (F.col("cumulative_l2_only") + F.col("cumulative_dc_fast")).alias("cumulative_total"))


def yoy_growth(series: DataFrame) -> DataFrame:
    """Growth of the cumulative total over calendar year - 1 (not the previous
    row), as a whole percent rounded half away from zero and a badge label."""
    cur = _series_total(series)
    prev = cur.select((F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    j = cur.join(prev, "year", "left")
    pct = _whole_percent_change(F.col("total"), F.col("prev_total"))
    j = j.select("year", "total", "prev_total", pct.alias("growth_pct"))
    label = F.when(F.col("growth_pct").isNull(), F.lit("")).otherwise(
        F.concat(F.lit("+"), F.col("growth_pct").cast("string"), F.lit("% YoY")))
    return j.select("year", "total", "prev_total", "growth_pct", label.alias("label"))


def year_targets(spark: SparkSession, first: int = 1995, last: int = 2030) -> DataFrame:
    """Every integer year from ``first`` to ``last`` inclusive."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("target"))


def nearest_year(targets: DataFrame, series: DataFrame) -> DataFrame:
    """The closest series year to each target; the earlier year wins ties."""
    return nearest_key(targets, "target", series.select("year"), "year", "nearest_year")


def total_as_of(targets: DataFrame, series: DataFrame) -> DataFrame:
    """Cumulative total of the last series year at or before each target."""
    out = backward_asof(targets, "target", _series_total(series), "year", ["total"],
                        key_alias="as_of_year")
    return out.select("target", "as_of_year", "total")


# -- trends per state -------------------------------------------------------------------

def state_growth_by_year(stations: DataFrame, as_of_year: int, first_year: int = 2000) -> DataFrame:
    """Openings per state and opening year since ``first_year``, with running
    totals per state: the per-state version of the growth series.

    State x year grain; the running window is partitioned by state."""
    opened = stations.where(F.col("open_date").between(F.lit(f"{first_year}-01-01").cast("date"),
                                                       F.lit(f"{as_of_year}-12-31").cast("date")))
    yearly = opened.groupBy("state", F.year("open_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("new_stations"),
        F.count_if(F.col("has_dc_fast")).alias("new_dc_fast_stations"))
    w = (Window.partitionBy("state").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return yearly.select("state", "year", "new_stations", "new_dc_fast_stations",
                         F.sum("new_stations").over(w).alias("cumulative_stations"),
                         F.sum("new_dc_fast_stations").over(w).alias("cumulative_dc_fast"))


def _whole_percent_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100 rounded half away from zero; NULL without a base."""
    num = (cur - prev).cast("decimal(38,0)") * F.lit(100)
    return F.round(F.try_divide(num.cast("decimal(38,18)"), prev.cast("decimal(38,0)")), 0).cast("bigint")


def registration_growth(registrations: DataFrame) -> DataFrame:
    """Registered vehicles per state and year next to the figure of calendar
    year - 1, with the whole-percent change (blank when that year is absent)."""
    cur = registrations.select("state", "year", "ev_count")
    prev = registrations.select("state", (F.col("year") + 1).alias("year"),
                                F.col("ev_count").alias("prev_ev_count"))
    j = cur.join(prev, ["state", "year"], "left")
    return j.select("state", "year", "ev_count", "prev_ev_count",
                    _whole_percent_change(F.col("ev_count"), F.col("prev_ev_count")).alias("growth_pct"))


def gap_trend_by_state(stations: DataFrame, registrations: DataFrame) -> DataFrame:
    """Vehicles per station over the years: each registration year's vehicles
    divided by the state's stations opened up to the end of that year (dated
    stations only; closures are not known).

    Openings are counted per (state, year) first; a running sum over the state's
    merged stream of opening years and registration years then gives every
    registration year its count without a range join."""
    openings = (stations.where(F.col("open_date").isNotNull())
                .groupBy("state", F.year("open_date").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("_opened")))
    regs = registrations.select("state", "year", "ev_count")
    merged = (openings.select("state", "year", "_opened", F.lit(None).cast("bigint").alias("ev_count"),
                              F.lit(False).alias("_is_reg"))
              .unionByName(regs.select("state", "year", F.lit(0).cast("bigint").alias("_opened"),
                                       "ev_count", F.lit(True).alias("_is_reg"))))
    w = (Window.partitionBy("state").orderBy("year", "_is_reg")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = merged.select("state", "year", "ev_count", "_is_reg",
                            F.sum("_opened").over(w).alias("stations_opened"))
    out = running.where("_is_reg")
    return out.select("state", "year", "ev_count", F.col("stations_opened").cast("bigint"),
                      scaled_ratio("ev_count", "stations_opened", 1, 1).alias("evs_per_station"))
