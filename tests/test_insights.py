"""Dashboard views on small hand-made marts: the stated examples and edge cases."""

from pyspark.sql import functions as F

from chargegap.plans import insights

SERIES = [(2000, 3, 1, 2), (2001, 4, 1, 3), (2002, 19, 5, 14), (2004, 34, 9, 25)]


def series(spark):
    return spark.createDataFrame(
        SERIES, "year int, cumulative_stations bigint, cumulative_dc_fast bigint, cumulative_l2_only bigint")


def test_yoy_growth_uses_calendar_year_before(spark):
    got = [tuple(r) for r in insights.yoy_growth(series(spark)).orderBy("year").collect()]
    assert got == [(2000, 3, None, None, ""), (2001, 4, 3, 33, "+33% YoY"),
                   (2002, 19, 4, 375, "+375% YoY"), (2004, 34, None, None, "")]


def test_yoy_growth_rounds_half_away_and_handles_zero(spark):
    s = spark.createDataFrame([(2000, 0, 0, 0), (2001, 5, 0, 5), (2002, 8, 0, 8), (2003, 6, 0, 6)],
                              "year int, cumulative_stations bigint, cumulative_dc_fast bigint, "
                              "cumulative_l2_only bigint")
    got = {r.year: r.growth_pct for r in insights.yoy_growth(s).collect()}
    # 8 over 5 is +60%; 6 over 8 is -25%; growth from 0 is blank.
    assert got == {2000: None, 2001: None, 2002: 60, 2003: -25}


def test_nearest_year_prefers_earlier_on_ties(spark):
    targets = spark.createDataFrame([(1995,), (2003,), (2002,), (2030,), (2001,)], "target int")
    got = dict(tuple(r) for r in insights.nearest_year(targets, series(spark)).collect())
    assert got == {1995: 2000, 2003: 2002, 2002: 2002, 2030: 2004, 2001: 2001}


def test_nearest_year_on_empty_series(spark):
    targets = spark.createDataFrame([(2000,)], "target int")
    empty = series(spark).where("false")
    assert [tuple(r) for r in insights.nearest_year(targets, empty).collect()] == [(2000, None)]


def test_total_as_of_looks_backward(spark):
    targets = insights.year_targets(spark, 1999, 2005)
    got = {r.target: (r.as_of_year, r.total) for r in insights.total_as_of(targets, series(spark)).collect()}
    assert got == {1999: (None, None), 2000: (2000, 3), 2001: (2001, 4), 2002: (2002, 19),
                   2003: (2002, 19), 2004: (2004, 34), 2005: (2004, 34)}


def test_growth_until(spark):
    got = [tuple(r) for r in insights.growth_until(series(spark), 2002).orderBy("year").collect()]
    assert got == [(2000, 2, 1, 3), (2001, 3, 1, 4), (2002, 14, 5, 19)]
    assert insights.growth_until(series(spark), 1999).count() == 0


def adoption(spark):
    rows = [("AA", "Alpha", 10, 100000, 50.0, 5.0, 500, 1000.0),
            ("BB", "", 20, 200000, 50.1, None, 1002, 3.5),
            ("CC", None, 30, None, None, 4.0, None, None),
            (None, "Nowhere", 1, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "state string, state_name string, total_stations bigint, population bigint, "
              "evs_per_station double, stations_per_100k double, ev_count bigint, ev_adoption_rate double")


def test_overview_threshold_is_strict(spark):
    r = insights.overview_kpis(adoption(spark)).first()
    assert (r.total_stations, r.total_ev_registrations, r.states_above_threshold) == (61, 1502, 1)
    assert abs(r.avg_stations_per_100k - 4.5) < 1e-12


def test_national_kpis_ratio_of_sums(spark):
    df = spark.createDataFrame([(86816, 4506800)], "total_stations bigint, ev_count bigint")
    assert tuple(insights.national_kpis(df).first()) == (86816, 4506800, 51.9)
    none = df.where("false")
    assert tuple(insights.national_kpis(none).first()) == (0, 0, 0.0)


def test_kpi_labels(spark):
    df = spark.createDataFrame([(86816, 4506800, 51.9)],
                               "total_stations bigint, total_ev_registrations bigint, avg_evs_per_station double")
    got = {r.measure: r.label for r in insights.kpi_labels(df).collect()}
    assert got == {"total_stations": "86.8k", "total_ev_registrations": "4.51M",
                   "avg_evs_per_station": "51.9"}


def test_scatter_weight_floor(spark):
    got = {r.state: r.marker_weight for r in insights.adoption_scatter(adoption(spark)).collect()}
    assert got == {"AA": 8.0, "BB": 8.0}
    big = spark.createDataFrame([("X", 5000, 10.0)], "state string, total_stations bigint, evs_per_station double")
    big = big.select("*", F.lit(None).cast("string").alias("state_name"),
                     F.lit(None).cast("double").alias("ev_adoption_rate"),
                     F.lit(None).cast("double").alias("stations_per_100k"))
    assert insights.adoption_scatter(big).first().marker_weight == 25.0


def by_state(spark):
    rows = [("AA", 10, 9, 3, 25, 4), ("BB", 0, 0, 0, 0, 0), ("CC", 4, 4, 1, 8, 0), (None, 2, 1, 0, 1, 1)]
    return spark.createDataFrame(
        rows, "state string, total_stations bigint, open_stations bigint, stations_with_dc_fast bigint, "
              "total_level2_ports bigint, total_dc_fast_ports_partial bigint")


def test_state_profile_name_falls_through(spark):
    density = spark.createDataFrame([("AA", "", 5.0), ("BB", "Beta", None)],
                                    "state string, state_name string, stations_per_100k double")
    adopt = spark.createDataFrame([("AA", "Alpha", 2.0, 2.0), ("CC", None, 3.0, 3.0)],
                                  "state string, state_name string, evs_per_station double, "
                                  "infrastructure_gap_score double")
    got = {r.state: r.state_name for r in insights.state_profile(by_state(spark), density, adopt).collect()}
    assert got == {"AA": "Alpha", "BB": "BB", "CC": "CC", None: None}
    only = insights.state_profile(by_state(spark), density, adopt, states=["AA"]).collect()
    assert [r.state for r in only] == ["AA"]


def test_charger_mix_shares(spark):
    rows = {r.state: r for r in insights.charger_mix(by_state(spark)).collect()}
    assert rows["AA"].dc_fast_share + rows["AA"].l2_only_share == 1.0
    assert rows["BB"].dc_fast_share is None and rows["BB"].l2_only_stations == 0


def test_browser_rounding_and_ties(spark):
    df = spark.createDataFrame([("A", 3, 1, 2), ("B", 6, 2, 4), ("C", 0, 0, 0), ("D", 8, 1, 15)],
                               "state string, total_stations bigint, stations_with_dc_fast bigint, "
                               "total_level2_ports bigint")
    pen = [tuple(r) for r in insights.dc_fast_penetration(df, 3).collect()]
    assert pen == [(1, "B", 33.3, 2, 6), (2, "A", 33.3, 1, 3), (3, "D", 12.5, 1, 8)]
    l2 = [tuple(r) for r in insights.l2_ports_per_station(df, 4).collect()]
    assert l2 == [(1, "C", 0.0, 0, 0), (2, "B", 0.7, 4, 6), (3, "A", 0.7, 2, 3), (4, "D", 1.9, 15, 8)]


def test_open_rate_spread(spark):
    rows = {r.state: r for r in insights.open_rate(by_state(spark)).collect()}
    assert rows["AA"].open_pct == 90.0 and rows["BB"].open_pct is None
    assert {r.spread_pct for r in rows.values()} == {50.0}


def test_region_ranking_null_gap_counts_as_zero(spark):
    df = spark.createDataFrame([("NE", 10, None), ("W", 10, 2.5), ("XX", 5, 1.0)],
                               "region string, total_stations bigint, evs_per_station double")
    got = [tuple(r) for r in insights.region_ranking(df).orderBy("metric", "rank").collect()]
    assert got == [("evs_per_station", 1, "W", "West", 2.5), ("evs_per_station", 2, "XX", "XX", 1.0),
                   ("evs_per_station", 3, "NE", "Northeast", None),
                   ("total_stations", 1, "NE", "Northeast", 10.0), ("total_stations", 2, "W", "West", 10.0),
                   ("total_stations", 3, "XX", "XX", 5.0)]


def test_top_n_returns_all_when_fewer(spark):
    assert insights.top_states(by_state(spark), 15).count() == 4
    got = [r.state for r in insights.top_states(by_state(spark), 2).collect()]
    assert got == ["AA", "CC"]
