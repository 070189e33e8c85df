"""Column expressions on small hand-made inputs, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from chargegap.functions import (compact_number, decode_status, flag_dc_fast, iso_timestamp_utc,
                                 lenient_date, lenient_double, lenient_long, normalize_upper,
                                 pad_fips, region_label, scaled_ratio, split_connectors)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_scaled_ratio_rounds_quotient_to_six_decimals_first(spark):
    df = spark.createDataFrame(
        [(568, 643816, 100000, 2), (72000, 690, 1, 1), (72000, 3104817, 100000, 2),
         (5367, 31743, 100, 1), (1, 0, 100, 1), (None, 5, 100, 1), (5, None, 100, 1),
         (1, 3, 1000, 3), (2, 3, 1, 1)],
        "n bigint, d bigint, p int, k int")
    got = [df.select(scaled_ratio(F.col("n"), F.col("d"), p, k)).collect()[i][0]
           for i, (p, k) in enumerate([(100000, 2), (1, 1), (100000, 2), (100, 1), (100, 1),
                                       (100, 1), (100, 1), (1000, 3), (1, 1)])]
    assert got == [88.2, 104.3, 2319.0, 16.9, None, None, None, 333.333, 0.7]


def test_lenient_long_rounds_half_away_and_rejects_text(spark):
    values = ["2.0", " 3", "n/a", "", None, "2.5", "-2.5", "7 ", "1e2", "0x10", "NaN", " 5000001042"]
    assert one_col(spark, values, lenient_long) == [2, 3, None, None, None, 3, -3, 7, 100, None,
                                                     None, 5000001042]


def test_lenient_double(spark):
    values = ["25.484269", "-89.9", "", "NaN", "Infinity", " 1.5 ", "abc", None]
    assert one_col(spark, values, lenient_double) == [25.484269, -89.9, None, None, None, 1.5,
                                                       None, None]


def test_lenient_date_two_formats(spark):
    values = ["2020-03-11", "09/27/2013", "soon", "", "2024", "2020-1-5", "13/45/2020", None]
    assert one_col(spark, values, lenient_date) == [
        dt.date(2020, 3, 11), dt.date(2013, 9, 27), None, None, None, None, None, None]


def test_iso_timestamp_to_utc(spark):
    values = ["2023-08-16 00:33:51", "2019-03-17T23:34:15Z", "2025-01-20T16:19:12-05:00",
              "2026-01-31T02:01:52+00:00", "2024-01-01T00:00:00+0530", "2024-01-01", "", "soon", None,
              "2024-01-01T00:00:00-03", "2024-01-01 12:00:00.250Z"]
    assert one_col(spark, values, iso_timestamp_utc) == [
        dt.datetime(2023, 8, 16, 0, 33, 51), dt.datetime(2019, 3, 17, 23, 34, 15),
        dt.datetime(2025, 1, 20, 21, 19, 12), dt.datetime(2026, 1, 31, 2, 1, 52),
        dt.datetime(2023, 12, 31, 18, 30), None, None, None, None,
        dt.datetime(2024, 1, 1, 3, 0), dt.datetime(2024, 1, 1, 12, 0, 0, 250000)]


def test_split_connectors_on_whitespace_runs(spark):
    values = ["J1772  CCS", " TESLA ", "", None, "J1772\tNEMA520"]
    assert one_col(spark, values, split_connectors) == [
        ["J1772", "CCS"], ["TESLA"], [], [], ["J1772", "NEMA520"]]


def test_dc_flag_is_exact_and_never_null(spark):
    df = spark.createDataFrame(
        [(["J1772", "CCS"],), (["ccs"],), (["CCS2"],), ([],), (None,), ([None, "J3400"],),
         ([None, "J1772"],), (["CHADEMO"],), (["TESLA"],)], "c array<string>")
    got = [r[0] for r in df.select(flag_dc_fast("c")).collect()]
    assert got == [True, False, False, False, False, True, False, True, True]


def test_status_decoding(spark):
    values = ["E", "P", "T", "e", "X", "", None]
    assert one_col(spark, values, decode_status) == [
        "Open", "Planned", "Temp Unavailable", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_city_normalization_trims_spaces_only(spark):
    values = [" Salem ", "salem", "Alton\t", "São Paulo", None, ""]
    assert one_col(spark, values, normalize_upper) == ["SALEM", "SALEM", "ALTON\t", "SÃO PAULO",
                                                       None, ""]


def test_pad_fips_never_cuts(spark):
    assert one_col(spark, ["6", "06", "123", "", None], pad_fips) == ["06", "06", "123", "00", None]


def test_region_labels_keep_unknown_codes(spark):
    assert one_col(spark, ["NE", "SE", "MW", "SW", "W", "XX", None], region_label) == [
        "Northeast", "Southeast", "Midwest", "Southwest", "West", "XX", None]


def test_compact_number_labels(spark):
    values = [4506800.0, 86816.0, 51.9, 0.0, 999.0, 1000.0, 1234567.0, 12.3456, 999999.0]
    assert one_col(spark, values, compact_number, "double") == [
        "4.51M", "86.8k", "51.9", "0", "999", "1.0k", "1.23M", "12.346", "1000.0k"]


def test_blank_to_null_and_connector_json_round_trip(spark):
    from chargegap.functions import blank_to_null, connectors_from_json, connectors_to_json
    assert one_col(spark, ["", " ", "x", None], blank_to_null) == [None, " ", "x", None]
    df = spark.createDataFrame([(["CCS", "J1772"],), ([],), (None,)], "c array<string>")
    back = [r[0] for r in df.select(connectors_from_json(connectors_to_json("c"))).collect()]
    assert back == [["CCS", "J1772"], [], None]


def test_ratio_of_sums_regroups_sums(spark):
    from chargegap.plans.quality import ratio_of_sums
    df = spark.createDataFrame([("A", 1, 3), ("A", 1, 1), ("B", 0, 0)], "k string, n bigint, d bigint")
    got = {r.k: r.ratio for r in ratio_of_sums(df, ["k"], "n", "d", 100, 1).collect()}
    assert got == {"A": 50.0, "B": None}


def test_exact_mean_is_independent_of_partitioning(spark):
    from decimal import Decimal

    from chargegap.functions import exact_mean
    values = [round(0.01 * i * 7.31 % 97, 2) for i in range(1, 400)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.coalesce(1).agg(exact_mean("x")).first()[0]
    b = df.repartition(7).agg(exact_mean("x")).first()[0]
    nums = [Decimal(str(v)) for v in values if v is not None]
    assert a == b == float(sum(nums) / len(nums))
