"""Property tests on generated small inputs: the ratio rule against exact
Python decimals, and latest-row-per-key against a direct Python statement."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargegap.functions import scaled_ratio
from chargegap.operators import latest_per_key

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_ratio(n, d, per, digits):
    if n is None or d is None or d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return float((q * per).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(0, 10 ** 9)), min_size=1, max_size=30),
       st.sampled_from([(100000, 2), (1, 1), (100, 1), (1000, 3), (100, 2)]))
def test_scaled_ratio_matches_exact_decimals(spark, pairs, rule):
    per, digits = rule
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(scaled_ratio("n", "d", per, digits)).collect()]
    assert got == [python_ratio(n, d, per, digits) for n, d in pairs]


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),   # key
                          st.integers(0, 3),                           # load
                          st.one_of(st.none(), st.integers(0, 3)),     # update
                          st.sampled_from(["a", "b", None])),          # payload
                min_size=1, max_size=40)


@SETTINGS
@given(rows)
def test_latest_per_key_matches_python(spark, data):
    df = spark.createDataFrame(data, "k int, load int, upd int, payload string")
    got = sorted(latest_per_key(df, ["k"], ["load", "upd"]).collect(),
                 key=lambda r: (r.k is not None, r.k))

    def rank(r):
        # NULL sorts lowest at every position; the payload breaks remaining ties.
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))
    best = {}
    for r in data:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    expected = sorted(best.values(), key=lambda r: (r[0] is not None, r[0]))
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    assert df.select(F.col("k")).distinct().count() == len(got)
