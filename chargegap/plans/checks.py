"""Tests of the built models, to run between the build and a publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = {
    "stg_stations": ["station_id"], "stg_registrations": ["state", "year"], "stg_population": ["state_fips"],
    "stations_by_state": ["state"], "stations_by_city": ["state", "city"], "stations_over_time": ["year"],
    "station_density": ["state"], "adoption_vs_infrastructure": ["state"], "stations_by_region": ["region"],
}
WITH_STATE = ("stg_stations", "stg_registrations", "stations_by_state", "stations_by_city", "station_density",
              "adoption_vs_infrastructure")


def _result(failures: DataFrame, model: str, **tests: Column) -> DataFrame:
    """One row per test with the number that its aggregate counts."""
    counted = failures.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(t) for t, c in tests.items()])
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(t).alias("test"), F.col(t).alias("failures")) for t in tests])
    return counted.select(F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def model_tests(models: dict[str, DataFrame], geography: DataFrame) -> DataFrame:
    """A row per model and test with the failures it found: repeated keys, rows without a key,
    rows whose state the geography lacks, and states whose cities don't add up."""
    results = []
    for model, keys in KEYS.items():
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = models[model].groupBy(*keys).agg(F.count("*").alias("rows"))
        results.append(_result(per_key, model, unique_key=F.count_if(F.col("rows") > 1),
                               key_not_null=F.sum(F.when(missing, F.col("rows")))))
    states = geography.select(F.col("state").alias("known")).distinct()
    for model in WITH_STATE:
        per_state = models[model].groupBy("state").agg(F.count("*").alias("rows"))
        unknown = per_state.join(states, F.col("state") == F.col("known"), "left_anti")
        results.append(_result(unknown, model, known_state=F.sum("rows")))
    both = models["stations_by_city"].select("state", F.col("total_stations").alias("n")).union(
        models["stations_by_state"].select("state", -F.col("total_stations")))
    results.append(_result(both.groupBy("state").agg(F.sum("n").alias("n")), "stations_by_city",
                           adds_up=F.count_if(F.col("n") != 0)))
    return reduce(DataFrame.union, results)
