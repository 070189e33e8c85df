"""The history of every station, put together from the daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import latest_per_key
from .loads import filter_source_scope, landed_files, snapshot_date, type_station_rows, utc_now


def station_history(landing: DataFrame) -> DataFrame:
    """Versions of each station's data, with the dates between which they held.

    A version is an unbroken run of snapshots in which the station is present with the same
    data.  ``valid_to`` is the date of the first snapshot after it, NULL while it holds.  So
    the versions valid on a snapshot's date are that snapshot's stations.  Files without a date
    in their name are left out; of several rows in one snapshot the last updated one counts.
    """
    spark = landing.sparkSession
    dates = sorted({f.date for f in landed_files(landing) if f.date})
    days = spark.createDataFrame(list(zip(dates, range(len(dates)), [*dates[1:], None])),
                                 "snapshot_date date, day int, next_date date")
    dated = filter_source_scope(landing).withColumn("snapshot_date", snapshot_date("snapshot_file")).where(
        "snapshot_date is not null")
    typed = type_station_rows(dated, utc_now(), "snapshot_date").drop("_ingested_at").where("station_id is not null")
    data = [c for c in typed.columns if c not in ("station_id", "snapshot_date")]
    # One shuffle by station serves all steps below.
    rows = latest_per_key(typed.repartition("station_id"), ["station_id", "snapshot_date"], ["updated_at"])
    rows = rows.select("station_id", "snapshot_date", F.struct(*data).alias("data")).join(F.broadcast(days), "snapshot_date")
    by_day = Window.partitionBy("station_id").orderBy("day")
    same = (F.lag("day").over(by_day) == F.col("day") - 1) & F.lag("data").over(by_day).eqNullSafe(F.col("data"))
    rows = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(by_day))
    return rows.groupBy("station_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max(F.struct("day", "next_date"))["next_date"].alias("valid_to"),
        F.first("data").alias("data")).select("station_id", "valid_from", "valid_to", "data.*")
