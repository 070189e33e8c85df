"""Views across the landed daily station snapshots: differences between two
snapshots, day-over-day churn per state, and per-day state totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flag_dc_fast, lenient_long, split_connectors
from ..operators import multiset_diff
from ..sources.schemas import STATION_TEXT_COLUMNS
from .loads import (files_of_day, filter_source_scope, landed_files, newest_date, rows_of_files,
                    snapshot_date)


def _files_by_date(landing: DataFrame) -> DataFrame:
    """One row per snapshot file with its name date and its position among the
    distinct dates (1 = earliest).  File grain, so the window is small."""
    files = landing.select("snapshot_file").distinct().select(
        "snapshot_file", snapshot_date("snapshot_file").alias("snapshot_date"))
    seq = F.dense_rank().over(Window.orderBy(F.col("snapshot_date").asc_nulls_first()))
    return files.select("snapshot_file", "snapshot_date", seq.alias("_seq"))


def snapshot_diff(landing: DataFrame, new_file: str | None = None,
                  old_file: str | None = None) -> DataFrame:
    """Rows added and removed between two snapshots, as whole text rows with
    repeats counted.  By default the snapshots with the latest and the second
    latest name dates.  Each side reads only the rows of its own files."""
    files = landed_files(landing) if new_file is None or old_file is None else []
    latest = newest_date(files)
    second = newest_date(f for f in files if f.date and f.date < latest)
    new = rows_of_files(landing, [new_file] if new_file is not None else files_of_day(files, latest))
    old = rows_of_files(landing, [old_file] if old_file is not None else files_of_day(files, second))
    return multiset_diff(new.select(*STATION_TEXT_COLUMNS), old.select(*STATION_TEXT_COLUMNS), STATION_TEXT_COLUMNS)


def snapshot_churn_by_state(landing: DataFrame) -> DataFrame:
    """Per snapshot (after the first) and state: stations added, removed and
    with a changed set of status codes since the previous snapshot date.  A removed
    station counts under the state it had the day before."""
    dates = sorted({f.date for f in landed_files(landing)}, key=lambda d: (d is not None, d))
    days = landing.sparkSession.createDataFrame(
        list(zip(dates, range(len(dates)), [*dates[1:], None])), "snapshot_date date, day int, next_date date")
    scoped = filter_source_scope(landing).where(F.trim("id") != "").select(
        F.trim("id").alias("sid"), snapshot_date("snapshot_file").alias("date"), "state", "status_code")
    # One shuffle by station serves the daily state of each and the comparison of its days.
    per_id = scoped.repartition("sid").groupBy("sid", "date").agg(
        F.min("state").alias("state"), F.array_sort(F.collect_set(F.struct("status_code"))).alias("statuses"))
    per_id = per_id.join(F.broadcast(days), F.col("date").eqNullSafe(F.col("snapshot_date")))
    by_day = Window.partitionBy("sid").orderBy("day")
    before, after = F.lag("day").over(by_day), F.lead("day").over(by_day)
    per_id = per_id.withColumns({
        "added": (F.col("day") > 0) & ~F.coalesce(before == F.col("day") - 1, F.lit(False)),
        "changed": (before == F.col("day") - 1) & (F.lag("statuses").over(by_day) != F.col("statuses")),
        "removed": (F.col("day") < len(dates) - 1) & ~F.coalesce(after == F.col("day") + 1, F.lit(False))})
    event = lambda date, added, removed, changed: F.struct(
        F.col(date).alias("snapshot_date"), F.lit(added).alias("added"), F.lit(removed).alias("removed"),
        F.lit(changed).alias("status_changed"))
    events = F.filter(F.array(F.when(F.col("added"), event("snapshot_date", 1, 0, 0)),
                              F.when(F.col("changed"), event("snapshot_date", 0, 0, 1)),
                              F.when(F.col("removed"), event("next_date", 0, 1, 0))), lambda e: e.isNotNull())
    return per_id.select("state", F.inline(events)).groupBy("snapshot_date", "state").agg(
        *[F.sum(c).alias(c) for c in ("added", "removed", "status_changed")])


def stations_by_snapshot(landing: DataFrame) -> DataFrame:
    """State station totals for every landed snapshot date."""
    scoped = filter_source_scope(landing).select(
        snapshot_date("snapshot_file").alias("snapshot_date"), "state",
        lenient_long("id").alias("station_id"),
        (F.col("status_code") == "E").alias("is_open"),
        flag_dc_fast(split_connectors("ev_connector_types")).alias("is_dc"))
    per_id = (scoped.where(F.col("station_id").isNotNull())
              .groupBy("snapshot_date", "state", "station_id")
              .agg(F.max(F.coalesce("is_open", F.lit(False))).alias("is_open"),
                   F.max("is_dc").alias("is_dc")))
    return per_id.groupBy("snapshot_date", "state").agg(
        F.count(F.lit(1)).alias("stations"), F.count_if("is_open").alias("open_stations"),
        F.count_if("is_dc").alias("dc_fast_stations"))


def station_closures(landing: DataFrame) -> DataFrame:
    """Stations that disappear for good: per snapshot date and state, the ids
    seen for the last time in the snapshot before it (and in none of the later
    ones).  Ids still present in the newest snapshot are open."""
    scoped = filter_source_scope(landing).where(F.trim(F.col("id")) != "")
    files = _files_by_date(landing)
    seen = (scoped.join(files, "snapshot_file", "inner")
            .groupBy(F.trim("id").alias("sid"))
            .agg(F.max(F.struct("_seq", "state")).alias("last")))
    newest = files.select(F.max("_seq")).scalar()
    gone = seen.where(F.col("last._seq") < newest).select(
        (F.col("last._seq") + 1).alias("_seq"), F.col("last.state").alias("state"))
    dates = files.select("_seq", "snapshot_date").distinct()
    return (gone.groupBy("_seq", "state").agg(F.count(F.lit(1)).alias("closed_stations"))
            .join(dates, "_seq", "inner").select("snapshot_date", "state", "closed_stations"))
