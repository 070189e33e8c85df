"""Command line for the scheduled runs of the pipeline.

    python -m chargegap <command> --warehouse W [options]

Commands (all paths may be any Hadoop-compatible URI):
  load-stations       newest landed station snapshot -> raw station table, then build
  load-registrations  landed registration CSV files -> raw registration table; names rejected
                      files and ends with an error, after the good ones were loaded
  load-population     census responses saved as JSON files -> raw population table
  load-geography      state geography CSV file -> curated table, used where --geography is not given
  build               rebuild the staging views and marts (optionally --select)
  export              write the dashboard datasets; --publish copies them when changed
  refresh             process newly landed snapshot files with the streaming refresh
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .plans import build, export, insights, loaders, loads
from .plans.models import Models
from .session import build_session
from .sources.landing import read_census_json, read_geography_csv, read_registration_csv, read_station_csv
from .sources.warehouse import Warehouse
from .streaming import refresh_on_arrival


def _geography(wh: Warehouse, path: str | None) -> DataFrame:
    return wh.spark.read.parquet(path) if path else wh.read("curated", "state_geography")


def _models(wh: Warehouse, geography: str | None, as_of_year: int | None) -> Models:
    return Models(wh.read("raw", "station_loaded"), wh.read("raw", "registration_loaded"),
                  wh.read("raw", "population_loaded"), _geography(wh, geography),
                  as_of_year=as_of_year)


def _source_has_update(spark, wh: Warehouse, status_path: str) -> bool:
    """Run the freshness gate on one saved status response."""
    text = spark.read.text(status_path, wholetext=True)
    checks = text.select(F.localtimestamp().cast("timestamp_ntz").alias("checked_at"),
                         F.lit(200).alias("http_status"), F.col("value").alias("body"))
    return bool(loads.freshness_gate(checks, wh.read("raw", "station_loaded")).first().proceed)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="chargegap", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["load-stations", "load-registrations", "load-population",
                                       "load-geography", "build", "export", "refresh"])
    p.add_argument("--warehouse", required=True, help="root folder of the raw/curated/analytics layers")
    p.add_argument("--landing", help="folder of landed files for the load commands and refresh")
    p.add_argument("--geography", help="state geography table (Parquet)")
    p.add_argument("--vintage-year", type=int, help="census vintage of the landed responses")
    p.add_argument("--as-of-year", type=int, help="last year of the yearly series (default: this year)")
    p.add_argument("--select", nargs="*", help="models to rebuild (default: all)")
    p.add_argument("--out", help="export folder")
    p.add_argument("--publish", help="published folder, replaced only when the export changed")
    p.add_argument("--array-files", help="also write one JSON array file per dataset to this new folder")
    p.add_argument("--checkpoint", help="stream checkpoint folder for refresh")
    p.add_argument("--source-status", help="saved response of the station source's status check; "
                   "load-stations runs only when it reports an update newer than the last load")
    a = p.parse_args(argv)

    spark = build_session("chargegap")
    wh = Warehouse(spark, a.warehouse)
    wh.create_layers()
    if a.command == "load-stations":
        if a.source_status and not _source_has_update(spark, wh, a.source_status):
            print("station source has no update newer than the last load; nothing to do")
            return
        loaders.load_station_snapshot(spark, read_station_csv(spark, a.landing), wh)
        if a.geography:
            build.build_models(spark, _models(wh, a.geography, a.as_of_year), wh).show()
    elif a.command == "load-registrations":
        loaders.load_registration_history(read_registration_csv(spark, a.landing), wh)
        report = wh.read("raw", "registration_load_report")
        rejected = [f"{f.file_name} ({f.bad_rows} bad rows)" for f in report.where("not loaded").orderBy("file_name").collect()]
        if rejected:
            sys.exit("rejected: " + ", ".join(rejected))
    elif a.command == "load-population":
        loaders.load_population_history(read_census_json(spark, a.landing, a.vintage_year), wh)
    elif a.command == "load-geography":
        loaders.load_geography(read_geography_csv(spark, a.landing), wh)
    elif a.command == "build":
        build.build_models(spark, _models(wh, a.geography, a.as_of_year), wh, a.select).show()
    elif a.command == "export":
        m = _models(wh, a.geography, a.as_of_year)
        build.build_models(spark, m, wh)
        marts = {n: m.get(n) for n in build.MART_MODELS}
        marts["national_kpis"] = insights.national_kpis(marts["adoption_vs_infrastructure"])
        export.dashboard_export(marts, a.out)
        if a.array_files:
            export.write_array_files(spark, marts, a.array_files)
        if a.publish:
            export.publish_if_changed(spark, a.out, a.publish).show(truncate=False)
    elif a.command == "refresh":
        refresh_on_arrival(spark, a.landing, a.warehouse, a.checkpoint,
                           wh.read("raw", "registration_loaded"), wh.read("raw", "population_loaded"),
                           _geography(wh, a.geography), as_of_year=a.as_of_year,
                           landing_format="csv")


if __name__ == "__main__":
    main()
