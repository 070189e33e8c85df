"""chargegap: charging-supply versus electric-vehicle-demand analytics on Spark.

The package loads landed station snapshots, vehicle registrations and census
population, cleans and deduplicates them, and builds state, city, regional and
yearly tables (density, vehicles per station, fast-charging share, growth,
rankings and data-quality profiles), plus a JSON export for a static dashboard.

Layout:
  sources    table schemas, readers for landed files and parquet tables, sinks
  functions  column expressions (ratios, text normalization, typing rules)
  operators  reusable DataFrame operators (latest row per key, rollups, top-n,
             as-of lookups, multiset diff)
  plans      the staging views, marts, insights, quality reports, loads,
             model build and export
  streaming  the file-arrival refresh of the station table
"""

__version__ = "0.1.0"
