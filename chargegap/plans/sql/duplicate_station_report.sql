-- Reference result of duplicate_station_report, for DuckDB over the raw tables registered as views.
WITH d AS (SELECT DISTINCT * FROM station_loaded),
g AS (SELECT station_id, count(*)::BIGINT AS row_count, count(DISTINCT _ingested_at)::BIGINT AS loads,
             max(_ingested_at) AS newest_ingested_at FROM station_loaded GROUP BY station_id),
dd AS (SELECT station_id, count(*)::BIGINT AS distinct_rows FROM d GROUP BY station_id)
SELECT g.station_id, g.row_count, g.loads, (g.row_count - dd.distinct_rows)::BIGINT AS exact_repeats, g.newest_ingested_at
FROM g JOIN dd ON g.station_id IS NOT DISTINCT FROM dd.station_id WHERE g.row_count > 1
