-- Reference result of null_profile, for DuckDB over the raw tables registered as views.
WITH m AS (
SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'station_name' AS column_name, count(*) FILTER (WHERE station_name IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'zip' AS column_name, count(*) FILTER (WHERE zip IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'ev_level1_evse_num' AS column_name, count(*) FILTER (WHERE ev_level1_evse_num IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'ev_level2_evse_num' AS column_name, count(*) FILTER (WHERE ev_level2_evse_num IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'ev_dc_fast_num' AS column_name, count(*) FILTER (WHERE ev_dc_fast_num IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'ev_connector_types' AS column_name, count(*) FILTER (WHERE ev_connector_types IS NULL OR len(ev_connector_types) = 0)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'status_code' AS column_name, count(*) FILTER (WHERE status_code IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'open_date' AS column_name, count(*) FILTER (WHERE open_date IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded
UNION ALL
SELECT '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL)::BIGINT AS missing, count(*)::BIGINT AS row_count FROM station_loaded)
SELECT column_name, missing, CASE WHEN row_count > 0 THEN missing::DOUBLE / row_count::DOUBLE END AS missing_rate, row_count
FROM m
