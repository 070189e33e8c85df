-- Reference result of station_load_rejects, for DuckDB over the raw tables registered as views.
SELECT snapshot_file, id, 'station_id' AS field, id AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE id IS NOT NULL AND trim(id) <> '' AND (CASE WHEN regexp_full_match(id, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(id) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'latitude' AS field, latitude AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE latitude IS NOT NULL AND trim(latitude) <> '' AND (CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(latitude) AS DOUBLE) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'longitude' AS field, longitude AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE longitude IS NOT NULL AND trim(longitude) <> '' AND (CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(longitude) AS DOUBLE) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'ev_level1_evse_num' AS field, ev_level1_evse_num AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE ev_level1_evse_num IS NOT NULL AND trim(ev_level1_evse_num) <> '' AND (CASE WHEN regexp_full_match(ev_level1_evse_num, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(ev_level1_evse_num) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'ev_level2_evse_num' AS field, ev_level2_evse_num AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE ev_level2_evse_num IS NOT NULL AND trim(ev_level2_evse_num) <> '' AND (CASE WHEN regexp_full_match(ev_level2_evse_num, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(ev_level2_evse_num) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'ev_dc_fast_num' AS field, ev_dc_fast_count AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE ev_dc_fast_count IS NOT NULL AND trim(ev_dc_fast_count) <> '' AND (CASE WHEN regexp_full_match(ev_dc_fast_count, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(ev_dc_fast_count) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT snapshot_file, id, 'open_date' AS field, open_date AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE open_date IS NOT NULL AND trim(open_date) <> '' AND (coalesce(CASE WHEN regexp_full_match(trim(open_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(open_date), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(trim(open_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(open_date), '%m/%d/%Y')::DATE END)) IS NULL
UNION ALL
SELECT snapshot_file, id, 'updated_at' AS field, updated_at AS value FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE updated_at IS NOT NULL AND trim(updated_at) <> '' AND (CASE WHEN regexp_full_match(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*') THEN TRY_CAST(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 1) || ' ' || regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 2) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN starts_with(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '-') THEN -(TRY_CAST(substr(regexp_replace(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(substr(regexp_replace(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 3, 2) AS INTEGER), 0)) WHEN starts_with(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '+') THEN (TRY_CAST(substr(regexp_replace(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(substr(regexp_replace(regexp_extract(updated_at, '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 3, 2) AS INTEGER), 0)) ELSE 0 END AS BIGINT)) END) IS NULL
