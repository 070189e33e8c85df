-- Reference result of snapshot_diff, for DuckDB over the raw tables registered as views.
WITH files AS (SELECT DISTINCT snapshot_file, strptime(regexp_extract(snapshot_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS d FROM station_landing),
ranked AS (SELECT snapshot_file, dense_rank() OVER (ORDER BY d DESC) AS k FROM files),
n AS (SELECT id, station_name, city, state, zip, latitude, longitude, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_count, ev_connector_types, status_code, open_date, updated_at, fuel_type_code, country, count(*) AS c FROM station_landing WHERE snapshot_file IN (SELECT snapshot_file FROM ranked WHERE k = 1) GROUP BY ALL),
o AS (SELECT id, station_name, city, state, zip, latitude, longitude, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_count, ev_connector_types, status_code, open_date, updated_at, fuel_type_code, country, count(*) AS c FROM station_landing WHERE snapshot_file IN (SELECT snapshot_file FROM ranked WHERE k = 2) GROUP BY ALL),
j AS (SELECT coalesce(n.c, 0) - coalesce(o.c, 0) AS net, coalesce(n.id, o.id) AS id, coalesce(n.station_name, o.station_name) AS station_name, coalesce(n.city, o.city) AS city, coalesce(n.state, o.state) AS state, coalesce(n.zip, o.zip) AS zip, coalesce(n.latitude, o.latitude) AS latitude, coalesce(n.longitude, o.longitude) AS longitude, coalesce(n.ev_level1_evse_num, o.ev_level1_evse_num) AS ev_level1_evse_num, coalesce(n.ev_level2_evse_num, o.ev_level2_evse_num) AS ev_level2_evse_num, coalesce(n.ev_dc_fast_count, o.ev_dc_fast_count) AS ev_dc_fast_count, coalesce(n.ev_connector_types, o.ev_connector_types) AS ev_connector_types, coalesce(n.status_code, o.status_code) AS status_code, coalesce(n.open_date, o.open_date) AS open_date, coalesce(n.updated_at, o.updated_at) AS updated_at, coalesce(n.fuel_type_code, o.fuel_type_code) AS fuel_type_code, coalesce(n.country, o.country) AS country
      FROM n FULL OUTER JOIN o ON n.id IS NOT DISTINCT FROM o.id AND n.station_name IS NOT DISTINCT FROM o.station_name AND n.city IS NOT DISTINCT FROM o.city AND n.state IS NOT DISTINCT FROM o.state AND n.zip IS NOT DISTINCT FROM o.zip AND n.latitude IS NOT DISTINCT FROM o.latitude AND n.longitude IS NOT DISTINCT FROM o.longitude AND n.ev_level1_evse_num IS NOT DISTINCT FROM o.ev_level1_evse_num AND n.ev_level2_evse_num IS NOT DISTINCT FROM o.ev_level2_evse_num AND n.ev_dc_fast_count IS NOT DISTINCT FROM o.ev_dc_fast_count AND n.ev_connector_types IS NOT DISTINCT FROM o.ev_connector_types AND n.status_code IS NOT DISTINCT FROM o.status_code AND n.open_date IS NOT DISTINCT FROM o.open_date AND n.updated_at IS NOT DISTINCT FROM o.updated_at AND n.fuel_type_code IS NOT DISTINCT FROM o.fuel_type_code AND n.country IS NOT DISTINCT FROM o.country)
SELECT CASE WHEN net > 0 THEN 'added' ELSE 'removed' END AS change, id, station_name, city, state, zip, latitude, longitude, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_count, ev_connector_types, status_code, open_date, updated_at, fuel_type_code, country, abs(net)::BIGINT AS copies
FROM j WHERE net <> 0
