-- Reference result of bi_state_metrics, for DuckDB over the raw tables registered as views.
WITH stg_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
      _ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST, state DESC NULLS LAST,
      status_code DESC NULLS LAST, ev_level2_evse_num DESC NULLS LAST, ev_dc_fast_num DESC NULLS LAST,
      ev_connector_types DESC NULLS LAST, open_date DESC NULLS LAST, city DESC NULLS LAST, zip DESC NULLS LAST,
      ev_level1_evse_num DESC NULLS LAST, station_name DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST) AS rn
  FROM station_loaded),
kept AS (SELECT * EXCLUDE (rn) FROM stg_ranked WHERE rn = 1),
stg AS (
  SELECT station_id, station_name, upper(trim(city, ' ')) AS city, state, zip, latitude, longitude,
         coalesce(ev_level1_evse_num, 0) AS level1_ports,
         coalesce(ev_level2_evse_num, 0) AS level2_ports,
         coalesce(ev_dc_fast_num, 0) AS dc_fast_ports,
         coalesce(list_has_any(ev_connector_types, ['CCS', 'CHADEMO', 'TESLA', 'J3400']), false) AS has_dc_fast,
         CASE status_code WHEN 'E' THEN 'Open' WHEN 'P' THEN 'Planned' WHEN 'T' THEN 'Temp Unavailable'
              ELSE 'Unknown' END AS status,
         open_date, updated_at
  FROM kept),
by_state AS (
  SELECT state, count(*)::BIGINT AS total_stations,
         count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_stations,
         count(*) FILTER (WHERE status = 'Planned')::BIGINT AS planned_stations,
         count(*) FILTER (WHERE status = 'Temp Unavailable')::BIGINT AS temp_unavailable_stations,
         sum(level2_ports)::BIGINT AS total_level2_ports,
         count(*) FILTER (WHERE has_dc_fast)::BIGINT AS stations_with_dc_fast,
         sum(dc_fast_ports)::BIGINT AS total_dc_fast_ports_partial,
         min(open_date) AS first_station_date
  FROM stg GROUP BY state)
SELECT state, 'US-' || state AS iso_code, total_stations,
       CASE WHEN (stations_with_dc_fast) IS NULL OR (total_stations) IS NULL OR (total_stations) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(stations_with_dc_fast AS HUGEINT) * 1000000 + (total_stations)) // (2 * CAST(total_stations AS HUGEINT))) * 100 + 100000) // 200000 AS DOUBLE) / 10 END AS dc_fast_pct,
       CASE WHEN (total_level2_ports) IS NULL OR (total_stations) IS NULL OR (total_stations) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(total_level2_ports AS HUGEINT) * 1000000 + (total_stations)) // (2 * CAST(total_stations AS HUGEINT))) * 1 + 100000) // 200000 AS DOUBLE) / 10 END AS level2_ports_per_station
FROM by_state
