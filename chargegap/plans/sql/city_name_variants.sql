-- Reference result of city_name_variants, for DuckDB over the raw tables registered as views.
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
  FROM kept)
SELECT state, upper(trim(city, ' ')) AS city, count(DISTINCT city)::BIGINT AS spellings, count(*)::BIGINT AS stations
FROM kept WHERE city IS NOT NULL GROUP BY state, upper(trim(city, ' ')) HAVING count(DISTINCT city) >= 2
