-- Reference result of gap_trend_by_state, for DuckDB over the raw tables registered as views.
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
reg_norm AS (
  SELECT upper(trim(state, ' ')) AS state, trim(state_name, ' ') AS state_name, year, ev_count,
         upper(trim(vehicle_type, ' ')) AS vehicle_type, _ingested_at
  FROM registration_loaded),
stg_reg AS (
  SELECT state, state_name, year, ev_count FROM (
    SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY _ingested_at DESC NULLS LAST,
           state_name DESC NULLS LAST, ev_count DESC NULLS LAST) AS rn
    FROM reg_norm WHERE vehicle_type = 'ALL') WHERE rn = 1)
SELECT r.state, r.year, r.ev_count,
       (SELECT count(*) FROM stg s WHERE s.state = r.state AND s.open_date IS NOT NULL AND year(s.open_date) <= r.year)::BIGINT AS stations_opened,
       CASE WHEN (r.ev_count) IS NULL OR ((SELECT count(*) FROM stg s WHERE s.state = r.state AND s.open_date IS NOT NULL AND year(s.open_date) <= r.year)) IS NULL OR ((SELECT count(*) FROM stg s WHERE s.state = r.state AND s.open_date IS NOT NULL AND year(s.open_date) <= r.year)) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(r.ev_count AS HUGEINT) * 1000000 + ((SELECT count(*) FROM stg s WHERE s.state = r.state AND s.open_date IS NOT NULL AND year(s.open_date) <= r.year))) // (2 * CAST((SELECT count(*) FROM stg s WHERE s.state = r.state AND s.open_date IS NOT NULL AND year(s.open_date) <= r.year) AS HUGEINT))) * 1 + 100000) // 200000 AS DOUBLE) / 10 END AS evs_per_station
FROM stg_reg r
