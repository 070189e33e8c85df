-- Reference result of stations_by_snapshot, for DuckDB over the raw tables registered as views.
WITH t AS (
  SELECT try_strptime(regexp_extract(snapshot_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date, state, CASE WHEN regexp_full_match(id, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(id) AS DECIMAL(38,18))) AS BIGINT) END AS station_id,
         status_code = 'E' AS is_open, coalesce(list_has_any(regexp_extract_all(coalesce(ev_connector_types, ''), '\S+'), ['CCS', 'CHADEMO', 'TESLA', 'J3400']), false) AS is_dc
  FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US')),
per AS (SELECT snapshot_date, state, station_id, bool_or(coalesce(is_open, false)) AS is_open, bool_or(is_dc) AS is_dc
        FROM t WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, state, count(*)::BIGINT AS stations, count(*) FILTER (WHERE is_open)::BIGINT AS open_stations,
       count(*) FILTER (WHERE is_dc)::BIGINT AS dc_fast_stations
FROM per GROUP BY snapshot_date, state
