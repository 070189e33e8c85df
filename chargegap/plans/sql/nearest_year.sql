-- Reference result of nearest_year, for DuckDB over the raw tables registered as views.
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
annual AS (
  SELECT CAST(year(open_date) AS INTEGER) AS year, count(*)::BIGINT AS new_stations,
         count(*) FILTER (WHERE has_dc_fast)::BIGINT AS new_dc_fast_stations,
         count(*) FILTER (WHERE NOT has_dc_fast)::BIGINT AS new_l2_only_stations
  FROM stg WHERE open_date IS NOT NULL AND year(open_date) BETWEEN 2000 AND 2026 GROUP BY 1),
over_time AS (
  SELECT year, new_stations, new_dc_fast_stations, new_l2_only_stations,
         sum(new_stations) OVER w::BIGINT AS cumulative_stations,
         sum(new_dc_fast_stations) OVER w::BIGINT AS cumulative_dc_fast,
         sum(new_l2_only_stations) OVER w::BIGINT AS cumulative_l2_only
  FROM annual WINDOW w AS (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
targets AS (SELECT CAST(range AS INTEGER) AS target FROM range(1995, 2031))
SELECT t.target, (SELECT o.year FROM over_time o ORDER BY abs(o.year - t.target), o.year LIMIT 1) AS nearest_year
FROM targets t
