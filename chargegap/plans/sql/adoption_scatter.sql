-- Reference result of adoption_scatter, for DuckDB over the raw tables registered as views.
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
    FROM reg_norm WHERE vehicle_type = 'ALL') WHERE rn = 1),
stg_pop AS (
  SELECT state_fips, trim(state_name, ' ') AS state_name, year, population FROM (
    SELECT *, row_number() OVER (PARTITION BY state_fips ORDER BY year DESC NULLS LAST,
           _ingested_at DESC NULLS LAST, state_name DESC NULLS LAST, population DESC NULLS LAST) AS rn
    FROM population_loaded) WHERE rn = 1),
by_state AS (
  SELECT state, count(*)::BIGINT AS total_stations,
         count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_stations,
         count(*) FILTER (WHERE status = 'Planned')::BIGINT AS planned_stations,
         count(*) FILTER (WHERE status = 'Temp Unavailable')::BIGINT AS temp_unavailable_stations,
         sum(level2_ports)::BIGINT AS total_level2_ports,
         count(*) FILTER (WHERE has_dc_fast)::BIGINT AS stations_with_dc_fast,
         sum(dc_fast_ports)::BIGINT AS total_dc_fast_ports_partial,
         min(open_date) AS first_station_date
  FROM stg GROUP BY state),
pop_state AS (
  SELECT g.state, p.state_name, p.population, p.year AS population_year
  FROM state_geography g JOIN stg_pop p ON p.state_fips = g.state_fips),
density AS (
  SELECT b.state, ps.state_name, ps.population, ps.population_year, b.total_stations, b.open_stations,
         b.stations_with_dc_fast, b.total_level2_ports,
         CASE WHEN (b.total_stations) IS NULL OR (ps.population) IS NULL OR (ps.population) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(b.total_stations AS HUGEINT) * 1000000 + (ps.population)) // (2 * CAST(ps.population AS HUGEINT))) * 100000 + 10000) // 20000 AS DOUBLE) / 100 END AS stations_per_100k,
         CASE WHEN (b.open_stations) IS NULL OR (ps.population) IS NULL OR (ps.population) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(b.open_stations AS HUGEINT) * 1000000 + (ps.population)) // (2 * CAST(ps.population AS HUGEINT))) * 100000 + 10000) // 20000 AS DOUBLE) / 100 END AS open_stations_per_100k,
         CASE WHEN (b.total_level2_ports) IS NULL OR (ps.population) IS NULL OR (ps.population) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(b.total_level2_ports AS HUGEINT) * 1000000 + (ps.population)) // (2 * CAST(ps.population AS HUGEINT))) * 100000 + 10000) // 20000 AS DOUBLE) / 100 END AS level2_ports_per_100k
  FROM by_state b LEFT JOIN pop_state ps ON ps.state = b.state),
regs_year AS (SELECT state, ev_count, year AS registration_year FROM stg_reg WHERE year = 2024),
adoption AS (
  SELECT b.state, d.state_name, d.population, d.population_year, b.total_stations, b.open_stations,
         b.stations_with_dc_fast, d.stations_per_100k, r.ev_count, r.registration_year,
         CASE WHEN (r.ev_count) IS NULL OR (b.total_stations) IS NULL OR (b.total_stations) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(r.ev_count AS HUGEINT) * 1000000 + (b.total_stations)) // (2 * CAST(b.total_stations AS HUGEINT))) * 1 + 100000) // 200000 AS DOUBLE) / 10 END AS evs_per_station,
         CASE WHEN (r.ev_count) IS NULL OR (b.total_stations) IS NULL OR (b.total_stations) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(r.ev_count AS HUGEINT) * 1000000 + (b.total_stations)) // (2 * CAST(b.total_stations AS HUGEINT))) * 1 + 100000) // 200000 AS DOUBLE) / 10 END AS infrastructure_gap_score,
         CASE WHEN (r.ev_count) IS NULL OR (d.population) IS NULL OR (d.population) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(r.ev_count AS HUGEINT) * 1000000 + (d.population)) // (2 * CAST(d.population AS HUGEINT))) * 100000 + 10000) // 20000 AS DOUBLE) / 100 END AS ev_adoption_rate
  FROM by_state b LEFT JOIN density d ON d.state = b.state
  LEFT JOIN regs_year r ON r.state = b.state)
SELECT state, state_name, ev_adoption_rate, stations_per_100k, evs_per_station, total_stations,
       greatest(coalesce(total_stations::DOUBLE / 200.0, 8.0), 8.0) AS marker_weight
FROM adoption WHERE evs_per_station IS NOT NULL
