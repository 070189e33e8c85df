-- Reference result of stg_registrations, for DuckDB over the raw tables registered as views.
WITH reg_norm AS (
  SELECT upper(trim(state, ' ')) AS state, trim(state_name, ' ') AS state_name, year, ev_count,
         upper(trim(vehicle_type, ' ')) AS vehicle_type, _ingested_at
  FROM registration_loaded),
stg_reg AS (
  SELECT state, state_name, year, ev_count FROM (
    SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY _ingested_at DESC NULLS LAST,
           state_name DESC NULLS LAST, ev_count DESC NULLS LAST) AS rn
    FROM reg_norm WHERE vehicle_type = 'ALL') WHERE rn = 1)
SELECT * FROM stg_reg
