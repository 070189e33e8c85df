-- Reference result of registration_growth, for DuckDB over the raw tables registered as views.
WITH reg_norm AS (
  SELECT upper(trim(state, ' ')) AS state, trim(state_name, ' ') AS state_name, year, ev_count,
         upper(trim(vehicle_type, ' ')) AS vehicle_type, _ingested_at
  FROM registration_loaded),
stg_reg AS (
  SELECT state, state_name, year, ev_count FROM (
    SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY _ingested_at DESC NULLS LAST,
           state_name DESC NULLS LAST, ev_count DESC NULLS LAST) AS rn
    FROM reg_norm WHERE vehicle_type = 'ALL') WHERE rn = 1)
SELECT c.state, c.year, c.ev_count, p.ev_count AS prev_ev_count,
       CASE WHEN p.ev_count IS NULL OR p.ev_count = 0 THEN NULL
            ELSE (sign(c.ev_count - p.ev_count) * ((2 * abs(c.ev_count - p.ev_count) * 100 + p.ev_count) // (2 * p.ev_count)))::BIGINT END AS growth_pct
FROM stg_reg c LEFT JOIN stg_reg p ON p.state = c.state AND p.year = c.year - 1
