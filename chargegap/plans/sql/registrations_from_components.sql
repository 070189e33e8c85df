-- Reference result of registrations_from_components, for DuckDB over the raw tables registered as views.
WITH reg_norm AS (
  SELECT upper(trim(state, ' ')) AS state, trim(state_name, ' ') AS state_name, year, ev_count,
         upper(trim(vehicle_type, ' ')) AS vehicle_type, _ingested_at
  FROM registration_loaded),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year, vehicle_type
                 ORDER BY _ingested_at DESC NULLS LAST, state_name DESC NULLS LAST, ev_count DESC NULLS LAST) AS rn
  FROM reg_norm WHERE vehicle_type IN ('BEV', 'PHEV')) WHERE rn = 1)
SELECT state, year,
       max(ev_count) FILTER (WHERE vehicle_type = 'BEV')::BIGINT AS bev_count,
       max(ev_count) FILTER (WHERE vehicle_type = 'PHEV')::BIGINT AS phev_count,
       (coalesce(max(ev_count) FILTER (WHERE vehicle_type = 'BEV'), 0)
        + coalesce(max(ev_count) FILTER (WHERE vehicle_type = 'PHEV'), 0))::BIGINT AS ev_count
FROM latest GROUP BY state, year
