-- Reference result of registration_load_rejects, for DuckDB over the raw tables registered as views.
SELECT file_name, max(landed_at) AS landed_at, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE state IS NULL OR state_name IS NULL OR year IS NULL OR ev_count IS NULL OR vehicle_type IS NULL
          OR NOT regexp_full_match(trim(year, E' \t\n\r\f\x0B'), '[+-]?[0-9]+')
          OR NOT regexp_full_match(trim(ev_count, E' \t\n\r\f\x0B'), '[+-]?[0-9]+'))::BIGINT AS bad_rows,
       bad_rows = 0 AS loaded
FROM registration_landing GROUP BY file_name
