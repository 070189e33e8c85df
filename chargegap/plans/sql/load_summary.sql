-- Reference result of load_summary, for DuckDB over the raw tables registered as views.
WITH t AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT state)::BIGINT AS states,
                coalesce(sum(ev_level2_evse_num), 0)::BIGINT AS total_level2_ports,
                coalesce(sum(ev_dc_fast_num), 0)::BIGINT AS total_dc_fast_ports FROM station_loaded),
s AS (SELECT status_code, count(*)::BIGINT AS row_count FROM station_loaded GROUP BY status_code)
SELECT s.status_code, s.row_count, CASE WHEN (s.row_count) IS NULL OR (t.total_rows) IS NULL OR (t.total_rows) = 0 THEN NULL ELSE CAST((2 * ((2 * CAST(s.row_count AS HUGEINT) * 1000000 + (t.total_rows)) // (2 * CAST(t.total_rows AS HUGEINT))) * 100 + 10000) // 20000 AS DOUBLE) / 100 END AS share_pct,
       t.total_rows, t.states, t.total_level2_ports, t.total_dc_fast_ports
FROM s, t
