-- Reference result of snapshot_churn_by_state, for DuckDB over the raw tables registered as views.
WITH t AS (
  SELECT try_strptime(regexp_extract(snapshot_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date, trim(id) AS sid, state, status_code FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE trim(id) <> ''),
days AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date NULLS FIRST) AS seq FROM (SELECT DISTINCT snapshot_date FROM t)),
per AS (SELECT d.seq, t.snapshot_date, t.sid, min(t.state) AS state,
               list_sort(list(DISTINCT {'s': t.status_code})) AS statuses
        FROM t JOIN days d ON d.snapshot_date IS NOT DISTINCT FROM t.snapshot_date GROUP BY ALL),
j AS (SELECT coalesce(c.seq, p.seq + 1) AS seq, c.state AS state, p.state AS prev_state,
             c.statuses AS statuses, p.statuses AS prev_statuses
      FROM per c FULL OUTER JOIN per p ON c.seq = p.seq + 1 AND c.sid = p.sid),
k AS (SELECT d.snapshot_date, CASE WHEN j.statuses IS NULL THEN j.prev_state ELSE j.state END AS state,
             j.prev_statuses IS NULL AS a, j.statuses IS NULL AS r,
             j.statuses IS NOT NULL AND j.prev_statuses IS NOT NULL AND j.statuses <> j.prev_statuses AS c
      FROM j JOIN days d ON d.seq = j.seq WHERE j.seq > 1)
SELECT snapshot_date, state, count(*) FILTER (WHERE a)::BIGINT AS added, count(*) FILTER (WHERE r)::BIGINT AS removed,
       count(*) FILTER (WHERE c)::BIGINT AS status_changed
FROM k GROUP BY snapshot_date, state HAVING count(*) FILTER (WHERE a OR r OR c) > 0
