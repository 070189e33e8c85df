-- Reference result of station_closures, for DuckDB over the raw tables registered as views.
WITH t AS (
  SELECT try_strptime(regexp_extract(snapshot_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date, trim(id) AS sid, state FROM (SELECT * FROM station_landing WHERE fuel_type_code = 'ELEC' AND country = 'US') WHERE trim(id) <> ''),
days AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date NULLS FIRST) AS seq FROM (SELECT DISTINCT try_strptime(regexp_extract(snapshot_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date FROM station_landing)),
seen AS (SELECT t.sid, max({'seq': d.seq, 'state': t.state}) AS last
         FROM t JOIN days d ON d.snapshot_date IS NOT DISTINCT FROM t.snapshot_date GROUP BY t.sid)
SELECT d.snapshot_date, s.last.state AS state, count(*)::BIGINT AS closed_stations
FROM seen s JOIN days d ON d.seq = s.last.seq + 1
WHERE s.last.seq < (SELECT max(seq) FROM days)
GROUP BY d.snapshot_date, s.last.state
