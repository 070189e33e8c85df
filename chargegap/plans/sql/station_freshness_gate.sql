-- Reference result of station_freshness_gate, for DuckDB over the raw tables registered as views.
WITH c AS (
  SELECT checked_at,
         CASE WHEN http_status = 200 AND json_valid(body) THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*') THEN TRY_CAST(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 1) || ' ' || regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 2) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN starts_with(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '-') THEN -(TRY_CAST(substr(regexp_replace(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(substr(regexp_replace(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 3, 2) AS INTEGER), 0)) WHEN starts_with(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '+') THEN (TRY_CAST(substr(regexp_replace(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(substr(regexp_replace(regexp_extract(json_extract_string(body, '$.last_updated'), '\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*', 4), '[^0-9]', '', 'g'), 3, 2) AS INTEGER), 0)) ELSE 0 END AS BIGINT)) END END AS last_updated
  FROM source_checks)
SELECT checked_at, last_updated,
       CASE WHEN (SELECT count(*) FROM station_loaded) = 0 THEN true
            ELSE coalesce(last_updated > (SELECT max(_ingested_at) FROM station_loaded), false) END AS proceed
FROM c
