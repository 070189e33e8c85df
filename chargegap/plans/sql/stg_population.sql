-- Reference result of stg_population, for DuckDB over the raw tables registered as views.
WITH stg_pop AS (
  SELECT state_fips, trim(state_name, ' ') AS state_name, year, population FROM (
    SELECT *, row_number() OVER (PARTITION BY state_fips ORDER BY year DESC NULLS LAST,
           _ingested_at DESC NULLS LAST, state_name DESC NULLS LAST, population DESC NULLS LAST) AS rn
    FROM population_loaded) WHERE rn = 1)
SELECT * FROM stg_pop
