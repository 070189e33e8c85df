-- Reference result of registration_years, for DuckDB over the raw tables registered as views.
SELECT year, count(*)::BIGINT AS row_count, row_number() OVER (ORDER BY year)::BIGINT AS rank
FROM registration_loaded WHERE year IS NOT NULL GROUP BY year
