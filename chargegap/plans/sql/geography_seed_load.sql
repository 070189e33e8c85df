-- Reference result of geography_seed_load, for DuckDB over the raw tables registered as views.
SELECT state, state_name, state_fips, region, area_sq_miles FROM state_geography
