SELECT CAST(count(DISTINCT airline) AS BIGINT) AS airlines,
       CAST(count(DISTINCT source_airport_id) AS BIGINT) AS source_airports,
       CAST(count(DISTINCT dest_airport_id) AS BIGINT) AS dest_airports,
       CAST(count(DISTINCT source_country) AS BIGINT) AS source_countries
FROM merged_routes
