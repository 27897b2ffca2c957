WITH f AS (
  SELECT source_airport_id NOT IN (SELECT airport_id FROM clean_airports) AS ns,
         dest_airport_id NOT IN (SELECT airport_id FROM clean_airports) AS nd
  FROM clean_routes
)
SELECT CAST(count(*) FILTER (WHERE ns) AS BIGINT) AS no_source, CAST(count(*) FILTER (WHERE nd) AS BIGINT) AS no_dest,
       CAST(count(*) FILTER (WHERE ns OR nd) AS BIGINT) AS either
FROM f
