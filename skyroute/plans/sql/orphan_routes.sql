WITH f AS (
  SELECT *, source_airport_id NOT IN (SELECT airport_id FROM clean_airports) AS missing_source,
         dest_airport_id NOT IN (SELECT airport_id FROM clean_airports) AS missing_dest
  FROM clean_routes
)
SELECT airline, airline_id, source_airport_id, dest_airport_id, stops, equipment, missing_source, missing_dest
FROM f WHERE missing_source OR missing_dest
