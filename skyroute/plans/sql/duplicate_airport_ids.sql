WITH d AS (
  SELECT airport_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (airport_id, name, city, country, iata, icao, latitude, longitude, altitude)) AS BIGINT) AS variants
  FROM clean_airports GROUP BY airport_id HAVING count(*) >= 2
)
SELECT d.airport_id, d.rows, d.variants,
       CAST((SELECT count(*) FROM clean_routes r WHERE r.source_airport_id = d.airport_id OR r.dest_airport_id = d.airport_id) AS BIGINT) AS routes_multiplied
FROM d
