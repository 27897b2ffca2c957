WITH g AS (
  SELECT source_airport_id, min(source_airport_name) AS name, min(source_city) AS city,
         min(source_country) AS country, CAST(count(*) AS BIGINT) AS routes, avg(distance_km) AS mean_km
  FROM route_distances GROUP BY source_airport_id
)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, source_airport_id) AS INTEGER) AS rank,
       source_airport_id, name, city, country, routes, mean_km
FROM g ORDER BY routes DESC, source_airport_id LIMIT 10
