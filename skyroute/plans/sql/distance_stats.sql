WITH s AS (
  SELECT avg(distance_km) AS mean_km, median(distance_km) AS median_km, min(distance_km) AS min_km,
         max(distance_km) AS max_km, sum(distance_km) AS total_km
  FROM route_distances
)
SELECT mean_km, median_km, min_km, max_km, total_km FROM s WHERE total_km > 0
