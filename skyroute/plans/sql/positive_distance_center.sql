WITH s AS (
  SELECT CAST(count(*) AS BIGINT) AS routes, avg(distance_km) AS mean_km, median(distance_km) AS median_km
  FROM route_distances WHERE distance_km > 0
)
SELECT routes, mean_km, median_km FROM s WHERE routes > 0
