SELECT CAST(count(*) FILTER (WHERE distance_km < 1500) AS BIGINT) AS routes,
       CAST(count(*) AS BIGINT) AS total,
       100.0 * count(*) FILTER (WHERE distance_km < 1500) / count(*) AS pct
FROM route_distances
