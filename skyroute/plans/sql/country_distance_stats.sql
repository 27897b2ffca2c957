SELECT source_country, CAST(count(*) AS BIGINT) AS routes, avg(distance_km) AS mean_km,
       median(distance_km) AS median_km, max(distance_km) AS max_km
FROM route_distances WHERE source_country IS NOT NULL GROUP BY source_country
