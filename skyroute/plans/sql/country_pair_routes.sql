SELECT source_country, dest_country, CAST(count(*) AS BIGINT) AS routes,
       source_country = dest_country AS domestic, avg(distance_km) AS mean_km
FROM route_distances WHERE source_country IS NOT NULL AND dest_country IS NOT NULL
GROUP BY source_country, dest_country
