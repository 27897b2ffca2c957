WITH s AS (
  SELECT CAST(count(*) AS BIGINT) AS total_routes,
         CAST(count(DISTINCT airline) AS BIGINT) AS airlines,
         CAST(count(DISTINCT source_airport_id) AS BIGINT) AS source_airports,
         CAST(count(DISTINCT dest_airport_id) AS BIGINT) AS dest_airports,
         CAST(count(DISTINCT source_country) AS BIGINT) AS source_countries,
         CAST(count(*) FILTER (WHERE stops = 0) AS BIGINT) AS direct_routes,
         avg(distance_km) AS mean_km, median(distance_km) AS median_km,
         min(distance_km) AS min_km, max(distance_km) AS max_km, sum(distance_km) AS total_km
  FROM route_distances
)
SELECT total_routes, airlines, source_airports, dest_airports, source_countries, direct_routes,
       100.0 * direct_routes / total_routes AS direct_pct,
       CASE WHEN total_km > 0 THEN mean_km END AS mean_km,
       CASE WHEN total_km > 0 THEN median_km END AS median_km,
       CASE WHEN total_km > 0 THEN min_km END AS min_km,
       CASE WHEN total_km > 0 THEN max_km END AS max_km
FROM s
