SELECT airline, CAST(count(*) AS BIGINT) AS routes,
       CAST(count(DISTINCT source_airport_id) AS BIGINT) AS source_airports,
       CAST(count(DISTINCT dest_airport_id) AS BIGINT) AS dest_airports,
       CAST(count(DISTINCT source_country) AS BIGINT) AS countries,
       avg(distance_km) AS mean_km,
       100.0 * count(*) FILTER (WHERE stops = 0) / count(*) AS direct_pct
FROM route_distances GROUP BY airline
