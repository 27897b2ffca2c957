SELECT CAST(count(*) AS BIGINT) AS routes,
       CAST(count(*) FILTER (WHERE stops = 0) AS BIGINT) AS direct_routes,
       100.0 * count(*) FILTER (WHERE stops = 0) / count(*) AS direct_pct
FROM merged_routes
