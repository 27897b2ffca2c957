WITH counted AS (
  SELECT 'airlines' AS ranking, airline AS key, count(*) AS routes FROM merged_routes WHERE airline IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'countries', source_country, count(*) FROM merged_routes WHERE source_country IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'airports', source_airport_name, count(*) FROM merged_routes WHERE source_airport_name IS NOT NULL GROUP BY 2
), ranked AS (
  SELECT ranking, key, routes, row_number() OVER (PARTITION BY ranking ORDER BY routes DESC, key) AS rank FROM counted
)
SELECT ranking, CAST(rank AS INTEGER) AS rank,
       substring(key, 1, CASE WHEN ranking = 'airports' THEN 30 ELSE 25 END) AS label,
       CAST(routes AS BIGINT) AS routes
FROM ranked WHERE rank <= 15
