WITH counted AS (
  SELECT source_country AS key, CAST(count(*) AS BIGINT) AS routes
  FROM merged_routes WHERE source_country IS NOT NULL GROUP BY source_country
)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, key ASC) AS INTEGER) AS rank, key, routes
FROM counted ORDER BY routes DESC, key ASC LIMIT 15
