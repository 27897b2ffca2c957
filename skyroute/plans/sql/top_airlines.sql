WITH counted AS (
  SELECT airline AS key, CAST(count(*) AS BIGINT) AS routes
  FROM merged_routes WHERE airline IS NOT NULL GROUP BY airline
)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, key ASC) AS INTEGER) AS rank, key, routes
FROM counted ORDER BY routes DESC, key ASC LIMIT 15
