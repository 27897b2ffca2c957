WITH counted AS (
  SELECT source_airport_name AS key, CAST(count(*) AS BIGINT) AS routes
  FROM merged_routes WHERE source_airport_name IS NOT NULL GROUP BY source_airport_name
)
SELECT CAST(row_number() OVER (ORDER BY routes DESC, key ASC) AS INTEGER) AS rank, key, routes
FROM counted ORDER BY routes DESC, key ASC LIMIT 15
