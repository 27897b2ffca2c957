WITH a AS (
  SELECT airline AS key, count(*) AS routes FROM merged_routes WHERE airline IS NOT NULL GROUP BY 1
), c AS (
  SELECT source_country AS key, count(*) AS routes FROM merged_routes WHERE source_country IS NOT NULL GROUP BY 1
), ra AS (
  SELECT 'airlines' AS list, CAST(row_number() OVER (ORDER BY routes DESC, key) AS INTEGER) AS rank, key, routes FROM a
), rc AS (
  SELECT 'countries' AS list, CAST(row_number() OVER (ORDER BY routes DESC, key) AS INTEGER) AS rank, key, routes FROM c
)
SELECT list, rank, rpad(substring(key, 1, 40), 40, ' ') AS label, CAST(routes AS BIGINT) AS routes
FROM (SELECT * FROM ra UNION ALL SELECT * FROM rc) WHERE rank <= 5
