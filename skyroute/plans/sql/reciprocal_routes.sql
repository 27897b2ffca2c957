WITH p AS (
  SELECT DISTINCT airline, source_airport_id AS s, dest_airport_id AS d
  FROM merged_routes WHERE source_airport_id <> dest_airport_id
)
SELECT p.airline, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.airline = p.airline AND q.s = p.d AND q.d = p.s)) AS BIGINT) AS reciprocated
FROM p GROUP BY p.airline
