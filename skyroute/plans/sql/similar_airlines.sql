WITH legs AS (
  SELECT DISTINCT airline, source_airport_id AS s, dest_airport_id AS d FROM merged_routes WHERE airline <> 'Unknown'
),
sizes AS (SELECT airline, count(*) AS n FROM legs GROUP BY 1),
shared AS (
  SELECT a.airline, b.airline AS rival, count(*) AS both_fly
  FROM legs a JOIN legs b USING (s, d) WHERE a.airline <> b.airline GROUP BY 1, 2
),
judged AS (
  SELECT shared.*, both_fly / (x.n + y.n - both_fly) AS similarity
  FROM shared JOIN sizes x ON x.airline = shared.airline JOIN sizes y ON y.airline = rival
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY similarity DESC, rival) AS place FROM judged
)
SELECT airline, CAST(place AS INTEGER) AS rank, rival, CAST(both_fly AS BIGINT) AS shared_legs, similarity
FROM ranked WHERE place <= 5
