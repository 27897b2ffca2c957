WITH ends AS (
  SELECT source_airport_id AS airport_id, 1 AS s, 0 AS d FROM clean_routes
  UNION ALL SELECT dest_airport_id, 0, 1 FROM clean_routes
)
SELECT airport_id, CAST(sum(s) AS BIGINT) AS as_source, CAST(sum(d) AS BIGINT) AS as_dest
FROM ends WHERE airport_id NOT IN (SELECT airport_id FROM clean_airports) GROUP BY airport_id
