WITH ids AS (
  SELECT source_airport_id AS airport_id FROM merged_routes
  UNION SELECT dest_airport_id FROM merged_routes
), outs AS (
  SELECT source_airport_id AS airport_id, count(*) AS n, count(DISTINCT dest_airport_id) AS nb
  FROM merged_routes GROUP BY 1
), ins AS (
  SELECT dest_airport_id AS airport_id, count(*) AS n, count(DISTINCT source_airport_id) AS nb
  FROM merged_routes GROUP BY 1
)
SELECT ids.airport_id,
       CAST(COALESCE(outs.n, 0) AS BIGINT) AS out_routes, CAST(COALESCE(ins.n, 0) AS BIGINT) AS in_routes,
       CAST(COALESCE(outs.nb, 0) AS BIGINT) AS out_neighbours, CAST(COALESCE(ins.nb, 0) AS BIGINT) AS in_neighbours
FROM ids LEFT JOIN outs USING (airport_id) LEFT JOIN ins USING (airport_id)
