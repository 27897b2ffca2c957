WITH ids AS (
  SELECT source_airport_id AS raw, src_value AS parsed FROM routes_flagged WHERE source_airport_id IS NOT NULL
  UNION ALL SELECT dest_airport_id, dst_value FROM routes_flagged WHERE dest_airport_id IS NOT NULL
)
SELECT raw, any_value(parsed) AS parsed, CAST(count(*) AS BIGINT) AS uses FROM ids GROUP BY raw
