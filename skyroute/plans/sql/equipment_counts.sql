WITH codes AS (
  SELECT DISTINCT rid, code FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(equipment, ' ')) AS code
    FROM merged_routes WHERE equipment IS NOT NULL
  ) WHERE code <> ''
)
SELECT code, CAST(count(*) AS BIGINT) AS routes FROM codes GROUP BY code
