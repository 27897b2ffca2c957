SELECT 'airline' AS dimension, airline AS key, CAST(count(*) AS BIGINT) AS routes
FROM merged_routes WHERE airline IS NOT NULL GROUP BY airline
UNION ALL
SELECT 'source_country', source_country, CAST(count(*) AS BIGINT)
FROM merged_routes WHERE source_country IS NOT NULL GROUP BY source_country
UNION ALL
SELECT 'source_airport_name', source_airport_name, CAST(count(*) AS BIGINT)
FROM merged_routes WHERE source_airport_name IS NOT NULL GROUP BY source_airport_name
