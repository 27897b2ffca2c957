SELECT CAST(count(*) AS BIGINT) AS routes FROM merged_routes
