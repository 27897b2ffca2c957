SELECT least(source_airport_id, dest_airport_id) AS low_airport_id,
       greatest(source_airport_id, dest_airport_id) AS high_airport_id,
       CAST(count(*) AS BIGINT) AS routes, CAST(count(DISTINCT airline) AS BIGINT) AS airlines
FROM merged_routes WHERE source_airport_id <> dest_airport_id GROUP BY 1, 2
