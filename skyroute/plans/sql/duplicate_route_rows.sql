SELECT airline, airline_id, source_airport, source_airport_id, dest_airport, dest_airport_id,
       codeshare, stops, equipment, CAST(count(*) AS BIGINT) AS copies
FROM routes_dat GROUP BY ALL HAVING count(*) >= 2
