SELECT airline, source_airport_id, source_airport_name, source_city, source_country,
       dest_airport_id, dest_airport_name, dest_city, dest_country, distance_km
FROM route_distances WHERE distance_km IS NOT NULL
ORDER BY distance_km DESC, airline, source_airport_id, dest_airport_id LIMIT 1
