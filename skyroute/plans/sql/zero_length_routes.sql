SELECT airline, source_airport_id, dest_airport_id, source_airport_name, dest_airport_name
FROM route_distances WHERE distance_km = 0
