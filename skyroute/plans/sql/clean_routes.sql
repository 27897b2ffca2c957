SELECT airline, airline_id, source_airport_id, dest_airport_id, stops, equipment FROM clean_routes
