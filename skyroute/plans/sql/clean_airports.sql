SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude FROM clean_airports
