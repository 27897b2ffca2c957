SELECT airport_id, name, latitude, longitude FROM clean_airports
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
