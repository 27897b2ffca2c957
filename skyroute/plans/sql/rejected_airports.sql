WITH r AS (
  SELECT *, CASE WHEN NOT has_id_name THEN 'missing_id_or_name'
                 WHEN id_value IS NULL THEN 'bad_id'
                 WHEN lat_value IS NULL OR lon_value IS NULL THEN 'missing_coordinates' END AS reason
  FROM airports_flagged
)
SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude, timezone, dst,
       tz_database, type, source, reason
FROM r WHERE reason IS NOT NULL
