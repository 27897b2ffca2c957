-- Cleaning, joining and distance rules over the raw airports_dat and routes_dat views.
-- Null tokens are whole-field matches; numbers are decimal literals with optional
-- surrounding spaces, finite only; integers are truncated toward zero.
WITH
airports_flagged AS (
  SELECT *,
    airport_id IS NOT NULL AND airport_id NOT IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND name IS NOT NULL AND name NOT IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS has_id_name,
    CASE
      WHEN regexp_full_match(airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN
        CASE WHEN regexp_matches(regexp_extract(airport_id, '^ *([+-]?[0-9]*)', 1), '[0-9]')
             THEN TRY_CAST(TRY_CAST(regexp_extract(airport_id, '^ *([+-]?[0-9]*)', 1) AS DECIMAL(38,0)) AS BIGINT)
             ELSE 0 END
      WHEN regexp_full_match(airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           AND isfinite(TRY_CAST(trim(airport_id) AS DOUBLE))
        THEN TRY_CAST(trunc(TRY_CAST(trim(airport_id) AS DOUBLE)) AS BIGINT)
    END AS id_value,
    CASE WHEN regexp_full_match(latitude, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              AND isfinite(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat_value,
    CASE WHEN regexp_full_match(longitude, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              AND isfinite(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon_value,
    CASE WHEN regexp_full_match(altitude, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              AND isfinite(TRY_CAST(trim(altitude) AS DOUBLE)) THEN TRY_CAST(trim(altitude) AS DOUBLE) END AS alt_value
  FROM airports_dat
),
clean_airports AS (
  SELECT
    id_value AS airport_id,
    CASE WHEN name IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
    CASE WHEN city IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
    CASE WHEN country IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
    CASE WHEN iata IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE iata END AS iata,
    CASE WHEN icao IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE icao END AS icao,
    lat_value AS latitude,
    lon_value AS longitude,
    alt_value AS altitude
  FROM airports_flagged
  WHERE has_id_name AND id_value IS NOT NULL AND lat_value IS NOT NULL AND lon_value IS NOT NULL
),
routes_flagged AS (
  SELECT *,
    source_airport_id IS NOT NULL AND source_airport_id NOT IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND dest_airport_id IS NOT NULL AND dest_airport_id NOT IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS has_ids,
    CASE
      WHEN regexp_full_match(source_airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN
        CASE WHEN regexp_matches(regexp_extract(source_airport_id, '^ *([+-]?[0-9]*)', 1), '[0-9]')
             THEN TRY_CAST(TRY_CAST(regexp_extract(source_airport_id, '^ *([+-]?[0-9]*)', 1) AS DECIMAL(38,0)) AS BIGINT)
             ELSE 0 END
      WHEN regexp_full_match(source_airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           AND isfinite(TRY_CAST(trim(source_airport_id) AS DOUBLE))
        THEN TRY_CAST(trunc(TRY_CAST(trim(source_airport_id) AS DOUBLE)) AS BIGINT)
    END AS src_value,
    CASE
      WHEN regexp_full_match(dest_airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN
        CASE WHEN regexp_matches(regexp_extract(dest_airport_id, '^ *([+-]?[0-9]*)', 1), '[0-9]')
             THEN TRY_CAST(TRY_CAST(regexp_extract(dest_airport_id, '^ *([+-]?[0-9]*)', 1) AS DECIMAL(38,0)) AS BIGINT)
             ELSE 0 END
      WHEN regexp_full_match(dest_airport_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           AND isfinite(TRY_CAST(trim(dest_airport_id) AS DOUBLE))
        THEN TRY_CAST(trunc(TRY_CAST(trim(dest_airport_id) AS DOUBLE)) AS BIGINT)
    END AS dst_value,
    CASE
      WHEN regexp_full_match(stops, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN
        CASE WHEN regexp_matches(regexp_extract(stops, '^ *([+-]?[0-9]*)', 1), '[0-9]')
             THEN TRY_CAST(TRY_CAST(regexp_extract(stops, '^ *([+-]?[0-9]*)', 1) AS DECIMAL(38,0)) AS BIGINT)
             ELSE 0 END
      WHEN regexp_full_match(stops, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           AND isfinite(TRY_CAST(trim(stops) AS DOUBLE))
        THEN TRY_CAST(trunc(TRY_CAST(trim(stops) AS DOUBLE)) AS BIGINT)
    END AS stops_value,
    CASE
      WHEN regexp_full_match(airline_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN
        CASE WHEN regexp_matches(regexp_extract(airline_id, '^ *([+-]?[0-9]*)', 1), '[0-9]')
             THEN TRY_CAST(TRY_CAST(regexp_extract(airline_id, '^ *([+-]?[0-9]*)', 1) AS DECIMAL(38,0)) AS BIGINT)
             ELSE 0 END
      WHEN regexp_full_match(airline_id, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           AND isfinite(TRY_CAST(trim(airline_id) AS DOUBLE))
        THEN TRY_CAST(trunc(TRY_CAST(trim(airline_id) AS DOUBLE)) AS BIGINT)
    END AS airline_id_value
  FROM routes_dat
),
clean_routes AS (
  SELECT
    COALESCE(CASE WHEN airline IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE airline END, 'Unknown') AS airline,
    airline_id_value AS airline_id,
    src_value AS source_airport_id,
    dst_value AS dest_airport_id,
    COALESCE(stops_value, 0) AS stops,
    CASE WHEN equipment IN ('\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE equipment END AS equipment
  FROM routes_flagged
  WHERE has_ids AND src_value IS NOT NULL AND dst_value IS NOT NULL
),
merged_routes AS (
  SELECT
    r.airline, r.airline_id, r.source_airport_id, r.dest_airport_id, r.stops, r.equipment,
    s.name AS source_airport_name, s.city AS source_city, s.country AS source_country,
    s.iata AS source_iata, s.icao AS source_icao, s.latitude AS source_latitude,
    s.longitude AS source_longitude, s.altitude AS source_altitude,
    d.name AS dest_airport_name, d.city AS dest_city, d.country AS dest_country,
    d.iata AS dest_iata, d.icao AS dest_icao, d.latitude AS dest_latitude,
    d.longitude AS dest_longitude, d.altitude AS dest_altitude
  FROM clean_routes r
  JOIN clean_airports s ON r.source_airport_id = s.airport_id
  JOIN clean_airports d ON r.dest_airport_id = d.airport_id
),
route_haversine AS (
  SELECT *,
    pow(sin((radians(dest_latitude) - radians(source_latitude)) / 2), 2)
      + cos(radians(source_latitude)) * cos(radians(dest_latitude))
        * pow(sin((radians(dest_longitude) - radians(source_longitude)) / 2), 2) AS hav_a
  FROM merged_routes
),
route_distances AS (
  SELECT * EXCLUDE (hav_a),
    12742.0 * asin(sqrt(CASE WHEN hav_a < 0 THEN 0.0 WHEN hav_a > 1 THEN 1.0 ELSE hav_a END)) AS distance_km
  FROM route_haversine
)
