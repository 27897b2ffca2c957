WITH touches AS (
    SELECT airline, source_airport_id AS airport_id FROM merged_routes
    UNION ALL
    SELECT airline, dest_airport_id FROM merged_routes WHERE dest_airport_id <> source_airport_id
),
per_airport AS (
    SELECT airline, airport_id, count(*) AS touching FROM touches GROUP BY airline, airport_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY airline ORDER BY touching DESC, airport_id) AS rn
    FROM per_airport
),
per_airline AS (
    SELECT airline, count(*) AS routes FROM merged_routes GROUP BY airline
)
SELECT a.airline, CAST(a.routes AS BIGINT) AS routes, r.airport_id AS hub_airport_id,
       CAST(r.touching AS BIGINT) AS hub_routes, r.touching / a.routes AS hub_share
FROM per_airline a JOIN ranked r ON a.airline IS NOT DISTINCT FROM r.airline AND r.rn = 1
