WITH r AS (
  SELECT *, CASE WHEN NOT has_ids THEN 'missing_id'
                 WHEN src_value IS NULL OR dst_value IS NULL THEN 'bad_id' END AS reason
  FROM routes_flagged
)
SELECT airline, airline_id, source_airport, source_airport_id, dest_airport, dest_airport_id,
       codeshare, stops, equipment, reason
FROM r WHERE reason IS NOT NULL
