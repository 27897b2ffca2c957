SELECT airport_id, name, country FROM clean_airports
WHERE airport_id NOT IN (SELECT source_airport_id FROM merged_routes)
  AND airport_id NOT IN (SELECT dest_airport_id FROM merged_routes)
