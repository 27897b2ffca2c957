SELECT source_country,
       CAST(count(*) FILTER (WHERE dest_country = source_country) AS BIGINT) AS domestic,
       CAST(count(*) FILTER (WHERE dest_country IS NOT NULL AND dest_country <> source_country) AS BIGINT) AS international,
       CAST(count(*) FILTER (WHERE dest_country IS NULL) AS BIGINT) AS unknown
FROM merged_routes WHERE source_country IS NOT NULL GROUP BY source_country
