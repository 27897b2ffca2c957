WITH per_line AS (
  SELECT fetch_id, line_no, max(octet_length(encode(line))) AS len FROM feed_lines GROUP BY fetch_id, line_no
), totals AS (
  SELECT fetch_id, count(*) AS lines, sum(len + 1) AS bytes FROM per_line GROUP BY fetch_id
)
SELECT f.fetch_id, f.dataset, f.content_length AS declared, CAST(COALESCE(t.bytes, 0) AS BIGINT) AS bytes,
       CAST(COALESCE(t.lines, 0) AS BIGINT) AS lines
FROM feed_fetches f LEFT JOIN totals t USING (fetch_id)
WHERE f.http_status = 200 AND f.fetched_at IS NOT NULL AND f.content_length IS NOT NULL
  AND COALESCE(t.bytes, 0) <> f.content_length
