WITH per_line AS (
  SELECT fetch_id, line_no, max(octet_length(encode(line))) AS len FROM feed_lines GROUP BY fetch_id, line_no
), totals AS (
  SELECT fetch_id, count(*) AS lines, sum(len + 1) AS bytes FROM per_line GROUP BY fetch_id
)
SELECT f.fetch_id, f.dataset, CAST(COALESCE(t.lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(t.bytes, 0) AS BIGINT) AS bytes, f.content_length AS declared,
       (f.fetched_at IS NOT NULL AND COALESCE(f.http_status, 0) = 200
        AND COALESCE(t.bytes, 0) >= 1000 AND COALESCE(t.lines, 0) >= 100) AS passed
FROM feed_fetches f LEFT JOIN totals t USING (fetch_id)
