WITH per_line AS (
  SELECT fetch_id, line_no, max(octet_length(encode(line))) AS len FROM feed_lines GROUP BY fetch_id, line_no
), totals AS (
  SELECT fetch_id, count(*) AS lines, sum(len + 1) AS bytes FROM per_line GROUP BY fetch_id
), checked AS (
  SELECT regexp_extract(f.source_url, '^(.*)/[^/]*$', 1) AS mirror, f.*,
         (f.fetched_at IS NOT NULL AND COALESCE(f.http_status, 0) = 200
          AND COALESCE(t.bytes, 0) >= 1000 AND COALESCE(t.lines, 0) >= 100) AS passed
  FROM feed_fetches f LEFT JOIN totals t USING (fetch_id)
)
SELECT mirror, dataset, scheduled_for, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE fetched_at IS NULL OR COALESCE(http_status, 0) <> 200) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE fetched_at >= scheduled_for + INTERVAL 24 HOURS) AS BIGINT) AS late,
       bool_or(passed) AS passed
FROM checked GROUP BY mirror, dataset, scheduled_for
