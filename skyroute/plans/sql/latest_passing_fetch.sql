WITH per_line AS (
  SELECT fetch_id, line_no, max(octet_length(encode(line))) AS len FROM feed_lines GROUP BY fetch_id, line_no
), totals AS (
  SELECT fetch_id, count(*) AS lines, sum(len + 1) AS bytes FROM per_line GROUP BY fetch_id
), passing AS (
  SELECT regexp_extract(f.source_url, '^(.*)/[^/]*$', 1) AS mirror, f.dataset, f.fetch_id, f.scheduled_for,
         f.fetched_at, CAST(t.lines AS BIGINT) AS lines, CAST(t.bytes AS BIGINT) AS bytes
  FROM feed_fetches f JOIN totals t USING (fetch_id)
  WHERE f.fetched_at IS NOT NULL AND f.http_status = 200 AND t.bytes >= 1000 AND t.lines >= 100
)
SELECT mirror, dataset, fetch_id, scheduled_for, fetched_at, lines, bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY mirror, dataset
                               ORDER BY scheduled_for DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM passing) WHERE rn = 1
