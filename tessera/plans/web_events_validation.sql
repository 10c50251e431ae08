-- Rows per data-quality issue of the page hits.
WITH e AS (
  SELECT w.*, CAST(event_time AS DATE) AS d,
         w.device_id IS NOT NULL AND w.device_id NOT IN (SELECT device_id FROM devices) AS unknown,
         row_number() OVER (PARTITION BY url, referrer, user_id, device_id, host, event_time) AS copy
  FROM web_events w
), total AS (SELECT count(*) AS n FROM e),
issues AS (
  SELECT 'null_user' AS issue, count(*) FILTER (WHERE user_id IS NULL) AS n_rows FROM e
  UNION ALL SELECT 'null_device', count(*) FILTER (WHERE device_id IS NULL) FROM e
  UNION ALL SELECT 'null_host', count(*) FILTER (WHERE host IS NULL) FROM e
  UNION ALL SELECT 'unknown_device', count(*) FILTER (WHERE unknown) FROM e
  UNION ALL SELECT 'host_not_lower', count(*) FILTER (WHERE host <> lower(host)) FROM e
  UNION ALL SELECT 'before_span', count(*) FILTER (WHERE d < DATE '2023-01-01') FROM e
  UNION ALL SELECT 'after_span', count(*) FILTER (WHERE d > DATE '2023-02-28') FROM e
  UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE copy > 1) FROM e
)
SELECT issue, n_rows, n_rows / total.n AS share FROM issues, total
