-- array_metrics after loading through 2023-02-28: daily site hits per user and month.
WITH daily AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, count(*) AS hits
  FROM web_events
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
  GROUP BY user_id, CAST(event_time AS DATE)
), months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM daily
), pos AS (
  SELECT user_id, month_start,
         unnest(range(1, day(least(last_day(month_start), DATE '2023-02-28')) + 1)) AS i
  FROM months
)
SELECT p.user_id, p.month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(daily.hits, 0) AS DOUBLE) ORDER BY p.i) AS metric_array
FROM pos p LEFT JOIN daily
  ON daily.user_id = p.user_id AND daily.d = p.month_start + CAST(p.i - 1 AS INTEGER)
GROUP BY p.user_id, p.month_start
