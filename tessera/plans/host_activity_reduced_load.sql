-- host_activity_reduced after loading through 2023-02-28: day-indexed hit and visitor arrays.
WITH daily AS (
  SELECT host, CAST(event_time AS DATE) AS d, count(*) AS hits, count(DISTINCT user_id) AS uv
  FROM web_events
  WHERE host IS NOT NULL AND user_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
  GROUP BY host, CAST(event_time AS DATE)
), months AS (
  SELECT DISTINCT host, CAST(date_trunc('month', d) AS DATE) AS month FROM daily
), pos AS (
  SELECT host, month,
         unnest(range(1, day(least(last_day(month), DATE '2023-02-28')) + 1)) AS i
  FROM months
)
SELECT p.host, p.month,
       list(coalesce(daily.hits, 0) ORDER BY p.i) AS hit_array,
       list(coalesce(daily.uv, 0) ORDER BY p.i) AS unique_visitors
FROM pos p LEFT JOIN daily ON daily.host = p.host AND daily.d = p.month + CAST(p.i - 1 AS INTEGER)
GROUP BY p.host, p.month
