-- Per month: all hosts' hits and summed per-host visitor counts by day of month.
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
), per_day AS (
  SELECT d, sum(hits) AS hits, sum(uv) AS uv FROM daily GROUP BY d
), month_pos AS (
  SELECT DISTINCT month, i FROM pos
)
SELECT m.month,
       list(CAST(coalesce(per_day.hits, 0) AS BIGINT) ORDER BY m.i) AS total_hits,
       list(CAST(coalesce(per_day.uv, 0) AS BIGINT) ORDER BY m.i) AS total_unique_visitors
FROM month_pos m LEFT JOIN per_day ON per_day.d = m.month + CAST(m.i - 1 AS INTEGER)
GROUP BY m.month
