-- DAU, WAU (ages 0-6) and MAU (ages 0-31) for each day of 2023-01-01 .. 2023-02-28.
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL
), cal AS (
  SELECT CAST(range AS DATE) AS metric_date
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-01', INTERVAL 1 DAY)
)
SELECT c.metric_date,
       count(DISTINCT a.user_id) FILTER (WHERE a.d = c.metric_date) AS dau,
       count(DISTINCT a.user_id) FILTER (WHERE a.d >= c.metric_date - 6) AS wau,
       count(DISTINCT a.user_id) AS mau
FROM cal c LEFT JOIN active a ON a.d BETWEEN c.metric_date - 31 AND c.metric_date
GROUP BY c.metric_date
