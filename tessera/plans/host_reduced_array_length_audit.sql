-- Rows per month and array length of host_activity_reduced.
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
SELECT month, CAST(day(least(last_day(month), DATE '2023-02-28')) AS INTEGER) AS array_length,
       count(*) AS n_rows
FROM months
GROUP BY 1, 2
