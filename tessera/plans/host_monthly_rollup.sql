-- Per host and month: total hits, active days and the busiest day (earliest on ties).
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
), ranked AS (
  SELECT host, CAST(date_trunc('month', d) AS DATE) AS month, d, hits,
         row_number() OVER (PARTITION BY host, date_trunc('month', d) ORDER BY hits DESC, d) AS rn
  FROM daily
)
SELECT host, month,
       CAST(sum(hits) AS BIGINT) AS total_hits,
       CAST(count(*) FILTER (WHERE hits > 0) AS INTEGER) AS active_days,
       CAST(max(CASE WHEN rn = 1 THEN day(d) END) AS INTEGER) AS peak_day,
       CAST(max(hits) AS BIGINT) AS peak_hits
FROM ranked
GROUP BY host, month
