-- Per day of session start: sessions of identified users, mean length in seconds and mean hits.
WITH gaps AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM web_events
  WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
), sessions AS (
  SELECT user_id, min(event_time) AS s, max(event_time) AS e, count(*) AS n
  FROM numbered GROUP BY user_id, sid
)
SELECT CAST(s AS DATE) AS session_date, count(*) AS n_sessions,
       avg(epoch_us(e) - epoch_us(s)) / 1e6 AS avg_session_seconds,
       avg(CAST(n AS DOUBLE)) AS avg_hits
FROM sessions
GROUP BY CAST(s AS DATE)
